"""Summary reports on the model that supplement the dashboard sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    weekday,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.amounts import coalesce_zero, safe_divide, sum_or_zero
from tillhouse.functions.conditions import any_of
from tillhouse.functions.dates import (
    WEEKDAYS,
    date_parts,
    hour_of_day,
    month_start,
    week_start,
    week_year,
)
from tillhouse.reports.model import product_lines, sales_with_dimensions
from tillhouse.reports.parameters import (
    CUSTOMER_LABELS,
    DEFAULTS,
    MONTH_LABELS,
    Parameters,
    is_customer_group,
    label_of,
)
from tillhouse.reports.sums import aggregate_by_product_line
from tillhouse.schemas import BRANCH, CUSTOMER, DAY, MONEY_SUM, RATING_SUM
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction

PARAMETER_EXTRACT = "dashboard_extract"


def weekly_sales(model: DataFrame, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return revenue per ISO week for the selected customer type, pivoted by day from Monday to Sunday."""
    daily_totals = (
        model.filter(parameters.of_customer_type() & isnotnull("full_date"))
        .groupBy("full_date")
        .agg(count("*").alias("sale_count"), F.sum("total").alias("total"))
    )
    weekday_totals = [
        sum_or_zero(when(weekday("full_date") == index, col("total")), MONEY_SUM).alias(
            f"{name.lower()}_total"
        )
        for index, name in enumerate(WEEKDAYS)
    ]
    return daily_totals.groupBy(
        week_start("full_date").alias("week_start"),
        week_year("full_date").alias("week_year"),
        weekofyear("full_date").alias("week_no"),
    ).agg(
        F.sum("sale_count").alias("sale_count"),
        *weekday_totals,
        sum_or_zero("total", MONEY_SUM).alias("week_total"),
    )


def period_totals(model: DataFrame) -> DataFrame:
    """Return the sale count, revenue and mean bill for each date part the dashboard can group or highlight by.

    Sales are pre-aggregated by day, so only the daily totals are unpivoted across the five period types.
    """
    periods = {
        "weekday": date_parts("full_date")["weekday"],
        "week_no": weekofyear("full_date"),
        "week_start": week_start("full_date"),
        "month_start": month_start("full_date"),
        "year_no": year("full_date"),
    }
    measures = {
        "sale_count": count("*"),
        "total_sum": F.sum("total"),
        "bill_count": count("total"),
    }
    return (
        model.filter(isnotnull("full_date"))
        .groupBy("full_date")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumns({name: value.cast("string") for name, value in periods.items()})
        .unpivot(list(measures), list(periods), "period", "period_label")
        .groupBy("period", "period_label")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_sum").cast(MONEY_SUM).alias("total_sum"),
            safe_divide(F.sum("total_sum"), F.sum("bill_count")).alias("mean_bill"),
        )
    )


def default_measures(model: DataFrame) -> DataFrame:
    """Apply the default aggregations by year and hour: sum numeric columns and count string columns."""
    sum_columns = ("quantity", "total", "tax_5_percent", "gross_income", "cogs")
    return model.groupBy(
        year("full_date").alias("year_no"), hour_of_day("sale_time").alias("hour_no")
    ).agg(
        count("invoice_id").alias("invoice_count"),
        count("payment_method").alias("payment_count"),
        *[F.sum(column).alias(f"{column}_sum") for column in sum_columns],
        F.sum("rating").cast(RATING_SUM).alias("rating_sum"),
    )


def write_parameter_extract(transaction: Transaction, tables: LayerTables) -> None:
    """Write rating and basket measures for every selectable month, customer group and product line.

    The dashboard can then serve any parameter combination without scanning the sales. Combinations with no
    sales are included and filled with zeros.
    """
    join_keys = ["month_no", "customer_no", "product_line"]
    customer_no = coalesce(
        *[
            when(is_customer_group(label), number)
            for number, label in CUSTOMER_LABELS.items()
        ]
    )
    measures = ("sale_count", "total_sum", "rating_count", "rating_sum")
    filters = {
        DAY: col("month_no").isin(*MONTH_LABELS),
        CUSTOMER: any_of(map(is_customer_group, CUSTOMER_LABELS.values())),
    }
    sales = sales_with_dimensions(
        tables.restricted(filters), CUSTOMER, BRANCH, DAY
    ).withColumn("customer_no", customer_no)
    products = product_lines(tables)
    sales_totals = aggregate_by_product_line(
        sales, products, ["month_no", "customer_no"]
    )
    combinations = (
        products.select("product_line")
        .dropna()
        .distinct()
        .withColumn("month_no", explode(lit(list(MONTH_LABELS))))
        .withColumn("customer_no", explode(lit(list(CUSTOMER_LABELS))))
    )
    extract = combinations.join(sales_totals, join_keys, "left").select(
        *join_keys,
        label_of("month_no", MONTH_LABELS).alias("month_label"),
        label_of("customer_no", CUSTOMER_LABELS).alias("customer_label"),
        *[coalesce_zero(name).alias(name) for name in measures],
    )
    transaction.replace(PARAMETER_EXTRACT, extract)
