"""Revenue trends per store and across all stores.

Input sales must include `full_date`. The functions pre-aggregate by store and day or month, so each
window partition holds at most one row per calendar day, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    month,
    sequence,
    year,
)

from tillhouse.functions.amounts import coalesce_zero, safe_divide, sum_or_zero
from tillhouse.functions.conditions import all_present
from tillhouse.functions.dates import month_start
from tillhouse.schemas import MONEY_SUM
from tillhouse.sources.scratch import materialise

INDEX_ITERATIONS = 10


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute each store's monthly revenue with previous-month, year-over-year and year-to-date metrics."""
    monthly_totals = (
        _filter_dated_sales(sales)
        .groupBy("branch_id", month_start("full_date").alias("month_start"))
        .agg(sum_or_zero("total", MONEY_SUM).alias("total_sum"))
    )
    month_window = Window.partitionBy("branch_id").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    ytd_window = Window.partitionBy("branch_id", year("month_start")).orderBy(
        "month_start"
    )

    def lagged_total(months: int) -> Column:
        return F.max("total_sum").over(month_window.rangeBetween(-months, -months))

    return monthly_totals.withColumns(
        {
            "previous_month_total": lagged_total(1),
            "previous_year_total": lagged_total(12),
            "year_ratio": safe_divide(col("total_sum"), lagged_total(12)),
            "year_to_date": F.sum("total_sum").over(ytd_window).cast(MONEY_SUM),
        }
    )


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute each store's daily and rolling 7- and 28-day revenue for every day from its first to its last sale.

    Running totals are forward-filled over days without sales, and each rolling sum is the difference of two of them.
    """
    store_window = Window.partitionBy("branch_id").orderBy("full_date")
    fill_end_date = coalesce(
        date_sub(lead("full_date").over(store_window), 1), "full_date"
    )
    running_totals = {
        metric: coalesce_zero(F.sum(metric).over(store_window))
        for metric in ("total", "bills")
    }
    daily_cumulative = (
        _filter_dated_sales(sales)
        .groupBy("branch_id", "full_date")
        .agg(F.sum("total").alias("total"), count("total").alias("bills"))
        .withColumns({**running_totals, "quiet_until": fill_end_date})
        .withColumn("full_date", explode(sequence("full_date", "quiet_until")))
    )

    def rolling_sum(metric: str, days: int) -> Column:
        return col(metric) - coalesce_zero(lag(metric, days).over(store_window))

    return daily_cumulative.select(
        "branch_id",
        "full_date",
        rolling_sum("total", 1).cast(MONEY_SUM).alias("day_total"),
        rolling_sum("total", 7).cast(MONEY_SUM).alias("total_7_days"),
        rolling_sum("total", 28).cast(MONEY_SUM).alias("total_28_days"),
        safe_divide(rolling_sum("total", 28), rolling_sum("bills", 28)).alias(
            "mean_bill_28_days"
        ),
    )


def compute_same_store_index(
    sales: DataFrame, iterations: int = INDEX_ITERATIONS
) -> DataFrame:
    """Compute a daily revenue index with mean 1, adjusted for store openings and temporary or permanent closures.

    Daily store revenue is modelled as a store factor times a day factor, and the two are fitted alternately.
    Scaling an iteration's input only scales its output, so the day factors are normalised once at the end.
    """
    daily_revenue = materialise(
        _filter_dated_sales(sales)
        .filter(col("total") > 0)
        .groupBy("branch_id", "full_date")
        .agg(F.sum("total").alias("revenue"))
    )
    day_factors = daily_revenue.select("full_date", lit(1.0).alias("factor")).distinct()
    for _ in range(iterations):
        store_factors = _fit_factors(daily_revenue, "branch_id", given=day_factors)
        day_factors = materialise(
            _fit_factors(daily_revenue, "full_date", given=store_factors)
        )
    daily_totals = daily_revenue.groupBy("full_date").agg(
        count("*").alias("store_count"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    day_index = col("factor") / day_factors.select(avg("factor")).scalar()
    return daily_totals.join(day_factors, "full_date").select(
        *daily_totals.columns, day_index.alias("day_index")
    )


def _fit_factors(daily_revenue: DataFrame, key: str, given: DataFrame) -> DataFrame:
    """Fit a revenue `factor` per `key` (store or day), holding the other dimension's `given` factors fixed."""
    factor = F.sum(col("revenue").cast("double")) / F.sum("factor")
    return (
        daily_revenue.join(given, given.columns[0])
        .groupBy(key)
        .agg(factor.alias("factor"))
    )


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(all_present("branch_id", "full_date"))
