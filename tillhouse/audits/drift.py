"""Month-over-month distribution drift in categorical columns, such as a renamed payment method or a missing city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, isnotnull, lit, log, stack

from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.dates import month_start

CATEGORY_COLUMNS = ("city", "customer_type", "gender", "product_line", "payment_method")

# Conventional population stability index (PSI) thresholds, as exclusive upper bounds.
PSI_THRESHOLDS = {"stable": 0.1, "moving": 0.25}

# Added to every count to keep the PSI finite when a value appears in only one of the two months.
_SMOOTHING_PSEUDOCOUNT = 0.5


def compute_monthly_drift(
    staging: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the PSI per column and month against the previous calendar month, if that month has sales.

    The PSI is the sum over all values of (p - q) ln(p / q), where p and q are the value's shares of the two months.
    Each month's shares sum to 1, so the monthly row counts cancel out of the logarithm and one aggregation suffices.
    Null is treated as its own category.
    """
    counts = (
        staging.filter(isnotnull("sale_date"))
        .unpivot(
            [month_start("sale_date").alias("month")],
            list(columns),
            "column_name",
            "value",
        )
        .groupBy("month", "column_name", "value")
        .count()
    )
    count = col("count")
    zero = lit(0).cast("bigint")
    stacked_counts = stack(
        lit(2), "month", count, zero, add_months("month", 1), zero, count
    )
    paired_counts = (
        counts.select(
            "column_name", "value", stacked_counts.alias("month_start", "now", "before")
        )
        .groupBy("column_name", "month_start", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    current = col("now") + _SMOOTHING_PSEUDOCOUNT
    previous = col("before") + _SMOOTHING_PSEUDOCOUNT
    log_ratio = log(current / previous)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        previous * log_ratio
    ) / F.sum(previous)
    verdicts = {
        verdict: col("stability_index") < threshold
        for verdict, threshold in PSI_THRESHOLDS.items()
    }
    return (
        paired_counts.groupBy("column_name", "month_start")
        .agg(
            F.sum("now").alias("row_count"),
            F.sum("before").alias("rows_before"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
            psi.alias("stability_index"),
        )
        .filter((col("row_count") > 0) & (col("rows_before") > 0))
        .withColumn("verdict", first_matching_label(verdicts, "shifted"))
    )
