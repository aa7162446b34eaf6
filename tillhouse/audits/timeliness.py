"""Invoice arrival lag per store, which indicates when a day's data can be considered complete."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.dates import whole_seconds_between
from tillhouse.incremental.deliveries import (
    FIRST,
    LATE_AFTER_SECONDS,
    ORDERING_COLUMNS,
    deduplicate_by_invoice,
)
from tillhouse.schemas import STORE_KEY


def compute_arrival_lag_by_store(feed: DataFrame) -> DataFrame:
    """Return each store's early and late invoice counts and its median, p95 and maximum lag in whole hours.

    Lag is measured on each invoice's first non-void record that has a `sold_at`. An invoice received before
    it was sold, which suggests clock skew, counts as early with a lag of 0 hours. Invoices are pre-aggregated
    by hour of lag, so the percentiles are exact and the window holds one row per hour, not per invoice.
    """
    sales = feed.filter(~col("is_void") & isnotnull("sold_at")).select(
        "invoice_id", *ORDERING_COLUMNS, *STORE_KEY, "sold_at"
    )
    lag_seconds = whole_seconds_between("sold_at", "received_at")
    store_window = Window.partitionBy(*STORE_KEY)
    histogram = (
        deduplicate_by_invoice(sales, FIRST)
        .groupBy(*STORE_KEY, greatest(ceil(lag_seconds / 3600), lit(0)).alias("hours"))
        .agg(
            count("*").alias("invoices"),
            count_if(lag_seconds < 0).alias("early"),
            count_if(lag_seconds > LATE_AFTER_SECONDS).alias("late"),
        )
        .withColumns(
            {
                "arrived": F.sum("invoices").over(store_window.orderBy("hours")),
                "all": F.sum("invoices").over(store_window),
            }
        )
    )

    def lag_percentile(percentile: int) -> Column:
        return F.min(
            when(col("arrived") * 100 >= col("all") * percentile, col("hours"))
        )

    return histogram.groupBy(*STORE_KEY).agg(
        F.sum("invoices").alias("invoice_count"),
        F.sum("early").alias("early_count"),
        F.sum("late").alias("late_count"),
        lag_percentile(50).alias("median_hours"),
        lag_percentile(95).alias("p95_hours"),
        lag_percentile(100).alias("longest_hours"),
    )
