"""Detect runs of trading days with no sales for a store, which indicate missing exports or a closure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lag,
    posexplode,
    size,
    sort_array,
)

from tillhouse.functions.conditions import first_matching_label
from tillhouse.operators.joins import union_all

MIN_GAP_DAYS = 5


def find_sales_gaps(
    sales: DataFrame,
    branches: DataFrame,
    dates: DataFrame,
    min_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Return each store's maximal runs of at least `min_days` trading days without a sale.

    Trading days are indexed, and a gap is a jump in the index between a store's consecutive active days. A
    sentinel after the last day closes each store's trailing gap, so inactive days are never enumerated.
    """
    # A single row whose size is bounded by the number of calendar dates.
    calendar = dates.agg(sort_array(collect_set("full_date")).alias("days"))
    indexed_dates = dates.join(
        calendar.select(posexplode("days").alias("day", "full_date")), "full_date"
    )
    trading_days = calendar.scalar()

    active_days = (
        sales.select("branch_id", "date_id")
        .distinct()
        .join(branches, "branch_id", "semi")
        .join(indexed_dates, "date_id")
        .select("branch_id", "day")
    )
    sentinels = branches.select("branch_id", size(trading_days).alias("day"))
    previous_active_day = lag("day", default=-1).over(
        Window.partitionBy("branch_id").orderBy("day")
    )
    gaps = union_all([active_days, sentinels]).select(
        "branch_id", (previous_active_day + 1).alias("start"), col("day").alias("end")
    )

    start, end = col("start"), col("end")
    is_leading = start == 0
    is_trailing = end == size(trading_days)
    return gaps.filter(end - start >= min_days).select(
        "branch_id",
        get(trading_days, start).alias("first_day"),
        get(trading_days, end - 1).alias("last_day"),
        (end - start).alias("silent_days"),
        first_matching_label(
            {
                "never": is_leading & is_trailing,
                "leading": is_leading,
                "trailing": is_trailing,
            },
            "between",
        ).alias("kind"),
    )
