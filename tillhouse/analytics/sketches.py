"""Approximate aggregations using sketches whose size does not grow with the input."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    year,
)

from tillhouse.functions.conditions import all_present
from tillhouse.functions.dates import month_start
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Transaction

PRODUCT_SKETCHES = "product_sketches"
PERCENTILES = (25, 50, 90, 99)
HEAVY_HITTER_MIN_SHARE = 0.005

# 2^14 registers give a standard error of 0.8%; the relative rank error of quantiles is at most 1/5000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 5000


def write_product_sketches(txn: Transaction, sales: DataFrame) -> None:
    """Write a HyperLogLog sketch of the products sold per store and month. `sales` must include `full_date`."""
    sketches = (
        sales.filter(all_present("branch_id", "product_id", "full_date"))
        .groupBy("branch_id", month_start("full_date").alias("month_start"))
        .agg(hll_sketch_agg("product_id", _SKETCH_BITS).alias("sketch"))
    )
    txn.replace(PRODUCT_SKETCHES, sketches)


def estimate_distinct_products(source: TableSource) -> DataFrame:
    """Estimate distinct products per store and year, per store, per year and overall, using only the sketches."""
    grain = get(
        lit(["branch_year", "branch", "year", "all"]), grouping_id().cast("int")
    )
    return (
        source.read(PRODUCT_SKETCHES)
        .groupBy("branch_id", year("month_start").alias("year_no"))
        .agg(hll_union_agg("sketch").alias("sketch"))
        .cube("branch_id", "year_no")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("product_estimate"),
        )
        .select("grain", "branch_id", "year_no", "product_estimate")
    )


def estimate_bill_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Return approximate bill total percentiles, one row per city and percentile. `sales` must include `city`."""
    estimates = percentile_approx(
        "total", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sales.filter(isnotnull("total"))
        .groupBy("city")
        .agg(
            count("*").alias("bill_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("bills"),
        )
        .select(
            "city",
            "bill_count",
            explode("bills").alias("percentile_no", "bill_estimate"),
        )
        .select("city", "percentile_no", "bill_count", "bill_estimate")
    )


def find_heavy_hitters(
    sales: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the products that appear in at least `min_share` of the sales with a non-null `product_id`.

    The first pass uses a fixed number of counters (Misra and Gries, 1982) and has no false negatives. The
    second pass counts only those candidates, which removes false positives and makes the estimates exact.
    """
    product_ids = sales.select("product_id").dropna()
    num_counters = math.ceil(1 / min_share) + 1
    candidates = product_ids.freqItems(["product_id"], 1 / num_counters).first()[0]
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    # One count per candidate plus one for all other products, so `num_counters` bounds the collected list.
    counts = product_ids.groupBy(candidate_id.alias("product_id")).agg(
        count("*").alias("sale_estimate")
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("sale_estimate").alias("rows_counted"),
        )
        .select(inline("counts"), "rows_counted")
        .filter(
            isnotnull("product_id")
            & (col("sale_estimate") / col("rows_counted") >= min_share)
        )
    )
