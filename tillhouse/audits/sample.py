"""Deterministic sampling of invoices, stratified by store, for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, shiftright, xxhash64

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import OrderedGroups, rows_before
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.schemas import STORE_KEY
from tillhouse.sources.scratch import materialise

_BAND_BITS = 10


def draw_stratified_sample(
    staging: DataFrame, one_in: int = 100, min_per_store: int = 5, seed: int = 0
) -> DataFrame:
    """Sample 1 in `one_in` invoices per store, rounded up, and at least `min_per_store` (all if it has fewer).

    Each invoice id is hashed with the seed, and the lowest hashes are selected. Counting rows per hash
    bucket first gives each store's cutoff bucket, so only the rows up to that bucket are sorted.
    `weight` is the number of the store's invoices that each sampled invoice represents.
    """
    sample_hash = xxhash64(lit(seed), "invoice_id")
    hashed = staging.select(
        "invoice_id", *STORE_KEY, "sale_date", "total", sample_hash.alias("lot")
    )
    bucket = shiftright("lot", 64 - _BAND_BITS)

    store_window = Window.partitionBy(*STORE_KEY)
    stratum_size = F.sum("count").over(store_window)
    quotas = (
        hashed.groupBy(*STORE_KEY, bucket.alias("band"))
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "quota": least(
                    stratum_size,
                    greatest(ceil(stratum_size / one_in), lit(min_per_store)),
                ),
                "reached": F.sum("count").over(store_window.orderBy("band")),
            }
        )
        .filter(col("reached") >= col("quota"))
        .groupBy(*STORE_KEY, "stratum_size", "quota")
        .agg(F.min("band").alias("last_band"))
    )

    candidates = materialise(
        lookup(
            hashed, materialise_unless_small(quotas), STORE_KEY, nulls_match=True
        ).filter(bucket <= col("last_band"))
    )
    ranked = OrderedGroups.of(candidates, STORE_KEY, ["lot", "invoice_id"]).annotate(
        candidates, lower_lots=rows_before()
    )
    return ranked.filter(col("lower_lots") < col("quota")).select(
        "invoice_id",
        *STORE_KEY,
        "sale_date",
        "total",
        "stratum_size",
        (col("stratum_size") / col("quota")).alias("weight"),
    )
