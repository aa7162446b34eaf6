"""Data skew detection: find hot keys that have too many rows for one task."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from tillhouse.operators.sizes import is_broadcastable
from tillhouse.session import get_shuffle_partitions

# Session config key and default for the minimum row count of a hot key.
HOT_KEY_SETTING = "spark.tillhouse.hotKeyRows"
HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 40

# Maps key columns to a predicate matching their hot values, or None if there are none.
HotKeys = Callable[[tuple[str, ...]], Column | None]


def hot_key_test(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate on the key columns that matches the hot keys of `rows`, or None if there are none.

    A key is hot if it alone would fill an average shuffle partition, so there are never more hot keys than
    partitions. Keys are counted on a sample. The predicate only affects how work is distributed, never the results.
    """
    if is_broadcastable(rows):
        return None
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = rows.select(xxhash64(*key).alias("fingerprint")).sample(fraction, seed=0)
    counts = dict(
        sample.rollup("fingerprint")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    threshold = max(min_rows * fraction, counts.pop(None, 0) / num_partitions)
    hot_hashes = [key_hash for key_hash, count in counts.items() if count >= threshold]
    typed_key = [col(column).try_cast(rows.schema[column].dataType) for column in key]
    return xxhash64(*typed_key).isin(hot_hashes) if hot_hashes else None


def hot_keys_of(source_df: DataFrame) -> HotKeys:
    """Return a hot key detector for `source_df` and DataFrames derived from it. Each key is sampled once, on first use."""
    return cache(partial(hot_key_test, source_df))


def no_hot_keys(_key: Sequence[str]) -> None:
    """Report no hot keys, without sampling. Use for data whose keys are known to be unique."""
