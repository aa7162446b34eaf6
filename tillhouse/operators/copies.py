"""Deduplication that distinguishes exact duplicates from conflicting rows with the same key.

Duplicate keys are rare and full-row comparison is expensive, so jobs first flag the rows with duplicate keys
and compare only those.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.operators.skew import hot_key_test

_FINGERPRINT = "_fingerprint"


def flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add a `may_repeat` flag, which is false only if the row's key is unique.

    Keys are counted by their 64-bit hash, and the input rows are not shuffled as long as few keys are duplicated.
    Hash collisions can cause false positives, but never false negatives.
    """
    hashed_df = df.withColumn(_FINGERPRINT, xxhash64(key))
    key_flags_df = hashed_df.groupBy(_FINGERPRINT).agg(
        (count("*") > 1).alias("may_repeat")
    )
    flagged_df = lookup(
        hashed_df,
        materialise_unless_small(key_flags_df.filter("may_repeat")),
        [_FINGERPRINT],
        "left",
    )
    return flagged_df.select(*df.columns, isnotnull("may_repeat").alias("may_repeat"))


def flag_duplicates_single_pass(
    df: DataFrame, key: str, source_df: DataFrame
) -> DataFrame:
    """Add the `may_repeat` flag with a single shuffle, for inputs that are too expensive to compute twice.

    Rows with a hot key are always flagged, and salted to avoid skew. Hot keys are detected in `source_df`, the
    stored table from which the rows and their keys are derived.
    """
    is_hot = hot_key_test(source_df, [key])
    if is_hot is None:
        return df.withColumn("may_repeat", count("*").over(Window.partitionBy(key)) > 1)
    salted_df = df.withColumn("_salt", when(is_hot, spark_partition_id()))
    is_duplicate = count("*").over(Window.partitionBy(key, "_salt")) > 1
    return salted_df.withColumn("may_repeat", is_hot | is_duplicate).drop("_salt")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row per key, with `is_conflict` true if the key's rows differ. Nulls compare as equal.

    A key's rows are identical if and only if their minimum equals their maximum. Both are partially aggregated
    before the shuffle, so a hot key costs no more than any other.
    """
    payload = struct(*[column for column in df.columns if column != key])
    bounds_df = df.groupBy(key).agg(
        F.min(payload).alias("least"), F.max(payload).alias("greatest")
    )
    deduplicated_df = bounds_df.select(
        key, "least.*", (col("least") != col("greatest")).alias("is_conflict")
    )
    return deduplicated_df.select(*df.columns, "is_conflict")
