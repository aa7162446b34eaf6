"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

For each record, every shard gets an exponentially distributed score from the hash of the record key and shard id,
with the shard's weight as the rate. The record goes to the lowest-scoring shard, so shard sizes are proportional to
their weights. Adding a shard only moves records into it, and disabling one only moves its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillhouse.functions.literals import collection_literal
from tillhouse.llm.numbering import shuffled_positions


def shard_of(key: str | Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard id for `key`. A weight of 0 disables a shard without renumbering the others.

    Keys are hashed as strings, so widening an id's type does not change its shard. Null is a valid key. Ties go to
    the lower shard id.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    active_shards = [
        {"shard": shard, "weight": float(weight)}
        for shard, weight in enumerate(weights)
        if weight
    ]
    key_str = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key_str, entry["shard"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-ln(uniform) / entry["weight"]).alias("wait"),
            entry["shard"].alias("shard"),
        )

    return array_min(
        transform(
            collection_literal(
                active_shards, "array<struct<shard: int, weight: double>>"
            ),
            score_shard,
        )
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard`, based on the `key` column, and its `slot` within the shard, contiguous from 0.

    Slots are ordered by a hash of `doc_id` and the `ties` columns. This shuffles each shard deterministically and
    avoids task skew even if most rows share a key or have a null id. Text is not inspected. Rows with duplicate or
    null ids are all kept, and those that also match on `ties` get adjacent slots. Empty input returns no rows.
    """
    sharded = df.withColumn("shard", shard_of(key, weights, seed))
    id_cols = ["doc_id", *ties]
    return shuffled_positions(
        sharded, "shard", xxhash64(*id_cols, lit(seed)), id_cols, "slot"
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write rows to a new location, partitioned by shard. Reading a shard's files in name order gives ascending slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(location)
