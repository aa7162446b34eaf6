"""Many-to-one joins with size-aware broadcasting and salting for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tillhouse.functions.conditions import all_of
from tillhouse.operators.sizes import is_broadcastable, prevent_broadcast
from tillhouse.operators.skew import HotKeys, hot_key_test
from tillhouse.session import get_shuffle_partitions

_SALT = "_salt"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`. `how` is inner or left (for a lookup table with few rows per key), semi or anti.

    A small lookup table is broadcast. If only `df` is small, its distinct join keys are broadcast to prefilter the
    lookup table before the shuffle. Otherwise both sides are shuffled, with hot keys salted across all partitions
    and their lookup rows replicated. Salting blocks predicate pushdown, so filter both sides first.

    Detecting hot keys takes an extra pass over `df`, unless the caller supplies a cheaper source in `hot_keys`.
    """
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*on).distinct()
    if is_broadcastable(lookup_df):
        return join(df, broadcast(lookup_df), on, how, nulls_match)
    if is_broadcastable(df):
        filtered_lookup_df = join(
            lookup_df, broadcast(df.select(*on).distinct()), on, "semi", nulls_match
        )
        return join(df, prevent_broadcast(filtered_lookup_df), on, how, nulls_match)
    is_hot = hot_key_test(df, on) if hot_keys is None else hot_keys(tuple(on))
    if is_hot is not None:
        salts = get_shuffle_partitions(df.sparkSession)
        # Salting by input partition id also spreads exact duplicates, and is stable across task retries.
        df = df.withColumn(
            _SALT, when(is_hot, spark_partition_id() % salts).otherwise(0)
        )
        lookup_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), when(is_hot, salts - 1).otherwise(0)))
        )
        on = [*on, _SALT]
    return join(
        prevent_broadcast(df), prevent_broadcast(lookup_df), on, how, nulls_match
    ).drop(_SALT)


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, preserving the left column order. Set `nulls_match` for a null-safe join."""
    aliases = {column: f"_right_{column}" for column in on}
    key_pairs = [(col(column), col(alias)) for column, alias in aliases.items()]
    condition = all_of(
        lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in key_pairs
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
