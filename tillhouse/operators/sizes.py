"""Table size estimation, used to choose between a small-table plan and one that scales to any size."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillhouse.sources.files import parquet_row_count, parquet_value_bytes
from tillhouse.sources.scratch import materialise

# Maximum decompressed size of a broadcastable table, as a multiple of the broadcast threshold.
_DECOMPRESSION_FACTOR = 4
_ROW_OVERHEAD_BYTES = 8
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes and ignoring rows removed by filters or grouping.

    This is the value that `explain("cost")` prints; PySpark has no public API for it. The estimate does not
    account for `explode`, so exploded DataFrames should be materialised first.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether one task can hold the table, by the measure of `spark.sql.autoBroadcastJoinThreshold`.

    The size of its files does not settle that, since millions of copies of a row compress to next to nothing.
    So the rows that their footers count have to fit as well, and so do the decoded values if the table has texts
    or arrays, which can be of any length. Files other than Parquet are never taken as small.
    """
    threshold = _broadcast_threshold(df.sparkSession)
    compressed_bytes = estimated_bytes(df)
    if compressed_bytes > threshold:
        return False
    files = tuple(sorted(df.inputFiles()))
    if not all(file.endswith(".parquet") for file in files):
        return False
    max_bytes = _DECOMPRESSION_FACTOR * threshold
    row_bytes = _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    if (
        _footer_total(parquet_row_count, files, compressed_bytes) * row_bytes
        > max_bytes
    ):
        return False
    is_fixed_width = all(
        isinstance(column.dataType, _FIXED_WIDTH) for column in df.schema
    )
    return (
        is_fixed_width
        or _footer_total(parquet_value_bytes, files, compressed_bytes) <= max_bytes
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the optimiser would otherwise broadcast `df` based on its file size."""
    return (
        df.hint("merge")
        if estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)
        else df
    )


def guard_broadcast(df: DataFrame) -> DataFrame:
    """Prepare a join input so that the optimiser can broadcast it only if it passes `is_broadcastable`."""
    return df if is_broadcastable(df) else prevent_broadcast(df)


def materialise_unless_small(df: DataFrame) -> DataFrame:
    """Materialise a derived DataFrame so its actual size can be checked, unless it is already broadcastable."""
    return df if is_broadcastable(df) else materialise(compact_partitions(df))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a small result derived from a large table to avoid many tiny partitions."""
    return df.hint("rebalance")


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@lru_cache(maxsize=256)
def _footer_total(
    figure: Callable[[SparkSession, str], int],
    files: tuple[str, ...],
    _packed_bytes: int,
) -> int:
    """Sum a footer statistic over the files. The size is part of the cache key so rewritten files are read again."""
    return sum(figure(SparkSession.active(), file) for file in files)
