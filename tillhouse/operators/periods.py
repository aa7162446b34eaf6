"""Time-based data skipping: read only the periods of a history table that a batch affects.

History tables are written in time order. Parquet stores min/max statistics for each page, so a filter on the
affected periods skips all other pages, including those between a late-arriving row and the rest of its batch.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.conditions import any_of

T = TypeVar("T")

# Above this limit, the closest periods are merged to keep the filter predicate short.
_MAX_LISTED_PERIODS = 24


def cluster_by_time(df: DataFrame, column: str, day: Column) -> DataFrame:
    """Rebalance by day, splitting skewed days, and sort each partition by `column` for appending to a history table."""
    return (
        df.withColumn("_day", day)
        .hint("rebalance", "_day")
        .sortWithinPartitions(column)
        .drop("_day")
    )


def distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Collect the distinct non-null days or hours. The result size is bounded by the time span of the data."""
    return [value for (value,) in df.select(period).dropna().distinct().collect()]


def overlaps(
    periods: Iterable[tuple[T, T]], start: str, end: str | None = None
) -> Column:
    """Build a predicate for rows whose [`start`, `end`] range overlaps any closed period. May match extra rows."""
    merged: list[tuple[T, T]] = []
    for low, high in sorted(periods):
        if merged and low <= merged[-1][1]:
            low, high = merged[-1][0], max(high, merged.pop()[1])
        merged.append((low, high))
    widest_gaps = sorted(
        range(1, len(merged)),
        key=lambda i: merged[i][0] - merged[i - 1][1],
        reverse=True,
    )
    boundaries = sorted({0, *widest_gaps[: _MAX_LISTED_PERIODS - 1], len(merged)})
    filter_ranges = [
        (merged[first][0], merged[stop - 1][1]) for first, stop in pairwise(boundaries)
    ]
    return any_of(
        (col(start) <= high) & (col(end or start) >= low) for low, high in filter_ranges
    )
