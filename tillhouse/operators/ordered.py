"""Window functions over ordered groups that may be too large for one task.

A standard window sorts each group in a single task. Here, normal-sized groups use a standard window, while
skewed groups are range-partitioned into slices. The window then runs twice: over the rows within each slice,
and over one summary row per slice, whose result is joined back to the slice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.operators.skew import hot_key_test
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialise

_GROUP, _SLICE = "_group", "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated slice by slice.

    `over(value, window)` applies the window function. `summarise(value, sort_key)` aggregates a slice to a
    single value. `combine(local, carried)` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the preceding rows of the group; 0 for the first row."""
    return SlicedWindowFunction(
        value,
        lambda v, window: coalesce_zero(F.sum(v).over(_preceding_frame(window))),
        _sum,
        operator.add,
    )


def rows_before() -> SlicedWindowFunction:
    """Count the preceding rows of the group."""
    return sum_before(lit(1))


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum non-null value over the preceding rows of the group."""
    return SlicedWindowFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_frame(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the whole group."""
    return SlicedWindowFunction(
        value,
        lambda v, window: F.sum(v).over(_unbounded_frame(window)),
        _sum,
        lambda _, total: total,
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Get the previous row's columns as a struct (lag); null for the first row of the group."""
    return SlicedWindowFunction(
        struct(*columns), lambda v, window: lag(v).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Get the next row's columns as a struct (lead); null for the last row of the group."""
    return SlicedWindowFunction(
        struct(*columns), lambda v, window: lead(v).over(window), min_by, coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and sorted ascending by `order`, which must be unique within each group."""

    key: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Detect hot keys in `df`. The result can be reused for DataFrames derived from it."""
        return cls(key, order, hot_key_test(df, key))

    @classmethod
    def all_large(cls, key: Sequence[str], order: Sequence[str]) -> Self:
        """Slice every group. Intended for a few large groups, or for a whole table if `key` is empty."""
        return cls(key, order, lit(True))

    def annotate(self, df: DataFrame, **columns: SlicedWindowFunction) -> DataFrame:
        """Add one column for each of the given window functions."""
        if not self.key:
            return self._in_slices(df, columns)
        if self.is_hot is None:
            return self._in_one_piece(df, columns)
        non_skewed = self._in_one_piece(df.filter(~self.is_hot), columns)
        return non_skewed.unionByName(self._in_slices(df.filter(self.is_hot), columns))

    def _in_one_piece(
        self, df: DataFrame, columns: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        return df.withColumns(
            {name: func.over(func.value, window) for name, func in columns.items()}
        )

    def _in_slices(
        self, df: DataFrame, columns: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        sliced = materialise(
            df.repartitionByRange(*self.key, *self.order).withColumns(
                {_GROUP: lit(0), _SLICE: spark_partition_id()}
            )
        )
        group_key = [_GROUP, *self.key]
        cross_slice_window = Window.partitionBy(*group_key).orderBy(_SLICE)
        slice_window = Window.partitionBy(*group_key, _SLICE).orderBy(*self.order)
        summaries = sliced.groupBy(*group_key, _SLICE).agg(
            *[
                func.summarise(func.value, struct(*self.order)).alias(name)
                for name, func in columns.items()
            ]
        )
        cross_slice_results = summaries.withColumns(
            {
                name: func.over(col(name), cross_slice_window)
                for name, func in columns.items()
            }
        )
        combined = {
            name: func.combine(func.over(func.value, slice_window), col(name))
            for name, func in columns.items()
        }
        return (
            lookup(
                sliced,
                materialise_unless_small(cross_slice_results),
                [*group_key, _SLICE],
                nulls_match=True,
            )
            .repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
            .withColumns(combined)
            .drop(_GROUP, _SLICE)
        )


def _sum(value: Column, _sort_key: Column) -> Column:
    return F.sum(value)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
