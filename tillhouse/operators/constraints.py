"""Data quality checks for key and length constraints, which Parquet does not enforce.

Each check returns the violating rows, which can be reported or passed to `enforce` to raise an error.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, lit

from tillhouse.functions.conditions import all_present, any_of
from tillhouse.operators.joins import union_all


class ConstraintViolation(Exception):
    """Raised when a table violates its declared constraints. `counts` holds the violation count per constraint."""

    def __init__(self, counts: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{name} is violated {count} times"
                for name, count in sorted(counts.items())
            )
        )
        self.counts = dict(counts)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain a null, with their `row_count`."""
    counts_df = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return counts_df.filter((col("row_count") > 1) | ~all_present(*key))


def foreign_key_violations(
    df: DataFrame, parent_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the non-null key values missing from `parent_df`, with their `row_count` and any extra aggregates."""
    counts_df = (
        df.filter(all_present(*key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return counts_df.join(parent_df.select(*key), list(key), "anti")


def is_too_long(column: str, max_length: int) -> Column:
    """Check whether the text exceeds `max_length` code points. Evaluates to false for null."""
    return isnotnull(column) & (length(column) > max_length)


def width_violations(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    """Return a length violation predicate for each column, keyed by its rejection reason."""
    return {
        f"{column}_too_long": is_too_long(column, max_length)
        for column, max_length in max_lengths.items()
    }


def exceeds_any_width(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length."""
    return any_of(width_violations(max_lengths).values())


def enforce(violations: Mapping[str, DataFrame]) -> None:
    """Evaluate all named checks in one query and raise ConstraintViolation if any returns rows."""
    violations_df = union_all(
        df.select(lit(name).alias("name")) for name, df in violations.items()
    )
    counts = dict(violations_df.groupBy("name").count().collect())
    if counts:
        raise ConstraintViolation(counts)
