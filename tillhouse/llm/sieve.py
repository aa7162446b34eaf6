"""Left join of sparse results onto documents, using a Bloom filter to avoid shuffling unmatched texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.llm.tasks import unique_column_name
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.sizes import guard_broadcast

# The filter is broadcast, so it is capped at 24 MB. Above this capacity, more false positives reach the exact join.
_MAX_CAPACITY = 16_000_000


def sparse_left_join(
    left: DataFrame,
    left_key: Column,
    right: DataFrame,
    right_key: str,
    condition: Column,
) -> DataFrame:
    """Left join to a materialised `right`, skipping the shuffle for rows ruled out by a Bloom filter of its keys.

    `left_key` and `right_key` must have the same type, and `condition` must imply that they are equal.
    """
    candidate_col = unique_column_name(left, "passes")
    flagged = BloomFilter.of(
        right, right_key, min(right.count(), _MAX_CAPACITY)
    ).screen(left, left_key, candidate_col)
    null_cols = [lit(None).cast(field.dataType) for field in right.schema]
    joined = flagged.filter(col(candidate_col)).join(
        guard_broadcast(right), condition, "left"
    )
    return joined.union(
        flagged.filter(~col(candidate_col)).select("*", *null_cols)
    ).drop(candidate_col)
