"""Contiguous row numbering within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from tillhouse.llm.tasks import unique_column_name
from tillhouse.session import get_shuffle_partitions


def shuffled_positions(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each non-null group from 0, ordered by the 64-bit `sort_hash` and then by `tiebreakers`.

    The leading bits of the hash split each group into evenly sized slices. Each slice is numbered independently
    and offset by the row count of the preceding slices. Rows are shuffled only once, and the result does not
    depend on the input partitioning. The source columns of `group_col` and `sort_hash` are read twice.
    """
    slice_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "earlier")
    sliced = df.withColumn(
        slice_col,
        shiftright(
            sort_hash, 62 - get_shuffle_partitions(df.sparkSession).bit_length()
        ),
    )
    sizes = sliced.groupBy(group_col, slice_col).agg(count("*").alias(offset_col))
    offsets = sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(slice_col))
        - col(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, slice_col).orderBy(sort_hash, *tiebreakers)
    )
    return (
        sliced.join(offsets, [group_col, slice_col])
        .withColumn(output_col, col(offset_col) + row_number - 1)
        .drop(slice_col, offset_col)
    )
