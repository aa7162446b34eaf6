"""Dense, deterministic surrogate keys."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.functions.literals import collection_literal
from tillhouse.sources.scratch import materialise


def number_rows(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from 1 within each group, ascending by `order_by`.

    `group_col` must be a low-cardinality, non-null string column, such as a dimension name. Rows are
    range-partitioned, sorted and numbered within each partition, then offset by the group's row count in earlier
    partitions. The partitions are materialised first, so every consumer sees the same numbers.
    """
    partitioned_df = materialise(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_counter": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition and group, regardless of input size.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice", group_col)
        .agg(count("*"), F.max("_counter"))
        .collect()
    )
    running_counts = Counter()
    offsets = defaultdict(lambda: [0] * (partition_stats[-1]["_slice"] + 1))
    for partition_id, group, row_count, max_counter in partition_stats:
        running_counts[group] += row_count
        offsets[group][partition_id] = running_counts[group] - max_counter
    offset = get(
        collection_literal(offsets, "map<string, array<bigint>>")[col(group_col)],
        "_slice",
    )
    return partitioned_df.select(
        *df.columns, (col("_counter") + offset).alias(output_col)
    )
