"""Version keys for referencing a document's text from other tables, even when document ids are duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, xxhash64

from tillhouse.llm.sieve import sparse_left_join
from tillhouse.llm.tasks import unique_column_name, utf8

VERSION_KEY = ["doc_id", "version"]


def text_versions(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, a hash of the text as `version`, and `text` as UTF-8 bytes."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(utf8()).alias("version"),
        utf8(),
    )


def attach_version_results(
    docs: DataFrame, results_df: DataFrame, column: str
) -> DataFrame:
    """Left-join the array `column` from a table with one row per version. Unmatched documents get an empty array."""
    id_col, version_col, value_col = (
        unique_column_name(docs, name)
        for name in ("found_id", "found_version", "found")
    )
    renamed_df = results_df.select(*VERSION_KEY, column).toDF(
        id_col, version_col, value_col
    )
    doc_id = col("doc_id").cast("long")
    join_condition = doc_id.eqNullSafe(col(id_col)) & (
        xxhash64(utf8()) == col(version_col)
    )
    joined_df = sparse_left_join(docs, doc_id, renamed_df, id_col, join_condition)
    return joined_df.withColumn(column, coalesce(value_col, array())).drop(
        *renamed_df.columns
    )
