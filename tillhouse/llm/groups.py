"""Shared deduplication steps: select one payload per id, and join component assignments back to the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tillhouse.llm.tasks import unique_column_name, with_struct_fields
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import guard_broadcast
from tillhouse.sources.scratch import materialise


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each non-null `id` that appears in more than one row."""
    return df.groupBy("id").count().filter("id IS NOT NULL AND count > 1").select("id")


def deduplicate_payloads(df: DataFrame) -> DataFrame:
    """Return the minimum `payload` for each non-null `id`. Only rows with duplicate ids are aggregated."""
    non_null_df = df.filter(isnotnull("id"))
    duplicate_ids = materialise(find_duplicate_ids(df))
    if duplicate_ids.isEmpty():
        return non_null_df
    min_payloads = (
        lookup(non_null_df, duplicate_ids, ["id"], "semi")
        .groupBy("id")
        .agg(F.min("payload").alias("payload"))
    )
    return lookup(non_null_df, duplicate_ids, ["id"], "anti").unionByName(min_payloads)


def join_components(
    df: DataFrame, id_col: str, components: DataFrame, metric_col: str
) -> DataFrame:
    """Left join `components` on its `id` to add `metric_col`, `component_id` and `kept`.

    An unmatched id forms its own component, with a metric of 0.
    """
    row_id = col(id_col).cast("long")
    match_col = unique_column_name(df, "found")
    joined_df = df.join(
        guard_broadcast(components).select(struct("*").alias(match_col)),
        row_id == col(match_col)["id"],
        "left",
    )
    component_id = coalesce(col(match_col)["component_id"], row_id)
    result = struct(
        when(row_id.isNotNull(), coalesce(col(match_col)[metric_col], lit(0))).alias(
            metric_col
        ),
        component_id.alias("component_id"),
        row_id.eqNullSafe(component_id).alias("kept"),
    )
    return with_struct_fields(joined_df, result).drop(match_col)
