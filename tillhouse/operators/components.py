"""Connected components of records that are linked, directly or transitively, by shared keys.

The algorithm follows Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
Each edge points from a larger `node` to a smaller `target`, and a node's smallest target is its parent. Each
iteration redirects parent edges to the grandparent and replaces every other edge with one between the parents
of its endpoints. Path lengths roughly halve per iteration, and the edge count never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.sources.scratch import materialise


def group_by_shared_keys(df: DataFrame, node_col: str, key: Sequence[str]) -> DataFrame:
    """Group the values of `node_col` that share a `key`, directly or transitively.

    Returns `node_col` and `group_id`, the smallest node in its component, for every node with an edge. Nodes
    that share a key are linked only to the smallest of them, which avoids generating all pairs.
    """
    bounds_df = df.groupBy(*key).agg(
        F.min(node_col).alias("target"), F.max(node_col).alias("greatest")
    )
    targets_df = materialise(
        bounds_df.filter(col("target") != col("greatest")).drop("greatest")
    )
    return connected_components(
        lookup(df, targets_df, key).select(node_col, "target")
    ).toDF(node_col, "group_id")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with `group_id`, the smallest node in its component.

    Self-loops are ignored.
    """
    oriented = pairs.toDF("one", "other").select(
        greatest("one", "other"), least("one", "other"), lit(True)
    )
    edges = _checkpoint_edges(oriented.toDF("node", "target", "has_moved"))
    while not edges.filter("has_moved").isEmpty():
        edges = _checkpoint_edges(_shortcut_edges(edges.drop("has_moved")))
    roots = edges.select(col("target").alias("node"), "target").distinct()
    return edges.select("node", "target").unionByName(roots).toDF("node", "group_id")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = materialise_unless_small(
        edges.groupBy("node").agg(F.min("target").alias("parent"))
    )
    joined_df = lookup(
        lookup(edges, parents, ["node"], "left"),
        parents.toDF("target", "onward"),
        ["target"],
        "left",
    )
    is_parent_edge = col("target") == col("parent")
    new_source = when(is_parent_edge, col("node")).otherwise(col("parent"))
    new_target = coalesce("onward", "target")
    return joined_df.select(
        greatest(new_source, new_target).alias("node"),
        least(new_source, new_target).alias("target"),
        (~is_parent_edge | isnotnull("onward")).alias("has_moved"),
    )


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and materialise them to truncate lineage between iterations."""
    grouped = edges.filter(col("node") != col("target")).groupBy("node", "target")
    return materialise(grouped.agg(F.max("has_moved").alias("has_moved")))
