"""Audits of key uniqueness, referential integrity and dimension lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, isnull, lit

from tillhouse.functions.conditions import any_of
from tillhouse.operators.constraints import foreign_key_violations
from tillhouse.operators.copies import flag_duplicates
from tillhouse.operators.joins import lookup
from tillhouse.plans.dimensions import (
    MEMBER_ID,
    unpivot_dimension_ids,
    dimensions_to_members,
)
from tillhouse.plans.normalise import to_normalised_schema
from tillhouse.schemas import DIMENSIONS
from tillhouse.sources.tables import LayerTables


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of `key`, cast to string.

    `version_count` is the number of distinct rows with that value: 1 means exact duplicates, more means
    conflicting rows.
    """
    candidates = flag_duplicates(rows, key).filter(col("may_repeat") | isnull(key))
    versions = candidates.groupBy(*rows.columns).agg(count("*").alias("copies"))
    return (
        versions.groupBy(col(key).cast("string").alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter(isnull("key_value") | (col("row_count") > 1))
    )


def find_orphan_keys(tables: LayerTables) -> DataFrame:
    """Return the sales foreign keys missing from their dimension, with the revenue each excludes from reports."""
    foreign_keys = unpivot_dimension_ids(tables.sales, "total")
    members = dimensions_to_members(tables.dimensions)
    return foreign_key_violations(
        foreign_keys, members, MEMBER_ID, F.sum("total").alias("total_sum")
    ).select(
        concat("dimension", lit("_id")).alias("column_name"),
        col("member_id").alias("missing_id"),
        "row_count",
        "total_sum",
    )


def find_failed_lookups(staging: DataFrame, tables: LayerTables) -> DataFrame:
    """Return the staged sales that exact natural key lookups would drop, flagging which lookups fail.

    Stored prices have two decimal places, so a price matches exactly if its rounded value matches and rounding
    leaves it unchanged. A single product lookup therefore also determines `rounding_would_match`.
    """
    unrounded_cols = {"exact_price": col("unit_price"), "exact_total": col("total")}
    sales = to_normalised_schema(staging.withColumns(unrounded_cols))
    for dimension in DIMENSIONS:
        keys = tables.dimension(dimension).select(*dimension.natural_key).distinct()
        sales = lookup(
            sales,
            keys.withColumn(f"has_{dimension.name}", lit(True)),
            dimension.natural_key,
            "left",
        )
    matches_only_if_rounded = isnotnull("has_product") & (
        col("exact_price") != col("unit_price")
    )
    failures = {
        "no_customer": isnull("has_customer"),
        "no_product": isnull("has_product") | matches_only_if_rounded,
        "no_branch": isnull("has_branch"),
        "no_date": isnull("has_date"),
    }
    return sales.filter(any_of(failures.values())).select(
        "invoice_id",
        *[failure.alias(name) for name, failure in failures.items()],
        matches_only_if_rounded.alias("rounding_would_match"),
        col("exact_total").alias("total"),
    )
