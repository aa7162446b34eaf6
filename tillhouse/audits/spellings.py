"""Standardise city names so that variants and typos do not split a city's aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    trim,
    unhex,
)

from tillhouse.operators.components import group_by_shared_keys
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.sources.scratch import materialise


def conform_cities(staging: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent spelling in its connected component.

    Two spellings are linked if their edit distance is at most one, ignoring case and extra spaces.
    Links are followed transitively.
    """
    spellings = materialise(
        staging.filter(isnotnull("city"))
        .groupBy("city")
        .agg(count("*").alias("sale_count"))
    )
    components = group_by_shared_keys(
        materialise(_with_blocking_keys(spellings)), "city", ["gap_key"]
    )
    grouped = spellings.join(components, "city", "left").withColumn(
        "group_id", coalesce("group_id", "city")
    )
    canonical_names = grouped.groupBy("group_id").agg(
        min_by("city", struct(-col("sale_count"), "city")).alias("conformed_city"),
        F.sum("sale_count").alias("group_sale_count"),
    )
    conformed = lookup(grouped, materialise_unless_small(canonical_names), ["group_id"])
    return conformed.select("city", "conformed_city", "sale_count", "group_sale_count")


def _with_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Generate blocking keys so that two spellings share a key exactly when they are at most one edit apart.

    A key is the prefix and suffix around a gap of zero or one characters. Matching keys imply identical
    strings, one insertion or one substitution, which avoids pairwise comparison.
    """
    normalised_city = lower(trim(regexp_replace("city", " +", " ")))
    return (
        spellings.select("city", normalised_city.alias("plain"))
        .withColumn("gap_width", explode(lit([0, 1])))
        .withColumn("gap_start", explode(sequence(lit(0), length("plain"))))
        .select(
            "city",
            _blocking_key(col("plain"), col("gap_start"), col("gap_width")).alias(
                "gap_key"
            ),
        )
    )


def _blocking_key(text: Column, start: Column, width: Column) -> Column:
    # Hash each key so that total key size does not grow quadratically with string length.
    raw_key = concat_ws(
        ":", start.cast("string"), left(text, start), substr(text, start + width + 1)
    )
    return unhex(sha2(raw_key, 256))
