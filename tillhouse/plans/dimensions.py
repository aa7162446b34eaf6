"""Build the four dimensions, assign their surrogate keys and validate them.

The dimensions are processed together as *members*: one table with a `dimension` column and the columns
of all four natural keys, where each row populates only its own dimension's key. This allows one scan to
extract all members and one sort to assign their ids.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping, lit, struct

from tillhouse.functions.conditions import all_present, any_of, first_matching_label
from tillhouse.functions.dates import date_parts
from tillhouse.operators.constraints import (
    ConstraintViolation,
    foreign_key_violations,
    enforce,
    exceeds_any_width,
    key_violations,
)
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.keys import number_rows
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.skew import HotKeys
from tillhouse.plans.quality import count_violations, count_by_invoice
from tillhouse.schemas import DAY, DIMENSIONS, NORMALISED, Dimension, Layer
from tillhouse.sources.tables import LayerTables, TableSource

KEY_COLUMNS = tuple(
    column for dimension in DIMENSIONS for column in dimension.natural_key
)
MEMBER_ID = ("dimension", "member_id")
MEMBER_KEY = ("dimension", *KEY_COLUMNS)


def extract_members(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Extract distinct dimension members, with optional aggregates. `sales` must contain all natural keys."""
    dimension = first_matching_label(
        {d.name: grouping(d.natural_key[0]) == 0 for d in DIMENSIONS}
    )
    members = sales.groupingSets([d.natural_key for d in DIMENSIONS], *KEY_COLUMNS)
    return members.agg(dimension.alias("dimension"), *aggregates)


def dimensions_to_members(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union the dimension tables into one members table, with their surrogate keys as `member_id`."""
    return union_all(
        df.select(
            lit(d.name).alias("dimension"), col(d.id).alias("member_id"), *d.natural_key
        )
        for d, df in dimensions.items()
    )


def fits(layer: Layer) -> Column:
    """Build a predicate for members whose natural key has no nulls and is within the layer's string length limits."""
    has_key = any_of(all_present(*dimension.natural_key) for dimension in DIMENSIONS)
    return has_key & ~exceeds_any_width(
        {
            column: width
            for column, width in layer.widths.items()
            if column in KEY_COLUMNS
        }
    )


def assign_member_ids(members: DataFrame) -> DataFrame:
    """Assign distinct members a `member_id` in natural key order, starting from 1 in each dimension."""
    return number_rows(
        members,
        "dimension",
        [c for c in KEY_COLUMNS if c in members.columns],
        "member_id",
    )


def dimension_rows(
    members: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select one dimension's members and their ids in its table schema, followed by `extra_columns`."""
    df = members.filter(col("dimension") == dimension.name).withColumnRenamed(
        "member_id", dimension.id
    )
    if dimension == DAY:
        df = df.withColumns(date_parts("full_date"))
    return df.select(*NORMALISED.dimensions[dimension].columns, *extra_columns)


def lookup_dimension_ids(
    sales: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add surrogate keys to sales by joining on natural keys, which must be unique in each dimension."""
    for dimension, df in dimensions.items():
        ids = df.select(dimension.id, *dimension.natural_key)
        sales = lookup(sales, ids, dimension.natural_key, hot_keys=hot_keys)
    return sales


def unpivot_dimension_ids(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each sale's four dimension ids into `dimension` and `member_id` rows, retaining `extra_columns`."""
    return sales.unpivot(
        list(extra_columns),
        [col(d.id).alias(d.name) for d in DIMENSIONS],
        "dimension",
        "member_id",
    )


def validate_dimensions(source: TableSource, layer: Layer) -> None:
    """Raise ConstraintViolation if the stored dimensions violate primary key, natural key or width constraints."""
    members = dimensions_to_members(LayerTables(source, layer).dimensions)
    natural_keys = members.select(struct(*MEMBER_KEY).alias("natural_key"))
    enforce(
        {
            "primary keys of the dimensions": key_violations(members, MEMBER_ID),
            "natural keys of the dimensions": key_violations(
                natural_keys, ["natural_key"]
            ),
            "nulls and widths of the dimensions": members.filter(~fits(layer)),
        }
    )


def validate_sales(
    source: TableSource, layer: Layer, sales: DataFrame | None = None
) -> dict[str, int]:
    """Raise ConstraintViolation if `sales` (by default, the stored table) violates key or width constraints.

    The primary key, width and quality checks share one per-invoice aggregation. Returns their counts.
    """
    tables = LayerTables(source, layer)
    name = layer.sales.name
    sales = tables.sales if sales is None else sales
    violation_counts = count_violations(
        count_by_invoice(sales, too_wide=exceeds_any_width(layer.sales.widths)),
        extra=["too_wide"],
    )
    orphans = foreign_key_violations(
        unpivot_dimension_ids(sales),
        dimensions_to_members(tables.dimensions),
        MEMBER_ID,
    )
    counts, orphan_count = run_concurrently(
        sales.sparkSession, [violation_counts.first, orphans.count]
    )
    violations = {
        f"primary key of {name}": counts.null_ids + counts.duplicate_ids,
        f"foreign keys of {name}": orphan_count,
        f"widths of {name}": counts.too_wide,
    }
    if any(violations.values()):
        raise ConstraintViolation(
            {constraint: count for constraint, count in violations.items() if count}
        )
    return counts.asDict()
