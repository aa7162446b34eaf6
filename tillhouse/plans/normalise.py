"""Normalise staging into four dimensions with surrogate keys and a sales table that references them.

Amounts are rounded per invoice on load. Prices are rounded before products are deduplicated, so a sale
whose price has three decimals still matches its product instead of being dropped by the join.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.functions.amounts import try_cast_decimal, overflows
from tillhouse.functions.conditions import all_present, any_of, concat_matching_labels
from tillhouse.operators.constraints import (
    enforce,
    exceeds_any_width,
    key_violations,
    width_violations,
)
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.sizes import compact_partitions
from tillhouse.operators.skew import hot_keys_of
from tillhouse.plans.dimensions import (
    KEY_COLUMNS,
    lookup_dimension_ids,
    dimension_rows,
    extract_members,
    assign_member_ids,
    validate_dimensions,
    validate_sales,
)
from tillhouse.schemas import (
    NDS_SALES,
    NORMALISED,
    STAGING_TO_NORMALISED_NAMES,
    NORMALISED_TO_STAGING_NAMES,
    Dimension,
)
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction

REJECTED_SALES = "nds_rejected_sales"

_SWAPPED_MEASURES = ("gross_margin_percentage", "gross_income")


def build_normalised(
    draft: Transaction, staging: DataFrame, exchange_measures: bool = False
) -> None:
    """Rebuild the whole normalised layer. Invalid staging rows are quarantined with a rejection reason.

    `exchange_measures` swaps the income and margin columns, as the legacy positional insert did,
    for comparison with a warehouse that was loaded that way.
    """
    if exchange_measures:
        staging = swap_measures(staging)
    write_dimensions(draft, staging)
    write_sales(draft, staging)


def write_dimensions(draft: Transaction, staging: DataFrame) -> None:
    """Overwrite the four dimensions with the members extracted from the accepted sales."""
    members = assign_member_ids(extract_members(accepted_sales(staging)))
    run_concurrently(
        draft.spark,
        [
            partial(draft.replace, table.name, dimension_rows(members, d))
            for d, table in NORMALISED.dimensions.items()
        ],
    )


def write_sales(draft: Transaction, staging: DataFrame) -> dict[str, int]:
    """Overwrite the sales table using the transaction's dimension ids, validate it and return its quality counts."""
    dimensions = LayerTables(draft, NORMALISED).dimensions
    # Sampling unfiltered staging reads only the key columns; sampling accepted rows would validate every column.
    hot_keys = hot_keys_of(to_normalised_schema(staging))
    sales = lookup_dimension_ids(accepted_sales(staging), dimensions, hot_keys).select(
        *NDS_SALES.columns
    )
    run_concurrently(
        draft.spark,
        [
            partial(draft.replace, NDS_SALES.name, sales),
            partial(draft.replace, REJECTED_SALES, rejected_sales(staging)),
            partial(validate_dimensions, draft, NORMALISED),
        ],
    )
    return validate_sales(draft, NORMALISED)


def refresh_dimension(
    draft: Transaction, staging: DataFrame, dimension: Dimension, **aggregates: Column
) -> DataFrame:
    """Overwrite one dimension with all valid natural keys in staging, even from rows that are otherwise invalid.

    Surrogate keys are reassigned, so the sales table must be rewritten afterwards. Returns the new
    dimension rows, with any `aggregates` computed over each member's staging rows.
    """
    table = NORMALISED.dimensions[dimension]
    key = [
        _cast_to_target_type(column).alias(column) for column in dimension.natural_key
    ]
    members = assign_member_ids(
        staging.withColumnsRenamed(STAGING_TO_NORMALISED_NAMES)
        .groupBy(*key)
        .agg(
            lit(dimension.name).alias("dimension"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .filter(all_present(*dimension.natural_key) & ~exceeds_any_width(table.widths))
    )
    stored = draft.replace(table.name, dimension_rows(members, dimension))
    enforce(
        {f"natural key of {table.name}": key_violations(stored, dimension.natural_key)}
    )
    return dimension_rows(members, dimension, *aggregates) if aggregates else stored


def to_normalised_schema(staging: DataFrame) -> DataFrame:
    """Rename staging columns and round decimals to match the normalised layer. Values that overflow become null."""
    return staging.withColumnsRenamed(STAGING_TO_NORMALISED_NAMES).withColumns(
        {c: _cast_to_target_type(c) for c in NORMALISED.decimals}
    )


def accepted_sales(staging: DataFrame) -> DataFrame:
    """Return the valid staging rows, converted to the normalised schema."""
    return to_normalised_schema(staging.filter(~any_of(rejection_rules().values())))


def rejected_sales(staging: DataFrame) -> DataFrame:
    """Return the invalid staging rows unchanged, with every violated rule listed in `reason`."""
    rules = rejection_rules()
    return compact_partitions(staging.filter(any_of(rules.values()))).withColumn(
        "reason", concat_matching_labels(rules)
    )


def rejection_rules() -> dict[str, Column]:
    """Return the predicates that reject a staging row from the normalised layer, keyed by rule name."""
    key_columns = [
        NORMALISED_TO_STAGING_NAMES.get(column, column) for column in KEY_COLUMNS
    ]
    return {
        **{f"{column}_null": isnull(column) for column in key_columns},
        **width_violations(NORMALISED.widths),
        **{
            f"{column}_overflow": overflows(column, target_type)
            for column, target_type in NORMALISED.decimals.items()
        },
    }


def swap_measures(staging: DataFrame) -> DataFrame:
    """Swap the values of the income and margin columns."""
    return staging.withColumns(
        {
            column: col(other)
            for column, other in zip(_SWAPPED_MEASURES, reversed(_SWAPPED_MEASURES))
        }
    )


def swapped_measures_report(staging: DataFrame) -> DataFrame:
    """Return each invoice's two measures as `exchange_measures` stores them, and whether both fit their decimal types."""
    both_fit = ~any_of(
        overflows(column, NORMALISED.decimals[column]) for column in _SWAPPED_MEASURES
    )
    return swap_measures(staging).select(
        "invoice_id",
        *[
            when(both_fit, _cast_to_target_type(column)).alias(column)
            for column in _SWAPPED_MEASURES
        ],
        both_fit.alias("fits"),
    )


def _cast_to_target_type(column: str) -> Column:
    target_type = NORMALISED.decimals.get(column)
    return col(column) if target_type is None else try_cast_decimal(column, target_type)
