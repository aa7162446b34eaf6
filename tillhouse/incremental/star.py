"""Incrementally update the star schema, preserving surrogate keys so extracts and saved filters stay valid."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.conditions import concat_matching_labels
from tillhouse.incremental.normalised import (
    ChangeSet,
    find_new_members,
    untouched,
    upsert_sales,
)
from tillhouse.operators.constraints import exceeds_any_width, width_violations
from tillhouse.operators.joins import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.plans.dimensions import (
    lookup_dimension_ids,
    dimension_rows,
    extract_members,
    validate_sales,
)
from tillhouse.plans.normalise import accepted_sales
from tillhouse.plans.star import REJECTED_SALES
from tillhouse.schemas import STAR, Layer
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction


def merge_into_star(
    draft: Transaction, staging: DataFrame, voided: DataFrame | None = None
) -> None:
    """Upsert staged invoices into the star schema. The facts match a full rebuild, but surrogate keys are preserved.

    Rows rejected by the normalised layer are ignored. An accepted row replaces its invoice's fact or, if its
    store or product exceeds the star's column widths, moves the invoice to the rejected sales table.
    `voided` invoices are deleted from both tables unless they have been staged again.
    """
    accepted = accepted_sales(staging)
    is_oversized = exceeds_any_width(STAR.widths)
    oversized = accepted.filter(is_oversized).withColumn(
        "reason", concat_matching_labels(width_violations(STAR.widths))
    )
    prior_rejects = untouched(
        draft.read_or_empty(REJECTED_SALES.name, REJECTED_SALES.schema),
        accepted,
        voided,
    )
    deletes = oversized if voided is None else union_all([oversized, voided])
    facts, _ = run_concurrently(
        draft.spark,
        [
            partial(
                upsert_sales,
                draft,
                LayerTables(draft, STAR),
                ChangeSet.of(accepted.filter(~is_oversized), deletes),
            ),
            partial(
                draft.replace,
                REJECTED_SALES.name,
                prior_rejects.unionByName(oversized.to(REJECTED_SALES.schema)),
            ),
        ],
    )
    validate_sales(draft, STAR, facts.filter(col("fate") == "new"))


def assign_surrogate_keys(
    draft: Transaction, layer: Layer, sales: DataFrame
) -> DataFrame:
    """Append missing members to the layer's dimensions and return the sales with their four surrogate keys."""
    new_members = find_new_members(extract_members(sales), LayerTables(draft, layer))
    run_concurrently(
        draft.spark,
        [
            partial(draft.append, table.name, dimension_rows(new_members, d))
            for d, table in layer.dimensions.items()
        ],
    )
    # Join products first: a small batch's size estimate is only reliable before its first join.
    return lookup_dimension_ids(
        sales, dict(reversed(LayerTables(draft, layer).dimensions.items()))
    )
