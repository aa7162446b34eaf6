"""Incremental load of the normalised layer: extend dimensions with stable surrogate keys and upsert staged invoices."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.sizes import guard_broadcast
from tillhouse.operators.skew import HotKeys, hot_keys_of, no_hot_keys
from tillhouse.plans import normalise
from tillhouse.plans.dimensions import (
    MEMBER_KEY,
    lookup_dimension_ids,
    dimension_rows,
    fits,
    unpivot_dimension_ids,
    extract_members,
    dimensions_to_members,
    assign_member_ids,
)
from tillhouse.schemas import DAY, DIMENSIONS, NORMALISED, STAR, Dimension
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction


@dataclass(frozen=True)
class ChangeSet:
    """Changes to merge into a layer: `sales` with natural keys, and merge actions (`fates`) for existing rows.

    Includes the sales' dimension `members` and `hot_keys`, so a multi-layer job computes them only once.
    """

    sales: DataFrame
    fates: DataFrame
    members: DataFrame
    hot_keys: HotKeys

    @classmethod
    def of(cls, sales: DataFrame, voided: DataFrame | None) -> Self:
        """Build a change set that upserts the sales and deletes the voided invoices."""
        invoice_ids = union_all(
            df.select("invoice_id") for df in (sales, voided) if df is not None
        ).distinct()
        return cls(
            sales,
            assign_merge_actions(invoice_ids, lit(True)),
            extract_members(sales),
            hot_keys_of(sales),
        )


def find_new_members(
    candidates: DataFrame, stored: LayerTables, reserved_ids: DataFrame | None = None
) -> DataFrame:
    """Return the candidates missing from the stored dimensions, with ids continuing from each dimension's maximum.

    `candidates` must be distinct. New ids also exceed any in `reserved_ids` (`dimension`, `member_id`).
    """
    existing = dimensions_to_members(stored.dimensions)
    used_ids = existing if reserved_ids is None else union_all([existing, reserved_ids])
    max_ids = dict(
        used_ids.groupBy("dimension").agg(coalesce_zero(F.max("member_id"))).collect()
    )
    id_offset = coalesce(
        *[when(col("dimension") == d.name, max_ids.get(d.name, 0)) for d in DIMENSIONS]
    )
    new_members = lookup(
        candidates, existing, MEMBER_KEY, "anti", nulls_match=True, hot_keys=no_hot_keys
    )
    return assign_member_ids(new_members).withColumn(
        "member_id", col("member_id") + id_offset
    )


def extend_from_staging(
    draft: Transaction, stored: LayerTables, staging: DataFrame
) -> dict[Dimension, DataFrame]:
    """Add valid new natural keys from staging to the dimensions and return their rows with an `is_new` flag."""
    candidates = extract_members(normalise.to_normalised_schema(staging)).filter(
        fits(NORMALISED)
    )
    return _write_extended_dimensions(
        draft, stored, find_new_members(candidates, stored)
    )


def merge_staging(
    draft: Transaction,
    stored: LayerTables,
    staging: DataFrame,
    voided: DataFrame | None = None,
) -> DataFrame:
    """Upsert valid staged rows, quarantine the rest, and return the merged sales with their `origin`."""
    merged, _ = run_concurrently(
        draft.spark,
        [
            partial(
                upsert_sales,
                draft,
                stored,
                ChangeSet.of(normalise.accepted_sales(staging), voided),
            ),
            partial(
                draft.replace,
                normalise.REJECTED_SALES,
                normalise.rejected_sales(staging),
            ),
        ],
    )
    return _with_origin(merged)


def upsert_sales(
    draft: Transaction, stored: LayerTables, changes: ChangeSet
) -> DataFrame:
    """Merge a change set into a layer and return the result of `merge_rows`.

    An incoming invoice replaces all existing rows with its id. Other rows, even invalid ones, are unchanged unless
    their invoice is voided. New members skip ids referenced by existing sales, so an orphaned foreign key never
    resolves to a new member. Each file is sorted by date id to enable data skipping in monthly reports.
    """
    table = stored.layer.sales
    max_used_ids = unpivot_dimension_ids(
        stored.sales.agg(*[F.max(d.id).alias(d.id) for d in DIMENSIONS])
    )
    dimensions = _write_extended_dimensions(
        draft, stored, find_new_members(changes.members, stored, max_used_ids)
    )
    id_lookups = {
        d: df.groupBy(*d.natural_key).agg(F.min(d.id).alias(d.id))
        for d, df in dimensions.items()
    }

    incoming = lookup_dimension_ids(changes.sales, id_lookups, changes.hot_keys).select(
        *table.columns
    )
    # Normalised sales may contain null or duplicate invoice ids; the star schema never does.
    is_keyed = stored.layer is STAR
    return merge_rows(
        draft, table.name, stored.sales, incoming, changes.fates, [DAY.id], is_keyed
    )


def assign_merge_actions(invoices: DataFrame, is_applied: Column) -> DataFrame:
    """Set each invoice's `fate` to "displaced" if its change is applied, else "spared". Invoice ids must be unique."""
    return invoices.select(
        "invoice_id", when(is_applied, "displaced").otherwise("spared").alias("fate")
    )


def merge_rows(
    draft: Transaction,
    table_name: str,
    stored: DataFrame,
    incoming: DataFrame,
    merge_actions: DataFrame,
    sort_columns: Sequence[str] = (),
    is_keyed: bool = False,
) -> DataFrame:
    """Overwrite a table with the incoming rows and the stored rows not marked "displaced", in a single pass.

    Reads back and returns all rows, including "displaced" ones, with their `fate`: "new" if incoming, otherwise
    the value in `merge_actions` or "kept". Output is partitioned by `fate`, so changes can be read without a full scan.
    Set `is_keyed` for tables keyed by invoice id to skip hot key detection; it does not affect the result.
    """
    hot_keys = no_hot_keys if is_keyed else None
    existing = lookup(
        stored, merge_actions, ["invoice_id"], "left", hot_keys=hot_keys
    ).fillna({"fate": "kept"})
    merged = existing.unionByName(
        incoming.withColumn("fate", lit("new"))
    ).sortWithinPartitions("fate", *sort_columns)
    return draft.replace_labelled(table_name, merged, "fate", left_out="displaced")


def untouched(
    sales: DataFrame, upserted: DataFrame, voided: DataFrame | None = None
) -> DataFrame:
    """Return the sales whose invoice is neither upserted nor voided."""
    affected_ids = union_all(
        df.select("invoice_id") for df in (upserted, voided) if df is not None
    )
    return lookup(sales, affected_ids, ["invoice_id"], "anti")


def _with_origin(merged: DataFrame) -> DataFrame:
    replaced_ids = (
        merged.filter("fate = 'displaced'")
        .select("invoice_id")
        .distinct()
        .withColumn("origin", lit("updated"))
    )
    upserted = merged.filter("fate = 'new'").join(
        guard_broadcast(replaced_ids), "invoice_id", "left"
    )
    unchanged = merged.filter("fate IN ('kept', 'spared')").withColumn(
        "origin", lit("kept")
    )
    return unchanged.unionByName(upserted.fillna({"origin": "inserted"})).drop("fate")


def _write_extended_dimensions(
    draft: Transaction, stored: LayerTables, new_members: DataFrame
) -> dict[Dimension, DataFrame]:
    def write_dimension(dimension: Dimension) -> DataFrame:
        existing = stored.dimensions[dimension].withColumn("is_new", lit(False))
        new_rows = dimension_rows(new_members, dimension).withColumn(
            "is_new", lit(True)
        )
        return draft.replace_labelled(
            stored.layer.dimensions[dimension].name,
            existing.unionByName(new_rows),
            "is_new",
        )

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                draft.spark,
                [partial(write_dimension, dimension) for dimension in DIMENSIONS],
            ),
        )
    )
