"""Merge the till feed into staging.

The ordering columns of the latest delivery are stored as a high-water mark for every invoice, including voided ones.
Merges are therefore idempotent and can run in any order: an older delivery never overwrites a newer one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from tillhouse.incremental.deliveries import (
    ORDERING_COLUMNS,
    deduplicate_by_invoice,
    with_sale_date_and_time,
)
from tillhouse.incremental.normalised import untouched
from tillhouse.operators.constraints import enforce, exceeds_any_width
from tillhouse.operators.joins import lookup
from tillhouse.operators.parallel import run_concurrently
from tillhouse.schemas import TIMESTAMP, LONG, STAGING, TEXT, Table, build_schema
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.warehouse import Transaction, Snapshot

DELIVERIES_WITHOUT_ID = "deliveries_without_id"
DELIVERY_RANKS = Table(
    "delivery_ranks",
    build_schema(invoice_id=TEXT, received_at=TIMESTAMP, delivery_id=LONG),
)
VOIDED_INVOICES = Table("voided_invoices", build_schema(invoice_id=TEXT))


def merge_feed(
    draft: Transaction, staging: DataFrame, feed: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert each invoice's latest delivery into staging, or delete the invoice if that delivery is a void.

    Deliveries without an invoice id are quarantined, and voided invoices are recorded for downstream layers. If
    `strict`, text exceeding a staging column width raises ConstraintViolation. Returns the rows with their `origin`.
    """
    with scratch_scope():
        latest = materialise(drop_stale_deliveries(draft, deduplicate_by_invoice(feed)))
        incoming = with_sale_date_and_time(latest.filter(~col("is_void"))).to(
            staging.schema
        )
        if strict:
            enforce(
                {
                    f"widths of {STAGING.name}": incoming.filter(
                        exceeds_any_width(STAGING.widths)
                    )
                }
            )
        existing_ids = staging.select("invoice_id", lit("updated").alias("origin"))
        upserted = lookup(incoming, existing_ids, ["invoice_id"], "left").fillna(
            {"origin": "inserted"}
        )
        merged = (
            untouched(staging, latest)
            .withColumn("origin", lit("kept"))
            .unionByName(upserted)
        )
        written, *_ = run_concurrently(
            draft.spark,
            [
                partial(draft.replace_labelled, STAGING.name, merged, "origin"),
                partial(
                    draft.append,
                    VOIDED_INVOICES.name,
                    latest.filter("is_void").select("invoice_id"),
                ),
                partial(note_ranks, draft, latest),
                partial(set_aside_without_id, draft, feed),
            ],
        )
    return written


def drop_stale_deliveries(snapshot: Snapshot, latest: DataFrame) -> DataFrame:
    """Drop deliveries older than their invoice's high-water mark. `latest` must have one row per invoice."""
    if DELIVERY_RANKS.name not in snapshot:
        return latest
    high_water_marks = snapshot.read(DELIVERY_RANKS.name).select(
        "invoice_id", struct(*ORDERING_COLUMNS).alias("merged")
    )
    joined = lookup(latest, high_water_marks, ["invoice_id"], "left")
    return joined.filter(
        isnull("merged") | (struct(*ORDERING_COLUMNS) >= col("merged"))
    ).drop("merged")


def note_ranks(draft: Transaction, latest: DataFrame) -> None:
    """Update the high-water marks of the invoices being merged."""
    unchanged = untouched(
        draft.read_or_empty(DELIVERY_RANKS.name, DELIVERY_RANKS.schema), latest
    )
    draft.replace(
        DELIVERY_RANKS.name,
        unchanged.unionByName(latest.select(*DELIVERY_RANKS.columns)),
    )


def set_aside_without_id(draft: Transaction, feed: DataFrame) -> None:
    """Quarantine deliveries with a null invoice id."""
    set_aside(draft, DELIVERIES_WITHOUT_ID, feed.filter(isnull("invoice_id")))


def set_aside(draft: Transaction, name: str, rows: DataFrame) -> None:
    """Add rows to a quarantine table, deduplicating so that replaying a feed is idempotent."""
    draft.replace(
        name, draft.read_or_empty(name, rows.schema).unionByName(rows).distinct()
    )
