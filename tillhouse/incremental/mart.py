"""Incrementally maintain a daily summary per store from new, corrected and voided invoices.

A group's maximum total cannot be updated by subtraction, so affected groups are re-aggregated from a narrow
invoice ledger stored alongside the summary. The ledger is clustered by date, so re-aggregation reads only the
affected dates. A second copy of its positive entries (bookings) is clustered by a hash of the invoice id, so a
correction can look up the version it replaces without scanning every date.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnull, lit, when

from tillhouse.functions.amounts import round_to_cents
from tillhouse.functions.dates import month_start, utc_date
from tillhouse.incremental.deliveries import compute_ledger_entries
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.operators.joins import lookup
from tillhouse.operators.periods import cluster_by_time, overlaps
from tillhouse.operators.slots import sort_by_slot, prune_by_slot
from tillhouse.schemas import (
    BILL_AMOUNT,
    DATE,
    SOURCE_SUM,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    TEXT,
    Table,
    build_schema,
)
from tillhouse.sources.warehouse import Transaction

_GROUP_KEY_TYPES = dict(sale_date=DATE, branch=TEXT, city=TEXT)
_INVOICE_SCHEMA = build_schema(
    invoice_id=TEXT,
    received_at=TIMESTAMP,
    delivery_id=LONG,
    is_void=BOOLEAN,
    **_GROUP_KEY_TYPES,
    total=BILL_AMOUNT
)

LEDGER = "daily_mart_ledger"
BOOKINGS = "daily_mart_bookings"
DAILY_MART = KeyedTable(
    Table(
        "daily_mart",
        build_schema(
            **_GROUP_KEY_TYPES,
            invoice_count=LONG,
            total_sum=SOURCE_SUM,
            largest_total=BILL_AMOUNT
        ),
    ),
    key=tuple(_GROUP_KEY_TYPES),
)


def initialise_mart(draft: Transaction, staging: DataFrame) -> None:
    """Rebuild the summary from staging. Staged invoices have null ordering columns, so any delivery supersedes them."""
    invoices = _to_invoice_schema(staging.withColumn("is_void", lit(False)))
    ledger = draft.replace(
        LEDGER, _cluster_by_date(invoices.withColumn("sign", lit(1)))
    )
    draft.replace(BOOKINGS, sort_by_slot(ledger, "invoice_id"))
    DAILY_MART.replace(draft, _aggregate_ledger(ledger))


def apply_deliveries(draft: Transaction, deliveries: DataFrame) -> None:
    """Recompute the groups that the delivered invoices enter or leave. This operation is idempotent."""
    incoming = _to_invoice_schema(
        deliveries.withColumn("sale_date", utc_date("sold_at"))
    )
    bookings = prune_by_slot(draft.read(BOOKINGS), incoming, "invoice_id")
    entries = draft.append(
        LEDGER, _cluster_by_date(compute_ledger_entries(incoming, bookings))
    )
    draft.append(BOOKINGS, sort_by_slot(entries.filter(col("sign") == 1), "invoice_id"))
    sale_entries = entries.filter(~col("is_void"))
    affected_dates = {
        row.sale_date for row in sale_entries.select("sale_date").distinct().collect()
    }
    date_filter = overlaps(
        [(date, date) for date in affected_dates - {None}], "sale_date"
    )
    if None in affected_dates:
        date_filter |= isnull("sale_date")
    ledger = draft.read(LEDGER).filter(date_filter)
    groups = _aggregate_ledger(
        lookup(ledger, sale_entries, list(_GROUP_KEY_TYPES), "semi", nulls_match=True)
    )
    DAILY_MART.merge(draft, groups, delete=col("invoice_count") == 0)


def split_feed_by_month(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of the feed per UTC month of `received_at`, oldest first."""
    months = feed.select(month_start(utc_date("received_at")).alias("start")).distinct()
    for bounds in sorted(months.select("start", add_months("start", 1)).collect()):
        start, end = (datetime.combine(day, time(), UTC) for day in bounds)
        yield feed.filter((col("received_at") >= start) & (col("received_at") < end))


def _to_invoice_schema(sales: DataFrame) -> DataFrame:
    return sales.withColumn("total", round_to_cents("total")).to(_INVOICE_SCHEMA)


def _cluster_by_date(entries: DataFrame) -> DataFrame:
    return cluster_by_time(entries, "sale_date", col("sale_date"))


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    counts_by_total = (
        ledger.filter(~col("is_void"))
        .groupBy(*_GROUP_KEY_TYPES, "total")
        .agg(F.sum("sign").alias("invoices"))
    )
    active_total = when(col("invoices") > 0, col("total"))
    return counts_by_total.groupBy(*_GROUP_KEY_TYPES).agg(
        F.sum("invoices").alias("invoice_count"),
        F.sum(active_total * col("invoices")).alias("total_sum"),
        F.max(active_total).alias("largest_total"),
    )
