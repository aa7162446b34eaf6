"""Streaming totals that count each invoice once and retract its previous amounts when it changes.

The state store tracks the selected delivery for each invoice. When that changes, the previous delivery is reversed
in a ledger and the delta is applied to the totals. The state also tracks the hours in which an invoice's
deliveries were received, so ledger reads are pruned to those hours and skipped for new invoices.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from tillhouse.functions.amounts import round_to_cents, coalesce_zero, safe_divide
from tillhouse.functions.conditions import all_present
from tillhouse.functions.dates import epoch_hour, start_of_hour, utc_hour_start
from tillhouse.incremental.deliveries import (
    FIRST,
    LATEST,
    ORDERING_COLUMNS,
    VersionSelector,
    compute_ledger_entries,
    deduplicate_by_invoice,
)
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.operators.periods import overlaps, distinct_periods
from tillhouse.schemas import SOURCE_SUM, TIMESTAMP, LONG, TEXT, Table, build_schema
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction, Snapshot
from tillhouse.streaming.runner import StreamRunner

_METRIC_TYPES = dict(invoice_count=LONG, bill_count=LONG, total_sum=SOURCE_SUM)


def _totals_table(name: str, **key_types: DataType) -> KeyedTable:
    return KeyedTable(
        Table(name, build_schema(**key_types, **_METRIC_TYPES)), key=tuple(key_types)
    )


CITY_PAYMENT_TOTALS = _totals_table(
    "city_payment_totals", city=TEXT, payment_method=TEXT
)
HOURLY_TOTALS = _totals_table(
    "hourly_branch_totals", branch=TEXT, city=TEXT, hour_start=TIMESTAMP
)


def start_city_payment_totals(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Start aggregating revenue by city and payment method, counting each invoice's latest delivery unless void."""
    return _start_totals_stream(runner, feed, CITY_PAYMENT_TOTALS, LATEST)


def city_payment_totals(source: Snapshot) -> DataFrame:
    """Return the invoice count and revenue for each city and payment method with at least one active invoice."""
    return CITY_PAYMENT_TOTALS.read(source).drop("bill_count")


def start_hourly_totals(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Start aggregating revenue by store and UTC hour of sale as first recorded, ignoring corrections and voids."""
    sales = feed.filter(~col("is_void") & all_present("sold_at", "total"))
    return _start_totals_stream(
        runner,
        sales.withColumn("hour_start", utc_hour_start("sold_at")),
        HOURLY_TOTALS,
        FIRST,
    )


def hourly_totals(source: Snapshot) -> DataFrame:
    """Return the invoice count, revenue and mean bill for each store and hour."""
    mean_bill = safe_divide(col("total_sum"), col("bill_count"))
    return (
        HOURLY_TOTALS.read(source).withColumn("mean_bill", mean_bill).drop("bill_count")
    )


def _start_totals_stream(
    runner: StreamRunner, feed: DataFrame, totals: KeyedTable, pick: VersionSelector
) -> StreamingQuery:
    deliveries = feed.select(
        "invoice_id",
        *ORDERING_COLUMNS,
        "is_void",
        *totals.key,
        round_to_cents("total").alias("total"),
    )
    received_hours = collect_set(epoch_hour("received_at"))
    invoices = deduplicate_by_invoice(
        deliveries, pick, when(count("*") > 1, received_hours).alias("hours")
    )
    return runner.start_batches(
        totals.table.name,
        invoices,
        "update",
        partial(_upsert_totals, totals=totals, pick=pick),
    )


def _upsert_totals(
    draft: Transaction, batch: DataFrame, totals: KeyedTable, pick: VersionSelector
) -> None:
    ledger_name = f"{totals.table.name}_ledger"
    sorted_entries = _build_ledger_entries(
        draft, batch, ledger_name, pick
    ).sortWithinPartitions("received_at")
    entries = draft.append(ledger_name, sorted_entries).filter(~col("is_void"))
    sign = col("sign")
    deltas = entries.select(
        *totals.key,
        sign.alias("invoice_count"),
        when(isnotnull("total"), sign).alias("bill_count"),
        (sign * col("total")).alias("total_sum"),
    )
    current_totals = totals.rows_for(draft, entries)
    updated_totals = (
        current_totals.unionByName(deltas)
        .groupBy(*totals.key)
        .agg(*_totals_aggregates())
    )
    totals.merge(draft, updated_totals, delete=col("invoice_count") == 0)


def _build_ledger_entries(
    source: Snapshot, batch: DataFrame, ledger_name: str, pick: VersionSelector
) -> DataFrame:
    """Build the ledger entries for a micro-batch. Invoices with a single delivery skip the ledger lookup."""
    positive_sign = {"sign": lit(1)}
    if ledger_name not in source:
        return batch.drop("hours").withColumns(positive_sign)
    batch = materialise(batch, source.spark)
    new = batch.filter(isnull("hours"))
    resent = batch.filter(isnotnull("hours"))
    hour_ranges = [
        (start_of_hour(hour), start_of_hour(hour + 1))
        for hour in distinct_periods(resent, explode("hours"))
    ]
    ledger = source.read(ledger_name).filter(overlaps(hour_ranges, "received_at"))
    return (
        new.drop("hours")
        .withColumns(positive_sign)
        .unionByName(compute_ledger_entries(resent.drop("hours"), ledger, pick))
    )


def _totals_aggregates() -> list[Column]:
    return [
        F.sum("invoice_count").alias("invoice_count"),
        coalesce_zero(F.sum("bill_count")).alias("bill_count"),
        when(F.sum("bill_count") > 0, coalesce_zero(F.sum("total_sum"))).alias(
            "total_sum"
        ),
    ]
