"""Deduplicate deliveries by invoice and compute ledger entries for superseded versions.

A till resends the full invoice for each correction or void. Deliveries are ordered by `received_at`, then
by `delivery_id`. Deduplication uses an aggregate rather than a window, so invoices with many deliveries
are partially aggregated before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, stack, struct, when

from tillhouse.functions.dates import date_parts, utc_date, utc_time
from tillhouse.operators.joins import lookup

VersionSelector = Callable[[Column], Column]
LATEST: VersionSelector = F.max
FIRST: VersionSelector = F.min

ORDERING_COLUMNS = ("received_at", "delivery_id")
LATE_AFTER_SECONDS = 24 * 3600


def deduplicate_by_invoice(
    deliveries: DataFrame, pick: VersionSelector = LATEST, *aggregates: Column
) -> DataFrame:
    """Return one delivery per non-null invoice id, with optional aggregates over all of its deliveries."""
    grouped = deliveries.filter(isnotnull("invoice_id")).groupBy("invoice_id")
    deduplicated = grouped.agg(
        pick(_version_struct(deliveries)).alias("picked"), *aggregates
    )
    return deduplicated.select("*", "picked.*").drop("picked")


def with_sale_date_and_time(deliveries: DataFrame) -> DataFrame:
    """Add the staging date and time columns, derived from `sold_at` in UTC."""
    date = utc_date("sold_at")
    return deliveries.withColumns(
        {"sale_date": date, **date_parts(date), "sale_time": utc_time("sold_at")}
    )


def compute_ledger_entries(
    incoming: DataFrame, ledger: DataFrame, pick: VersionSelector = LATEST
) -> DataFrame:
    """Return the ledger entries to append for a batch of incoming deliveries.

    The ledger has the columns of `incoming` plus `sign`: 1 records a delivery as the current version of
    its invoice, and -1 reverses it. Sums weighted by sign therefore always reflect the current state.
    Superseded or already recorded deliveries produce no entries, so applying a batch is idempotent.
    """
    existing = lookup(ledger.filter(col("sign") == 1), incoming, ["invoice_id"], "semi")
    versions = (
        incoming.filter(isnotnull("invoice_id"))
        .withColumn("sign", lit(0))
        .unionByName(existing)
    )
    version = _version_struct(incoming)
    changed = (
        versions.groupBy("invoice_id")
        .agg(
            pick(when(col("sign") == 1, version)).alias("before"),
            pick(version).alias("after"),
        )
        .filter(~col("before.delivery_id").eqNullSafe(col("after.delivery_id")))
    )
    entries = changed.select(
        "invoice_id",
        stack(lit(2), lit(-1), col("before"), lit(1), col("after")).alias(
            "sign", "version"
        ),
    )
    return (
        entries.filter(isnotnull("version"))
        .select("*", "version.*")
        .select(*incoming.columns, "sign")
    )


def _version_struct(deliveries: DataFrame) -> Column:
    return struct(
        *ORDERING_COLUMNS, *deliveries.drop("invoice_id", *ORDERING_COLUMNS).columns
    )
