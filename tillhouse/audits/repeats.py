"""Detect duplicate sales, including those recorded under different invoice ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tillhouse.functions.conditions import all_present
from tillhouse.functions.dates import second_of_day
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.components import group_by_shared_keys
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ordered import OrderedGroups, previous_row
from tillhouse.operators.sizes import materialise_unless_small
from tillhouse.sources.warehouse import Transaction, Snapshot

DOUBLE_CHARGE_WINDOW_SECONDS = 120
KNOWN_INVOICES_FILTER = "known_invoices_filter"

_PURCHASE_MATCH_COLUMNS = (
    "branch",
    "city",
    "sale_date",
    "product_line",
    "unit_price",
    "quantity",
    "payment_method",
)
_SALE_MATCH_COLUMNS = ("branch", "city", "sold_at", "product_line", "total")


def find_double_charges(
    staging: DataFrame, within_seconds: int = DOUBLE_CHARGE_WINDOW_SECONDS
) -> DataFrame:
    """Find likely double charges: invoices at most `within_seconds` after an identical purchase in the same store."""
    purchases = (
        staging.select(
            *_PURCHASE_MATCH_COLUMNS,
            second_of_day("sale_time").alias("second"),
            "invoice_id",
            "total"
        )
        .filter(all_present(*_PURCHASE_MATCH_COLUMNS, "second"))
        .filter(col("quantity") > 0)
    )
    purchase_groups = OrderedGroups.of(
        purchases, _PURCHASE_MATCH_COLUMNS, ["second", "invoice_id"]
    )
    previous = col("earlier")
    gap = col("second") - previous["second"]
    return (
        purchase_groups.annotate(
            purchases, earlier=previous_row("second", "invoice_id")
        )
        .filter(gap <= within_seconds)
        .select(
            "invoice_id",
            previous["invoice_id"].alias("earlier_invoice_id"),
            gap.alias("gap_seconds"),
            "total",
        )
    )


def group_reissued_invoices(feed: DataFrame) -> DataFrame:
    """Group invoice ids of the same sale, linked by feed records that match on store, time, product line and total."""
    records = feed.filter(
        ~col("is_void") & all_present("invoice_id", *_SALE_MATCH_COLUMNS)
    )
    members = group_by_shared_keys(
        records.select("invoice_id", *_SALE_MATCH_COLUMNS),
        "invoice_id",
        _SALE_MATCH_COLUMNS,
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(members, materialise_unless_small(group_sizes), ["group_id"])


def write_invoice_bloom_filter(txn: Transaction, *tables: DataFrame) -> None:
    """Write a Bloom filter of the invoice ids in `tables`, using 1.5 bytes per id."""
    ids = union_all(table.select("invoice_id") for table in tables)
    bloom_filter = BloomFilter.of(ids.dropna(), "invoice_id", capacity=ids.count())
    txn.replace(KNOWN_INVOICES_FILTER, bloom_filter.blocks)
    txn.notes[KNOWN_INVOICES_FILTER] = bloom_filter.block_count


def probe_invoice_bloom_filter(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Flag Bloom filter hits as `maybe_known`. Only those ids need an exact key check; the rest are new."""
    bloom_filter = BloomFilter(
        snapshot.read(KNOWN_INVOICES_FILTER), snapshot.notes[KNOWN_INVOICES_FILTER]
    )
    return bloom_filter.probe(
        incoming.filter(isnotnull("invoice_id")), "invoice_id", "maybe_known"
    )
