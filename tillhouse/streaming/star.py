"""Maintain a star schema incrementally from the till stream.

The state store holds the latest delivery of each invoice, so a micro-batch contains exactly the facts to insert,
update or delete. Dimension rows are inserted before the facts that reference them, and their surrogate keys never
change. The tables mirror the batch star schema, with a `live_` prefix.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.amounts import try_cast_decimal, overflows
from tillhouse.functions.conditions import any_of, concat_matching_labels
from tillhouse.incremental.deliveries import ORDERING_COLUMNS, with_sale_date_and_time
from tillhouse.incremental.keyed import MergeOnReadTables, KeyedTable
from tillhouse.incremental.star import assign_surrogate_keys
from tillhouse.operators.joins import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.schemas import (
    SOURCE_DECIMAL,
    FACT_SALES,
    MONEY,
    STAGING_TO_NORMALISED_NAMES,
    SALE_FIELDS,
    STAR,
    TEXT,
    TILL_FEED,
    Layer,
    Table,
    build_schema,
)
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction, Snapshot
from tillhouse.streaming.runner import StreamRunner

# Only unit price and total are rounded to cents. The other measures keep their source type, so they cannot overflow.
_MONEY_COLUMNS = ("unit_price", "total")
_FACT_TYPES = FACT_SALES.types | {
    column: SOURCE_DECIMAL
    for column in FACT_SALES.decimals
    if column not in _MONEY_COLUMNS
}

LIVE_STAR = Layer(
    Table(f"live_{FACT_SALES.name}", build_schema(**_FACT_TYPES)),
    {
        dimension: Table(f"live_{table.name}", table.schema)
        for dimension, table in STAR.dimensions.items()
    },
)
FACTS = KeyedTable(LIVE_STAR.sales, key=("invoice_id",))
REJECTED_DELIVERIES = KeyedTable(
    Table("rejected_deliveries", build_schema(**TILL_FEED.types, reason=TEXT)),
    key=("delivery_id",),
)


def start_star(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Start the star schema query. Non-void deliveries with a null field or an overflowing amount are quarantined."""
    if LIVE_STAR.sales.name not in runner.warehouse.snapshot():
        with runner.warehouse.draft() as draft:
            for table in LIVE_STAR.tables:
                draft.create(table.name, table.schema)

    is_rejected = ~col("is_void") & any_of(_rejection_conditions().values())
    # Group each rejected delivery separately so that it neither supersedes nor is superseded by another.
    latest_deliveries = (
        feed.filter(is_rejected | isnotnull("invoice_id"))
        .groupBy(
            "invoice_id", when(is_rejected, col("delivery_id")).alias("rejected_id")
        )
        .agg(
            F.max(
                struct(
                    *ORDERING_COLUMNS,
                    *feed.drop("invoice_id", *ORDERING_COLUMNS).columns,
                )
            ).alias("winner")
        )
        .select("invoice_id", "winner.*", isnotnull("rejected_id").alias("is_rejected"))
    )
    return runner.start_batches("star", latest_deliveries, "update", _apply_batch)


def read_live_star(snapshot: Snapshot) -> LayerTables:
    """Return the star schema tables as of a snapshot, for use by the reporting model."""
    return LayerTables(MergeOnReadTables(snapshot), LIVE_STAR)


def _rejection_conditions() -> dict[str, Column]:
    null_checks = {f"{field}_null": isnull(field) for field in SALE_FIELDS}
    return null_checks | {
        f"{field}_overflow": overflows(field, MONEY) for field in _MONEY_COLUMNS
    }


def _apply_batch(draft: Transaction, batch: DataFrame) -> None:
    deliveries = materialise(batch, draft.spark)
    rejected = deliveries.filter("is_rejected").withColumn(
        "reason", concat_matching_labels(_rejection_conditions())
    )
    run_concurrently(
        draft.spark,
        [
            partial(REJECTED_DELIVERIES.merge, draft, rejected),
            partial(_upsert_facts, draft, deliveries.filter(~col("is_rejected"))),
        ],
    )


def _upsert_facts(draft: Transaction, winners: DataFrame) -> None:
    sales = (
        with_sale_date_and_time(winners.filter(~col("is_void")))
        .withColumnsRenamed(STAGING_TO_NORMALISED_NAMES)
        .withColumns(
            {field: try_cast_decimal(field, MONEY) for field in _MONEY_COLUMNS}
        )
    )
    voids = winners.filter("is_void").select("invoice_id", "is_void")
    FACTS.merge(
        draft,
        union_all([assign_surrogate_keys(draft, LIVE_STAR, sales), voids]),
        delete=col("is_void"),
    )
