"""The three data quality checks on the till stream, keeping the latest result per check and arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.plans.quality import count_violations, count_by_invoice, verdicts
from tillhouse.schemas import DATE, LONG, TEXT, Table, build_schema
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runner import StreamRunner

DAILY_INVOICE_COUNTS = "daily_invoice_tallies"
DAILY_QUALITY_LOG = KeyedTable(
    Table(
        "daily_quality_log",
        build_schema(
            received_day=DATE,
            check_name=TEXT,
            check_result=TEXT,
            row_count=LONG,
            rows_checked=LONG,
        ),
    ),
    key=("received_day", "check_name"),
)

_DAY_KEY = ("received_day",)


def start_quality_log(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Start checking all deliveries, including voids and duplicates, grouped by UTC arrival date."""
    deliveries_df = feed.select(
        utc_date("received_at").alias("received_day"), "invoice_id", "total"
    )
    return runner.start_batches("quality_log", deliveries_df, "append", _check_batch)


def _check_batch(draft: Transaction, rows: DataFrame) -> None:
    """Rerun the checks for each day in the batch. Duplicates can span batches, so earlier counts are included."""
    batch_counts_df = draft.append(
        DAILY_INVOICE_COUNTS, count_by_invoice(rows, _DAY_KEY)
    )
    affected_days = [
        row.received_day
        for row in batch_counts_df.select(*_DAY_KEY).distinct().collect()
    ]
    # Batches arrive in time order, so Parquet statistics let the scan skip files for all other days.
    invoice_counts_df = (
        draft.read(DAILY_INVOICE_COUNTS)
        .filter(col("received_day").isin(affected_days))
        .groupBy(*_DAY_KEY, "invoice_id")
        .agg(F.sum("rows").alias("rows"), F.sum("negatives").alias("negatives"))
    )
    DAILY_QUALITY_LOG.merge(
        draft, verdicts(count_violations(invoice_counts_df, _DAY_KEY), _DAY_KEY)
    )
