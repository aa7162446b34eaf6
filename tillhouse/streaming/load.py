"""Streaming version of the strict load: each incoming export is either appended to staging once or rejected.

Streaming state tracks the files each invoice has appeared in, so resent exports are detected without rereading
earlier batches. Invoices ingested by a batch load are not in that state and are looked up in that load's table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.amounts import round_to_cents, coalesce_zero
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.slots import prune_by_slot
from tillhouse.plans.load import (
    FILE_STATUSES,
    HIDDEN_NAME,
    LOADED_INVOICES,
    is_complete,
    judge_files,
    staged_rows,
    count_invoice_records,
)
from tillhouse.schemas import EXACT_SUM, LONG, STAGING, TEXT, build_schema
from tillhouse.sources.exports import ExportStream, hash_export_name
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import create_empty_df
from tillhouse.sources.warehouse import Transaction, Snapshot
from tillhouse.streaming.runner import StreamRunner

STREAMED_TOTALS = "streamed_file_totals"

_SUMMARY_SCHEMA = build_schema(
    file_name=TEXT, status=TEXT, loaded_rows=LONG, total_sum=EXACT_SUM
)


def start_loading(runner: StreamRunner, exports: ExportStream) -> StreamingQuery:
    """Start loading exports from `stream_exports`, either into an empty warehouse or after a batch load.

    File listing and splitting use the settings of the caller's session, so run the stream inside
    `export_scan_settings`.
    """
    complete_df = exports.rows.filter(is_complete())
    source_files = when(count("*") > 1, collect_set("file_name")).alias("holders")
    combined_df = union_all(
        [
            exports.rows,
            complete_df.groupBy("invoice_id")
            .agg(source_files)
            .filter(isnotnull("holders")),
        ]
    )
    return runner.start_batches(
        "load", combined_df, "update", partial(_load_batch, exports)
    )


def get_load_summary(snapshot: Snapshot) -> DataFrame:
    """Return the status, staged row count and staged revenue of each file the stream has seen."""
    if STREAMED_TOTALS not in snapshot:
        return create_empty_df(snapshot.spark, _SUMMARY_SCHEMA)
    # A file can be listed one batch before or after its records are read; use the status from the batch that read them.
    aggregates = [
        coalesce_zero(F.sum(metric)).alias(metric)
        for metric in ("loaded_rows", "total_sum")
    ]
    by_file = snapshot.read(STREAMED_TOTALS).groupBy("file_name")
    return by_file.agg(
        max_by("status", "record_count").alias("status"), *aggregates
    ).to(_SUMMARY_SCHEMA)


def _load_batch(stream: ExportStream, draft: Transaction, batch: DataFrame) -> None:
    batch = materialise(batch, draft.spark)
    exports = stream.completed(batch.filter(isnull("holders")).drop("holders"))
    statuses_df = judge_files(
        count_invoice_records(exports), _find_loaded_invoice_ids(draft, batch)
    )
    if FILE_STATUSES in draft:
        reported_hidden_df = draft.read(FILE_STATUSES).filter(
            col("reason") == HIDDEN_NAME
        )
        statuses_df = lookup(statuses_df, reported_hidden_df, ["file_name"], "anti")
    statuses_df = draft.append(FILE_STATUSES, statuses_df)
    staged_df = staged_rows(exports, statuses_df, "file_name")
    aggregates = count("*").alias("loaded_rows"), F.sum(round_to_cents("total")).alias(
        "total_sum"
    )
    metrics_df = staged_df.groupBy("file_name").agg(*aggregates)
    totals_df = statuses_df.select("file_name", "status", "record_count").join(
        metrics_df, "file_name", "left"
    )
    run_concurrently(
        draft.spark,
        [
            partial(draft.append, STAGING.name, staged_df.drop("file_name")),
            partial(draft.append, STREAMED_TOTALS, totals_df),
        ],
    )


def _find_loaded_invoice_ids(snapshot: Snapshot, batch: DataFrame) -> DataFrame | None:
    """Return the batch's invoice IDs already seen in a valid file from an earlier micro-batch or the batch load."""
    if FILE_STATUSES not in snapshot:
        return None
    valid_files_df = snapshot.read(FILE_STATUSES).filter(
        (col("status") != "unsound") & (col("record_count") > 0)
    )
    valid_names_df = valid_files_df.select(
        explode(array("file_name", hash_export_name("file_name"))).alias("file_name")
    )
    invoice_files_df = batch.select("invoice_id", explode("holders").alias("file_name"))
    duplicates_df = lookup(invoice_files_df, valid_names_df, ["file_name"], "semi")
    if LOADED_INVOICES in snapshot:
        loaded_df = prune_by_slot(snapshot.read(LOADED_INVOICES), batch, "invoice_id")
        duplicates_df = union_all(
            [duplicates_df, lookup(loaded_df, batch, ["invoice_id"], "semi")]
        )
    return duplicates_df.select("invoice_id").distinct()
