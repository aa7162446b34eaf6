"""Replay archived deliveries or exports through a streaming job to backfill its tables.

The archive is moved into an inbox in a few batches. After each batch, the job resumes from its checkpoint,
processes the available data and stops, just as it does on a scheduled run.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.sizes import estimated_bytes
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.exports import (
    restore_exports,
    stream_exports,
    export_scan_settings,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.inbox import stream_feed
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamRunner

REPLAY_BATCH_COUNT = 3

_ARCHIVE_BYTES_PER_STATE_PARTITION = 1 << 19
_SAMPLED_FILE_NAMES = 1000

Job = Callable[[StreamRunner, DataFrame], StreamingQuery]


def replay_feed(
    job: Job,
    feed: DataFrame,
    warehouse: Warehouse,
    instalments: int = REPLAY_BATCH_COUNT,
) -> None:
    """Replay archived till deliveries through a job in `received_at` order."""
    spark = warehouse.spark
    arrival_time = unix_micros("received_at")
    quantiles = [i / instalments for i in range(instalments)]
    lower_bounds = (
        feed.agg(percentile_approx(arrival_time, quantiles, 100)).first()[0] or []
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        math.ceil(estimated_bytes(feed) / _ARCHIVE_BYTES_PER_STATE_PARTITION),
    )
    runner = StreamRunner(warehouse, state_partitions=num_partitions)
    writer = feed.withColumn(
        "instalment", _assign_batch_number(arrival_time, lower_bounds)
    ).write.partitionBy("instalment")
    _replay_batches(
        spark, writer.parquet, lambda inbox: job(runner, stream_feed(spark, inbox))
    )


def replay_exports(
    job: Job,
    lines: DataFrame,
    warehouse: Warehouse,
    instalments: int = REPLAY_BATCH_COUNT,
) -> None:
    """Replay archived export lines through a job as complete files, in file name order."""
    spark = warehouse.spark
    sample = (
        lines.select("file_name")
        .distinct()
        .orderBy(xxhash64("file_name"))
        .take(_SAMPLED_FILE_NAMES)
    )
    file_names = sorted(row.file_name for row in sample)
    lower_bounds = file_names[:: math.ceil(len(file_names) / instalments) or 1]
    write_batches = partial(
        restore_exports,
        lines.withColumn(
            "instalment", _assign_batch_number(col("file_name"), lower_bounds)
        ),
        by=["instalment"],
    )
    with export_scan_settings(spark):
        _replay_batches(
            spark,
            write_batches,
            lambda inbox: job(StreamRunner(warehouse), stream_exports(spark, inbox)),
        )


def _assign_batch_number(sort_key: Column, lower_bounds: list) -> Column:
    """Compute the batch number as the count of lower bounds less than or equal to `sort_key`."""
    return sum(((sort_key >= bound).cast("int") for bound in lower_bounds), lit(0))


def _replay_batches(
    spark: SparkSession,
    write_batches: Callable[[str], None],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Stage the batches in scratch space, then move them into an inbox one at a time, running the query after each."""
    with scratch_scope():
        pending_folder = Folder(
            spark, f"{create_scratch_folder(spark, 'replay')}/waiting"
        )
        inbox = create_scratch_folder(spark, "inbox")
        write_batches(pending_folder.location)
        batch_names = sorted(
            pending_folder.names("instalment=*"),
            key=lambda name: int(name.partition("=")[2]),
        )
        if not batch_names:
            start_query(inbox).awaitTermination()
        for name in batch_names:
            pending_folder.move(name, f"{inbox}/{name}")
            start_query(inbox).awaitTermination()
