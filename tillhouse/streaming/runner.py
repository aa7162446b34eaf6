"""Start Structured Streaming queries with exactly-once writes to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import TIMESTAMP_PUSHDOWN_SETTINGS, temporary_settings
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Transaction, Warehouse

# State is never evicted, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **TIMESTAMP_PUSHDOWN_SETTINGS,
}


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries that store their tables and checkpoints in a warehouse.

    Without a trigger `interval` such as "1 minute", a query processes the available data and stops. On restart
    it resumes from its checkpoint. `state_partitions` is fixed when a query first starts and defaults to the
    session's shuffle partition count. The small directories appended by micro-batches are compacted every
    `compact_every` batches. A warehouse supports a single writer, so each running query needs its own.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None
    compact_every: int = 30

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query whose sink already guarantees exactly-once writes."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.warehouse.location}/_streams/{name}"
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session settings at startup, so they can be restored immediately afterwards.
        with temporary_settings(self.warehouse.spark, settings):
            return writer.start()

    def start_batches(
        self,
        name: str,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[Transaction, DataFrame], object],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch and commits its writes.

        The batch ID is committed together with the tables, which makes writes idempotent: a batch replayed
        after a restart is detected and leaves the tables unchanged.
        """
        last_batch_key = f"last_batch_of_{name}"

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            last_batch_id = self.warehouse.snapshot().notes.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(f"the checkpoint of {name} is older than its tables")
            if batch_id == last_batch_id:
                # A replayed batch must still be evaluated for the state store to advance.
                batch.write.format("noop").mode("append").save()
                return
            settings = temporary_settings(
                self.warehouse.spark, TIMESTAMP_PUSHDOWN_SETTINGS
            )
            with settings, scratch_scope(), self.warehouse.draft() as draft:
                process_batch(draft, batch)
                if (batch_id + 1) % self.compact_every == 0:
                    draft.compact()
                draft.notes[last_batch_key] = batch_id

        return self.start(
            name, stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )
