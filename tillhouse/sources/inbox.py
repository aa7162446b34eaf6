"""Streaming file sources for an inbox, a landing folder that fully written files are moved into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.schemas import TILL_FEED

MAX_BATCH_BYTES = 64 << 30


def build_inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that picks up new files of any age. By default, Spark skips files over a week old."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def stream_feed(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream till deliveries from the Parquet files under `folder`, in size-limited micro-batches."""
    return (
        build_inbox_reader(spark)
        .schema(TILL_FEED.schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(folder)
    )
