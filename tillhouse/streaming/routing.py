"""Ingest till deliveries exactly once and route them by void status, completeness and arrival lag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.conditions import all_present, first_matching_label
from tillhouse.functions.dates import whole_seconds_between
from tillhouse.incremental.deliveries import LATE_AFTER_SECONDS
from tillhouse.schemas import LONG, SALE_FIELDS, TEXT, TILL_FEED, build_schema
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import create_empty_df
from tillhouse.sources.warehouse import Snapshot
from tillhouse.streaming.runner import StreamRunner

_FOLDER = "routed_deliveries"
_ROUTED_SCHEMA = build_schema(**TILL_FEED.types, lag_seconds=LONG, route=TEXT)


def start_routing(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Deduplicate deliveries and write full records partitioned by route: void, incomplete, early, late or on_time."""
    lag = col("lag_seconds")
    route = first_matching_label(
        {
            "void": col("is_void") & isnotnull("invoice_id"),
            "incomplete": ~all_present(*SALE_FIELDS),
            "early": lag < 0,
            "late": lag > LATE_AFTER_SECONDS,
        },
        "on_time",
    )
    routed_df = (
        feed.dropDuplicates(["delivery_id"])
        .withColumn("lag_seconds", whole_seconds_between("sold_at", "received_at"))
        .withColumn("route", route)
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("route")
    return runner.start(
        "routing", writer.option("path", f"{runner.warehouse.location}/{_FOLDER}")
    )


def routed_deliveries(source: Snapshot) -> DataFrame:
    """Read the deliveries from all routes, including their `lag_seconds` and `route` columns."""
    folder = Folder(source.spark, f"{source.location}/{_FOLDER}")
    if not folder.names("route=*"):
        return create_empty_df(source.spark, _ROUTED_SCHEMA)
    return source.spark.read.schema(_ROUTED_SCHEMA).parquet(folder.location)
