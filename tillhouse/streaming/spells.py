"""Sessionise each store's sales to show opening hours and till outages.

A store's sales within a 30-minute tumbling window always belong to the same session, so they are pre-aggregated.
This limits each store to 48 partial sessions and 48 sessions a day, regardless of sales volume. Each micro-batch
merges its partial sessions with overlapping or adjacent stored sessions and leaves the rest unchanged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.conditions import all_present
from tillhouse.functions.dates import MICROS_PER_HOUR, epoch_hour, start_of_hour
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.operators.joins import union_all
from tillhouse.operators.periods import overlaps, distinct_periods
from tillhouse.schemas import TIMESTAMP, LONG, STORE_KEY, TEXT, Table, build_schema
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction, Snapshot
from tillhouse.streaming.runner import StreamRunner

TRADING_SESSIONS = KeyedTable(
    Table(
        "trading_spells",
        build_schema(
            branch=TEXT,
            city=TEXT,
            first_sale=TIMESTAMP,
            last_sale=TIMESTAMP,
            sale_count=LONG,
        ),
    ),
    key=("first_sale", "last_sale", *STORE_KEY),
)

_SESSION_GAP_MICROS = MICROS_PER_HOUR // 2
_SALE_COLUMNS = (*STORE_KEY, "invoice_id", "sold_at")


def start_spells(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Start a query that deduplicates each store's sales and splits them into sessions at gaps over 30 minutes."""
    sales = (
        feed.filter(~col("is_void") & all_present(*_SALE_COLUMNS))
        .select(*_SALE_COLUMNS)
        .dropDuplicates()
    )
    return runner.start_batches(
        TRADING_SESSIONS.table.name, sales, "append", _merge_sessions
    )


def trading_spells(source: Snapshot) -> DataFrame:
    """Return all trading sessions with their first and last sale timestamps and sale counts."""
    return TRADING_SESSIONS.read(source)


def _merge_sessions(draft: Transaction, sales: DataFrame) -> None:
    micros = unix_micros("sold_at")
    half_hour_buckets = sales.groupBy(
        *STORE_KEY, (micros - pmod(micros, _SESSION_GAP_MICROS)).alias("half_hour")
    ).agg(
        F.min("sold_at").alias("first_sale"),
        F.max("sold_at").alias("last_sale"),
        count("*").alias("sale_count"),
    )
    partial_sessions = materialise(half_hour_buckets, draft.spark)
    hours = map(
        start_of_hour, distinct_periods(partial_sessions, epoch_hour("first_sale"))
    )
    lookup_ranges = [
        (hour - timedelta(hours=1), hour + timedelta(hours=2)) for hour in hours
    ]
    nearby_sessions = TRADING_SESSIONS.read(
        draft, overlaps(lookup_ranges, "first_sale", "last_sale")
    )

    is_stored = isnull("half_hour")
    bounds = struct("first_sale", "last_sale")
    sessions = (
        _assign_session_ids(union_all([partial_sessions, nearby_sessions]))
        .groupBy(*STORE_KEY, "spell_no")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("sale_count").alias("sale_count"),
            collect_list(when(is_stored, bounds)).alias("absorbed"),
            bool_and(is_stored).alias("is_unchanged"),
        )
    )
    changes = sessions.filter(~col("is_unchanged")).select(
        *STORE_KEY,
        "sale_count",
        bounds.alias("own"),
        inline(array_union(array(bounds), "absorbed"))
    )
    TRADING_SESSIONS.merge(draft, changes, delete=bounds != col("own"))


def _assign_session_ids(intervals: DataFrame) -> DataFrame:
    """Assign a per-store session ID to each interval, incrementing it when the session gap is exceeded."""
    window = Window.partitionBy(*STORE_KEY).orderBy("first_sale")
    max_prior_end = F.max(unix_micros("last_sale")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "follows_pause", unix_micros("first_sale") - max_prior_end > _SESSION_GAP_MICROS
    )
    return flagged.withColumn("spell_no", count_if("follows_pause").over(window))
