"""Match each refund in the till stream to a recent sale of the same goods in the same store.

A range join would pair every refund with all its candidate sales, which is quadratic for popular products. Instead,
sales and the boundaries of each refund's lookback window are sorted into one timeline per purchase key. The candidate
count is the difference between the running counts at the two boundaries, and the match is the last sale in the window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.conditions import all_present
from tillhouse.functions.dates import MICROS_PER_HOUR, epoch_hour
from tillhouse.incremental.keyed import KeyedTable
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ordered import OrderedGroups, max_before, sum_before
from tillhouse.operators.periods import overlaps, distinct_periods
from tillhouse.schemas import LONG, TEXT, Table, build_schema
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.runner import StreamRunner

REFUND_PERIOD_HOURS = 168
SALES_AND_REFUNDS = "sales_and_refunds"
REFUND_MATCHES = KeyedTable(
    Table(
        "refund_matches",
        build_schema(
            delivery_id=LONG,
            invoice_id=TEXT,
            candidate_count=LONG,
            sale_delivery_id=LONG,
        ),
    ),
    key=("delivery_id",),
)

_REFUND_PERIOD_MICROS = REFUND_PERIOD_HOURS * MICROS_PER_HOUR
_PURCHASE_KEY = ("branch", "city", "product_line", "unit_price", "units")

# Tie-break order for equal timestamps: window start, then sales, then window end.
_OPENS, _SALE, _CLOSES = -1, 0, 1


def start_matching(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Maintain each refund's candidate count and latest matching sale. Sales and refunds may arrive in any order."""
    is_refund = col("quantity") < 0
    events_df = feed.filter(~col("is_void") & (col("quantity") != 0)).withColumns(
        {
            "units": F.abs(col("quantity").cast("bigint")),
            "instant": unix_micros("sold_at"),
            "is_refund": is_refund,
            "invoice_id": when(is_refund, col("invoice_id")),
        }
    )
    events_df = events_df.select(
        "delivery_id", "invoice_id", "is_refund", *_PURCHASE_KEY, "instant"
    )
    return runner.start_batches(
        "refunds", events_df.dropDuplicates(["delivery_id"]), "append", _match_batch
    )


def match_refunds(refunds_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return each refund's `candidate_count` and `sale_delivery_id`. Match columns must be non-null in both inputs."""
    event_time = col("instant")
    boundary_kind = explode(lit([_OPENS, _CLOSES]))
    boundaries_df = refunds_df.withColumn("kind", boundary_kind).withColumn(
        "instant",
        when(col("kind") == _OPENS, event_time - _REFUND_PERIOD_MICROS).otherwise(
            event_time
        ),
    )
    timeline_df = union_all([boundaries_df, sales_df.withColumn("kind", lit(_SALE))])
    is_sale = col("kind") == _SALE
    running_counts_df = OrderedGroups.of(
        timeline_df, _PURCHASE_KEY, ["instant", "kind", "delivery_id"]
    ).annotate(
        timeline_df,
        sales_before=sum_before(is_sale.cast("int")),
        last_sale=max_before(when(is_sale, struct("instant", "delivery_id"))),
    )
    candidate_count = F.sum(col("kind") * col("sales_before"))
    latest_sale_id = F.max(when(col("kind") == _CLOSES, col("last_sale.delivery_id")))
    return (
        running_counts_df.filter(~is_sale)
        .groupBy(*_PURCHASE_KEY, "delivery_id", "invoice_id")
        .agg(
            candidate_count.alias("candidate_count"),
            when(candidate_count > 0, latest_sale_id).alias("sale_delivery_id"),
        )
        .drop(*_PURCHASE_KEY)
    )


def _match_batch(draft: Transaction, batch: DataFrame) -> None:
    """Match new refunds and rematch earlier refunds that a newly arrived sale could affect."""
    new_events_df = draft.append(
        SALES_AND_REFUNDS, batch.sortWithinPartitions("instant")
    )
    is_refund = col("is_refund")
    is_complete = all_present(*_PURCHASE_KEY, "instant")
    all_events_df = draft.read(SALES_AND_REFUNDS)
    refunds_df = materialise(
        _filter_to_time_range(
            all_events_df.filter(is_refund),
            new_events_df.filter(is_complete),
            after=_REFUND_PERIOD_MICROS,
        )
    )
    sales_df = _filter_to_time_range(
        all_events_df.filter(~is_refund), refunds_df, before=_REFUND_PERIOD_MICROS
    )
    incomplete_refunds_df = new_events_df.filter(is_refund & ~is_complete).withColumn(
        "candidate_count", lit(0)
    )
    REFUND_MATCHES.merge(
        draft, union_all([match_refunds(refunds_df, sales_df), incomplete_refunds_df])
    )


def _filter_to_time_range(
    events_df: DataFrame, reference_df: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Return events within `before`/`after` microseconds of a reference event with the same purchase key.

    The result may include extra events. Only the relevant hours are scanned.
    """
    hours = distinct_periods(reference_df, epoch_hour(timestamp_micros("instant")))
    time_ranges = [
        (hour * MICROS_PER_HOUR - before, (hour + 1) * MICROS_PER_HOUR + after)
        for hour in hours
    ]
    bounds_df = reference_df.groupBy(*_PURCHASE_KEY).agg(
        (F.min("instant") - before).alias("span_start"),
        (F.max("instant") + after).alias("span_end"),
    )
    in_bounds = col("instant").between(col("span_start"), col("span_end"))
    return (
        lookup(
            events_df.filter(overlaps(time_ranges, "instant")), bounds_df, _PURCHASE_KEY
        )
        .filter(in_bounds)
        .select(*events_df.columns)
    )
