"""Streaming jobs produce the same tables regardless of row order, micro-batch boundaries and restarts."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_deliveries
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    NOON,
    create_arrow_table,
    make_delivery,
    record,
    values,
    write_exports,
    write_extracts,
)
from tillhouse.plans.load import FILE_STATUSES, load_exports
from tillhouse.reports.model import facts_with_keys
from tillhouse.schemas import DIMENSIONS, STAGING
from tillhouse.sources.exports import stream_exports
from tillhouse.sources.inbox import stream_feed
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.statements import statement
from tillhouse.streaming import load, quality, refunds, routing, spells, star, totals
from tillhouse.streaming.queries import stream_star_upsert
from tillhouse.streaming.runner import StreamRunner

# Maps each reference SQL statement to the streaming job under test and a function that reads its output.
JOBS = {
    "stream_route_deliveries": (routing.start_routing, routing.routed_deliveries),
    "streamed_facts": (
        star.start_star,
        lambda source: facts_with_keys(
            star.read_live_star(source), "quantity", "total"
        ),
    ),
    "stream_city_payment_totals": (
        totals.start_city_payment_totals,
        totals.city_payment_totals,
    ),
    "stream_hourly_branch_sales": (totals.start_hourly_totals, totals.hourly_totals),
    "stream_quality_log": (quality.start_quality_log, quality.DAILY_QUALITY_LOG.read),
    "stream_trading_spells": (spells.start_spells, spells.trading_spells),
    "stream_refund_matches": (refunds.start_matching, refunds.REFUND_MATCHES.read),
}


class FailsBeforeCommit(Warehouse):
    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        with super().draft() as txn:
            yield txn
            raise OSError("made-up outage")


class FailsAfterCommit(Warehouse):
    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        with super().draft() as txn:
            yield txn
        raise OSError("made-up outage")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(inbox: Path, deliveries: list[dict]) -> Path:
    path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(create_arrow_table("till_feed", deliveries), path)
    return path


def run_stream_to_completion(
    start_job, warehouse: Warehouse, inbox: Path, read_stream=stream_feed
) -> None:
    start_job(
        StreamRunner(warehouse, state_partitions=2, compact_every=2),
        read_stream(warehouse.spark, str(inbox)),
    ).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_deliveries_match_batch_result(warehouse, inbox, tmp_path, name):
    start_job, read_output = JOBS[name]
    deliveries = generate_edge_case_deliveries(Random(1))
    for batch in (deliveries[:300], deliveries[300:310], deliveries[200:]):
        write_to_inbox(inbox, batch)
        run_stream_to_completion(start_job, warehouse, inbox)
    received_deliveries = deliveries + deliveries[200:310]
    expected = run_sql(
        write_extracts(tmp_path / "extracts", till_feed=received_deliveries),
        statement(name),
    )
    assert_same_rows(
        read_output(warehouse.snapshot()).select(*expected.column_names), expected
    )


@pytest.mark.parametrize("failing", [FailsBeforeCommit, FailsAfterCommit])
@pytest.mark.parametrize("name", ["stream_city_payment_totals", "stream_quality_log"])
def test_interrupted_batch_is_applied_exactly_once(
    spark, warehouse, inbox, tmp_path, name, failing
):
    start_job, read_output = JOBS[name]
    sales = [make_delivery(1, "I1"), make_delivery(2, "I2")]
    corrections = [make_delivery(3, "I1", city="Bray")]
    write_to_inbox(inbox, sales)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream_to_completion(start_job, failing(spark, warehouse.location), inbox)
    write_to_inbox(inbox, corrections)
    run_stream_to_completion(start_job, warehouse, inbox)
    expected = run_sql(
        write_extracts(tmp_path / "extracts", till_feed=sales + corrections),
        statement(name),
    )
    assert_same_rows(read_output(warehouse.snapshot()), expected)


def test_running_stream_ingests_file_with_old_modification_time(
    spark, warehouse, inbox, tmp_path
):
    query = quality.start_quality_log(
        StreamRunner(warehouse, interval="100 milliseconds"),
        stream_feed(spark, str(inbox)),
    )
    try:
        for delivery_id, file_times in ((1, None), (2, (1e9, 1e9))):
            path = write_to_inbox(tmp_path, [make_delivery(delivery_id, "I1")])
            os.utime(path, file_times)
            path.rename(inbox / f"{delivery_id}.parquet")
            query.processAllAvailable()
            assert (
                values(
                    quality.DAILY_QUALITY_LOG.read(warehouse.snapshot()), "rows_checked"
                )
                == [delivery_id] * 3
            )
    finally:
        query.stop()


def test_live_star_preserves_surrogate_keys_and_quarantines_rejected_deliveries(
    warehouse, inbox
):
    write_to_inbox(
        inbox, [make_delivery(1, "I1"), make_delivery(2, "I2"), make_delivery(3, "I3")]
    )
    run_stream_to_completion(star.start_star, warehouse, inbox)
    write_to_inbox(
        inbox,
        [
            make_delivery(4, "I1", product_line="Jam"),
            make_delivery(5, "I2", is_void=True),
        ],
    )
    write_to_inbox(inbox, [make_delivery(6, "I3", city=None)])
    run_stream_to_completion(star.start_star, warehouse, inbox)
    facts_df = facts_with_keys(star.read_live_star(warehouse.snapshot()))
    assert values(facts_df, "invoice_id", "product_id", "product_line") == [
        ("I1", 2, "Jam"),
        ("I3", 1, "Tea"),
    ]
    assert values(
        star.REJECTED_DELIVERIES.read(warehouse.snapshot()), "delivery_id", "reason"
    ) == [(6, "city_null")]


@pytest.mark.parametrize("tables", ["data_dir", "empty_dir"])
def test_star_upsert_assigns_one_surrogate_key_per_natural_key(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    facts = stream_star_upsert(spark, input_dir).toArrow()
    expected = run_sql(input_dir, statement("streamed_facts"))
    assert_same_rows(facts.select(expected.column_names), expected)
    for dimension in DIMENSIONS:
        keys = (
            [dimension.id],
            dimension.natural_key,
            [dimension.id, *dimension.natural_key],
        )
        assert (
            len({facts.group_by(list(key)).aggregate([]).num_rows for key in keys}) == 1
        )


def test_each_incoming_export_is_loaded_once_or_rejected(spark, warehouse, inbox):
    write_exports(
        inbox, {"a.csv": [record("I1")], "b.csv": [record("I2"), record("I2")]}
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream_to_completion(
            load.start_loading,
            FailsAfterCommit(spark, warehouse.location),
            inbox,
            stream_exports,
        )
    write_exports(
        inbox,
        {"c.csv": [record("I1"), record("I3")], "d.csv": [record("I2")], "e.csv": []},
    )
    run_stream_to_completion(load.start_loading, warehouse, inbox, stream_exports)
    assert values(warehouse.read(STAGING.name), "invoice_id") == ["I1", "I2"]
    assert values(
        load.get_load_summary(warehouse.snapshot()),
        "file_name",
        "status",
        "loaded_rows",
    ) == [
        ("a.csv", "loaded", 1),
        ("b.csv", "unsound", 0),
        ("c.csv", "repeat", 0),
        ("d.csv", "loaded", 1),
        ("e.csv", "loaded", 0),
    ]


def test_stream_continues_from_batch_load_and_reports_hidden_file_once(
    warehouse, inbox, tmp_path
):
    batch_exports_dir = write_exports(
        tmp_path / "loaded",
        {"a.csv": [record("I1")], "b.csv": [record("I1"), record("I2")]},
    )
    with warehouse.draft() as txn:
        load_exports(txn, batch_exports_dir)
    for files in (
        {"c.csv": [record("I2")], "d.csv": [record("I3")], "_late.csv": []},
        {"e.csv": [record("I3")]},
    ):
        write_exports(inbox, files)
        run_stream_to_completion(load.start_loading, warehouse, inbox, stream_exports)
    assert warehouse.read(STAGING.name).schema == STAGING.schema
    assert values(warehouse.read(STAGING.name), "invoice_id") == ["I1", "I3"]
    assert values(warehouse.read(FILE_STATUSES), "status", "file_name") == [
        *[("loaded", name) for name in ("a.csv", "d.csv")],
        *[("repeat", name) for name in ("b.csv", "c.csv", "e.csv")],
        ("unsound", "_late.csv"),
    ]


def test_late_sale_merges_two_sessions_without_rewriting_others(warehouse, inbox):
    minutes = [0, 60, 200, *range(1440, 14400, 1440)]
    write_to_inbox(
        inbox,
        [
            make_delivery(
                minute, f"I{minute}", sold_at=NOON + timedelta(minutes=minute)
            )
            for minute in minutes
        ],
    )
    run_stream_to_completion(spells.start_spells, warehouse, inbox)
    write_to_inbox(
        inbox, [make_delivery(30, "late", sold_at=NOON + timedelta(minutes=30))]
    )
    run_stream_to_completion(spells.start_spells, warehouse, inbox)
    assert values(spells.trading_spells(warehouse.snapshot()), "sale_count") == [
        1
    ] * 10 + [3]
    assert values(warehouse.read("trading_spells_changes"), "is_deleted") == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("stream_city_payment_totals", "received_at"),
        ("stream_refund_matches", "instant"),
        ("stream_trading_spells", "first_sale"),
    ],
)
def test_scan_skips_months_between_late_row_and_rest_of_batch(
    warehouse, inbox, written_plans, name, column
):
    for first_id, quantity in ((1, 2), (3, -2)):
        rows = enumerate(
            [NOON + timedelta(days=days, seconds=first_id) for days in (0, 100)],
            first_id,
        )
        write_to_inbox(
            inbox,
            [
                make_delivery(
                    i, f"{ts:%F}", quantity=quantity, sold_at=ts, received_at=ts
                )
                for i, ts in rows
            ],
        )
        run_stream_to_completion(JOBS[name][0], warehouse, inbox)
    assert re.search(
        rf"PushedFilters: .*Or\(And\(LessThanOrEqual\({column}", "".join(written_plans)
    )
