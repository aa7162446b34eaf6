"""Tests for the CLI subcommands, invoked as a scheduler would invoke them."""

import pytest

from tests.comparison import assert_same_rows
from tests.samples import make_delivery, record, values, write_exports, write_extracts
from tillhouse.catalog import discover_queries
from tillhouse.cli import main
from tillhouse.reports.model import sales_model
from tillhouse.schemas import STAR
from tillhouse.sources.tables import LayerTables


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.location])


@pytest.fixture
def exports(tmp_path) -> str:
    return write_exports(
        tmp_path / "exports",
        {"a.csv": [record("I1"), record("I2", total="-1")], "b.csv": ["," * 17]},
    )


@pytest.fixture
def feed(tmp_path) -> str:
    deliveries = [
        make_delivery(1, "I2", is_void=True),
        make_delivery(2, "I3"),
        make_delivery(3, "I3", city="Bray"),
    ]
    return f"{write_extracts(tmp_path / 'extracts', till_feed=deliveries)}/till_feed.parquet"


def test_individual_jobs_followed_by_incremental_merge(run, warehouse, exports, feed):
    assert run("load", "--exports", exports) == 0
    assert [run(job) for job in ("normalise", "check", "star", "dashboard")] == [
        0,
        0,
        0,
        0,
    ]
    assert values(warehouse.read("dashboard_city_payment"), "city", "total_sum") == [
        ("Ashford", 20)
    ]
    assert run("check", "--stop-on-failed-check") == 1

    assert run("merge-feed", "--feed", feed) == 0
    assert run("merge-staging") == 0
    assert run("dashboard", "--sheet", "city_payment") == 0
    assert values(warehouse.read("dashboard_city_payment"), "city", "total_sum") == [
        ("Ashford", 21),
        ("Bray", 21),
    ]
    assert run("check", "--stop-on-failed-check") == 0


def test_rebuilt_warehouse_supports_sql_and_builtin_queries(
    spark, run, warehouse, exports, tmp_path, capsys
):
    assert run("rebuild", "--exports", exports) == 0
    assert "too_many_fields" in capsys.readouterr().out
    assert (
        run(
            "sql",
            "SELECT concat(city, ' sold ', sum(total)) FROM sales_model GROUP BY city",
        )
        == 0
    )
    assert "Ashford sold 20.00" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "reconcile_layers",
                "--data",
                warehouse.location,
                "--out",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "status", "invoice_count") == [
        ("equal", 2)
    ]


def test_updated_warehouse_supports_reporting_views_and_unload(
    spark, run, warehouse, exports, feed, capsys
):
    assert run("rebuild", "--exports", exports, "--all-or-nothing") == 1
    assert run("rebuild", "--exports", exports) == 0
    assert run("update", "--feeds", feed, feed) == 0
    spark.sql("CREATE DATABASE reporting")
    assert run("views", "--database", "reporting") == 0
    model_df = spark.newSession().table("reporting.sales_model")
    assert_same_rows(model_df, sales_model(LayerTables(warehouse.snapshot(), STAR)))
    assert values(model_df, "invoice_id", "city") == [("I1", "Ashford"), ("I3", "Bray")]
    assert run("unload") == 0
    assert (
        run(
            "load",
            "--all-or-nothing",
            "--exports",
            capsys.readouterr().out.splitlines()[-1],
        )
        == 0
    )
    assert values(warehouse.read("file_verdicts"), "file_name") == [
        "sales-2025-01.csv",
        "sales-2026-01.csv",
    ]
    assert values(warehouse.read("sales_data"), "invoice_id", "total") == [
        ("I1", 21),
        ("I3", 21),
    ]


def test_inspect_lists_only_files_with_errors(run, exports, capsys):
    assert run("inspect", "--exports", exports) == 0
    stdout = capsys.readouterr().out
    assert "b.csv" in stdout and "a.csv" not in stdout


def test_feed_merges_into_staging_after_streaming_load(run, warehouse, exports, feed):
    assert run("stream", "load", "--inbox", exports) == 0
    assert run("merge-feed", "--feed", feed) == 0
    assert values(warehouse.read("sales_data"), "invoice_id", "city") == [
        ("I1", "Ashford"),
        ("I3", "Bray"),
    ]


def test_replayed_stream_output_can_be_compacted_and_shown(run, feed, capsys):
    assert run("replay", "city-payment", "--archive", feed) == 0
    assert run("compact") == 0
    assert run("show", "city_payment_totals") == 0
    stdout = capsys.readouterr().out
    assert "Bray" in stdout and "Ashford" not in stdout
    assert run("unused", "--keep-versions", "1") == 0
    assert "city_payment_totals_ledger/v1-" in capsys.readouterr().out


def test_job_reports_missing_input_table(run, capsys):
    assert run("normalise") == 1
    assert "has no table sales_data" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
