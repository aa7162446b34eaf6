"""Tests for reading CSV exports and for strict and permissive loads. The malformed lines are synthetic."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.samples import format_csv_line, create_df, record, values, write_exports
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import load, raw
from tillhouse.schemas import LAYER_TABLES, RECORD_FIELDS, STAGING
from tillhouse.session import temporary_settings
from tillhouse.sources.exports import read_records, restore_exports


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_fields_are_read_by_position_and_unquoted(spark, tmp_path, line_end):
    sale = record("I1", city='Élan, "Old"', product_line="back\\slash", gender=" x ")
    folder = write_exports(
        tmp_path / "exports", {"till 1+2 100%.csv": [sale, ""]}, line_end
    )
    actual = read_records(spark, folder).select("file_name", *RECORD_FIELDS)
    assert [row.asDict() for row in actual.collect()] == [
        {"file_name": "till 1+2 100%.csv", **sale}
    ]


def test_compressed_exports_are_read(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"header\n{format_csv_line(record('I1'))}\n".encode())
    )
    assert values(read_records(spark, str(tmp_path)), "file_name", "invoice_id") == [
        ("a.csv.gz", "I1")
    ]


def test_large_export_is_split_across_partitions_and_only_header_is_skipped(
    spark, tmp_path
):
    invoices = [f"I{number:03}" for number in range(300)]
    folder = write_exports(tmp_path / "exports", {"large.csv": map(record, invoices)})
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records = read_records(spark, folder)
        assert records.selectExpr("spark_partition_id()").distinct().count() > 4
        assert values(records, "invoice_id") == invoices


def test_restoring_export_as_part_files_preserves_all_records(spark, tmp_path):
    invoices = [f"I{number:03}" for number in range(200)]
    csv_lines = [
        "any header",
        *(format_csv_line(record(invoice)) for invoice in invoices),
    ]
    lines = [
        dict(file_name="2025/a*.csv", line_no=number, line_text=text)
        for number, text in enumerate(csv_lines, 1)
    ]
    restore_exports(
        create_df(spark, "export_lines", lines),
        str(tmp_path / "restored"),
        lines_per_part=10,
    )
    records = read_records(spark, str(tmp_path / "restored"))
    assert len(records.inputFiles()) == 8
    assert values(records, "file_name", "invoice_id") == [
        ("2025/a*.csv", invoice) for invoice in invoices
    ]


def test_headers_stay_first_when_one_task_restores_many_exports_and_spills(
    spark, tmp_path
):
    lines = spark.range(30 * 1900).selectExpr(
        "string(id div 1900) AS file_name",
        "id % 1900 + 2 AS line_no",
        "string(id) AS line_text",
    )
    single_task_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
    with temporary_settings(spark, single_task_conf):
        restore_exports(lines, str(tmp_path / "restored"))
    restored = read_records(spark, str(tmp_path / "restored")).selectExpr(
        "file_name", "invoice_id AS line_text"
    )
    assert_same_rows(restored, lines.drop("line_no"))


@pytest.fixture
def exports(tmp_path) -> str:
    files = {
        "1-bad-date.csv": [record("I1"), record("I2", sale_date="2/30/2025")],
        "2-good.csv": [
            record("I1", total="26.145"),
            record("I3", rating="NA", total="dropped before it is judged"),
        ],
        "3-resent.csv": [record("I1"), record("I4")],
        "4-shares-with-resent.csv": [record("I4")],
        "5-twice.csv": [record("I5"), record("I5")],
        "6-wide.csv": [record("I6"), format_csv_line(record("NA")) + ",18th"],
    }
    return write_exports(tmp_path / "exports", files)


def test_file_is_loaded_atomically_or_rejected_with_reason(warehouse, exports):
    for _ in range(2):
        with warehouse.draft() as draft:
            load.load_exports(draft, exports)
    assert values(
        warehouse.read(STAGING.name),
        "invoice_id",
        "total",
        "sale_date",
        "weekday",
        "sale_time",
    ) == [("I1", Decimal("26.145"), date(2025, 1, 5), "Sunday", "09:05:00")]
    assert values(
        warehouse.read(load.FILE_STATUSES), "file_name", "status", "reason"
    ) == [
        ("1-bad-date.csv", "unsound", "malformed_field"),
        ("2-good.csv", "loaded", None),
        ("3-resent.csv", "repeat", "invoice_in_earlier_file"),
        ("4-shares-with-resent.csv", "repeat", "invoice_in_earlier_file"),
        ("5-twice.csv", "unsound", "invoice_twice"),
        ("6-wide.csv", "unsound", "too_many_fields"),
    ]


def test_each_export_gets_its_own_load_status(warehouse, tmp_path):
    long_name = "я" * 100 + ".csv"
    files = {
        "_SUCCESS": [],
        "_late.csv": [record("I1")],
        "store A/sales.csv": [record("I2")],
        "store B/sales.csv": [record("I3"), "," * 50_000],
        long_name: [record("I4")],
    }
    with warehouse.draft() as draft:
        load.load_exports(draft, write_exports(tmp_path / "é 100%", files))
    assert values(draft.read(STAGING.name), "invoice_id") == ["I2", "I4"]
    assert values(draft.read(load.FILE_STATUSES), "file_name", "reason") == [
        ("_late.csv", "hidden_name"),
        ("store A/sales.csv", None),
        ("store B/sales.csv", "too_many_fields"),
        (long_name, None),
    ]


def test_all_or_nothing_fails_on_one_rejected_file(warehouse, exports):
    with pytest.raises(ConstraintViolation), warehouse.draft() as draft:
        load.load_exports(draft, exports, all_or_nothing=True)
    assert warehouse.snapshot().table_names == []


def test_all_or_nothing_validates_files_without_materialising_row_per_invoice(
    warehouse, tmp_path, monkeypatch
):
    captured_counts = []
    original_judge_files = load.judge_files

    def judge_files_spy(record_counts):
        captured_counts.extend(
            values(record_counts, "file_name", "invoice_id", "record_count")
        )
        return original_judge_files(record_counts)

    monkeypatch.setattr(load, "judge_files", judge_files_spy)
    files = {
        "a.csv": [record(f"I{number}") for number in range(50)],
        "b.csv": [record("I7"), record("J1")],
    }
    with pytest.raises(load.ExportsRejectedError), warehouse.draft() as draft:
        load.load_exports(
            draft, write_exports(tmp_path / "exports", files), all_or_nothing=True
        )
    assert captured_counts == [
        ("a.csv", None, 49),
        ("a.csv", "I7", 1),
        ("b.csv", None, 1),
        ("b.csv", "I7", 1),
    ]


def test_all_or_nothing_file_statuses_and_counts_match_default_load(
    warehouse, tmp_path, exports
):
    edge_cases = {
        "_hidden.csv": [record("I7")],
        "7-empty.csv": [],
        "8-no-ids.csv": [record(""), record(""), record("I8")],
    }
    write_exports(tmp_path / "exports", edge_cases)
    with warehouse.draft() as default_draft:
        load.load_exports(default_draft, exports)
    with pytest.raises(load.ExportsRejectedError), warehouse.draft() as strict_draft:
        load.load_exports(strict_draft, exports, all_or_nothing=True)
    assert_same_rows(
        strict_draft.read(load.FILE_STATUSES), default_draft.read(load.FILE_STATUSES)
    )


@pytest.mark.parametrize(
    "records", [[], [record("I1"), record("I1", total="NA"), record(""), record("I2")]]
)
def test_all_or_nothing_output_tables_match_default_load(warehouse, tmp_path, records):
    folder = write_exports(tmp_path / "exports", {"a.csv": records, "empty.csv": []})
    with warehouse.draft() as default_draft:
        load.load_exports(default_draft, folder)
    with warehouse.draft() as strict_draft:
        load.load_exports(strict_draft, folder, all_or_nothing=True)
    for name in (STAGING.name, load.LOADED_INVOICES, load.FILE_STATUSES):
        assert_same_rows(strict_draft.read(name), default_draft.read(name))


def test_landing_quarantines_lines_with_too_many_fields(warehouse, exports):
    with warehouse.draft() as draft:
        load.land_exports(draft, exports)
    assert values(draft.read(load.WIDE_LINES), "wide_line") == [
        format_csv_line(record("NA")) + ",18th"
    ]
    assert draft.read(load.LANDED_RECORDS).count() == 10


def test_reset_layers_leaves_eleven_empty_tables(spark, warehouse):
    with warehouse.draft() as draft:
        draft.replace("fact_sales", spark.range(3))
        load.reset_layers(draft)
    assert len(draft.table_names) == 11
    for table in LAYER_TABLES:
        assert (draft.read(table.name).schema, draft.read(table.name).isEmpty()) == (
            table.schema,
            True,
        )


def test_every_raw_record_is_staged_or_quarantined_intact(spark, warehouse):
    duplicates = [
        record("copy", total="1.5"),
        record("copy", total="1.50", sale_date="01/05/2025"),
    ]
    rejected = [
        record("clash"),
        record("clash", total="1"),
        record("copy", total="x"),
        record("gap", city="NA"),
    ]
    records = create_df(spark, "sales_raw", [record("plain"), *duplicates, *rejected])
    with warehouse.draft() as draft:
        raw.stage_clean_records(draft, records)
        raw.quarantine_records(draft, records)
    quarantine = draft.read(raw.QUARANTINE)
    assert draft.table_names == [raw.QUARANTINE, STAGING.name]
    assert values(draft.read(STAGING.name), "invoice_id") == ["copy", "plain"]
    assert values(quarantine, *RECORD_FIELDS) == values(
        create_df(spark, "sales_raw", rejected), *RECORD_FIELDS
    )
    assert values(quarantine, "reason") == [
        "conflict",
        "conflict",
        "incomplete",
        "malformed",
    ]
