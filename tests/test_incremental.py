"""Tests that incremental jobs are idempotent and leave unrelated data unchanged."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.samples import (
    DIMENSION_ROWS,
    NOON,
    make_delivery,
    create_df,
    staged,
    stored,
    values,
    write_extracts,
)
from tillhouse.audits.amounts import repair_measures
from tillhouse.incremental import archive, mart
from tillhouse.incremental.normalised import extend_from_staging, merge_staging
from tillhouse.incremental.staging import DELIVERIES_WITHOUT_ID, merge_feed
from tillhouse.incremental.star import merge_into_star
from tillhouse.incremental.update import REJECTED_UPDATES, update
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.load import reset_layers
from tillhouse.plans.normalise import REJECTED_SALES
from tillhouse.plans.star import build_star
from tillhouse.reports.model import NATURAL_KEYS, facts_with_keys
from tillhouse.schemas import NORMALISED, STAGING, STAR
from tillhouse.sources.inputs import open_tables, read_normalised, read_table
from tillhouse.sources.tables import LayerTables


def test_merge_feed_is_idempotent(spark, awkward_dir, warehouse):
    feed = read_table(spark, awkward_dir, "till_feed")
    with warehouse.draft() as first:
        merge_feed(first, read_table(spark, awkward_dir, STAGING.name), feed)
    with warehouse.draft() as second:
        merge_feed(second, first.read(STAGING.name), feed)
    assert_same_rows(second.read(STAGING.name), first.read(STAGING.name))
    assert_same_rows(
        second.read(DELIVERIES_WITHOUT_ID), feed.filter("invoice_id IS NULL").distinct()
    )


def test_deliveries_with_null_invoice_id_accumulate_across_feeds(spark, warehouse):
    for delivery_id in (1, 2):
        with warehouse.draft() as draft:
            merge_feed(
                draft,
                create_df(spark, STAGING.name, []),
                create_df(spark, "till_feed", [make_delivery(delivery_id, None)]),
            )
    assert values(warehouse.read(DELIVERIES_WITHOUT_ID), "delivery_id") == [1, 2]


def test_replaying_older_feed_does_not_revert_voids_or_corrections(spark, warehouse):
    older = [make_delivery(1, "voided"), make_delivery(2, "corrected")]
    newer = [
        make_delivery(3, "voided", is_void=True),
        make_delivery(4, "corrected", city="Bray"),
    ]
    staging = create_df(spark, STAGING.name, [])
    for feed in (older, newer, [*older, make_delivery(0, "overlooked")]):
        with warehouse.draft() as draft:
            merge_feed(draft, staging, create_df(spark, "till_feed", feed))
        staging = warehouse.read(STAGING.name)
    assert values(staging, "invoice_id", "city") == [
        ("corrected", "Bray"),
        ("overlooked", "Ashford"),
    ]


def test_strict_merge_raises_on_string_exceeding_max_length(spark, warehouse):
    feed = create_df(spark, "till_feed", [make_delivery(1, "I1", city="c" * 80)])
    with pytest.raises(ConstraintViolation, match="widths"), warehouse.draft() as draft:
        merge_feed(draft, create_df(spark, STAGING.name, []), feed, strict=True)


def test_star_merge_keeps_length_violation_in_rejects_until_corrected(
    spark, tmp_path, warehouse
):
    folder = write_extracts(
        tmp_path / "extracts", **DIMENSION_ROWS, nds_sales=[stored("I1")]
    )
    with warehouse.draft() as draft:
        build_star(draft, read_normalised(spark, folder))
        for branch, facts, rejected in (
            ("AB", [], [("I1", "branch_code_too_long")]),
            ("B", ["I1"], []),
        ):
            merge_into_star(
                draft, create_df(spark, STAGING.name, [staged("I1", branch=branch)])
            )
            assert values(draft.read("fact_sales"), "invoice_id") == facts
            assert (
                values(draft.read("star_rejected_sales"), "invoice_id", "reason")
                == rejected
            )


def test_update_rejects_delivery_at_first_layer_with_constraint_violation(
    spark, warehouse
):
    with warehouse.draft() as draft:
        reset_layers(draft)
    initial_feed = create_df(
        spark, "till_feed", [make_delivery(n, f"I{n}") for n in range(1, 5)]
    )
    update(warehouse, [initial_feed])
    changes = [
        dict(gender="g" * 11),
        dict(rating="100"),
        dict(branch="AB"),
        dict(is_void=True),
        {},
        dict(is_void=True),
    ]
    feed = create_df(
        spark,
        "till_feed",
        [
            make_delivery(10 + n, f"I{n}", total="5", **c)
            for n, c in enumerate(changes, 1)
        ],
    )
    outcomes = update(
        warehouse,
        [feed, create_df(spark, "till_feed", [make_delivery(15, "I5", total="99")])],
    )
    assert values(outcomes, *outcomes.columns) == [
        ("I1", "rejected", "rejected", "rejected", 21, 21, 21),
        ("I2", "updated", "rejected", "rejected", 5, 21, 21),
        ("I3", "updated", "updated", "rejected", 5, 5, 21),
        ("I4", "removed", "removed", "removed", None, None, None),
        ("I5", "inserted", "inserted", "inserted", 5, 5, 5),
        ("I6", "absent", "absent", "absent", None, None, None),
    ]
    assert values(
        warehouse.read(REJECTED_UPDATES), "invoice_id", "layer", "reason"
    ) == [
        ("I1", "staging", "gender_too_long"),
        ("I2", "normalised", "rating_overflow"),
        ("I3", "star", "branch_too_long"),
    ]
    assert warehouse.read("data_quality_log").count() == 6


def test_update_merges_each_target_table_in_single_scan(
    spark, tmp_path, warehouse, written_plans
):
    invoices = ("corrected", "refused", "untouched", "voided")
    layers = dict(
        sales_data=map(staged, invoices),
        nds_sales=map(stored, (None, *invoices, *invoices)),
        fact_sales=map(stored, invoices),
    )
    tables = open_tables(
        spark, write_extracts(tmp_path / "extracts", **DIMENSION_ROWS, **layers)
    )
    changes = dict(
        corrected=dict(total="5"),
        refused=dict(gender="g" * 11),
        voided=dict(is_void=True),
    )
    feed = create_df(
        spark,
        "till_feed",
        [make_delivery(n, name, **changes[name]) for n, name in enumerate(changes)],
    )
    outcomes = update(warehouse, [feed], tables)
    assert values(outcomes, *outcomes.columns) == [
        ("corrected", "updated", "updated", "updated", 5, 5, 5),
        ("refused", "rejected", "rejected", "rejected", 21, 42, 21),
        ("voided", "removed", "removed", "removed", None, None, None),
    ]
    assert values(warehouse.read("nds_sales"), "invoice_id") == [
        None,
        "corrected",
        *sorted(invoices[1:3] * 2),
    ]
    for name in ("sales_data", "fact_sales"):
        assert values(warehouse.read(name), "invoice_id") == [
            "corrected",
            "refused",
            "untouched",
        ]
    assert ["".join(written_plans).count(f"/{name}.parquet") for name in layers] == [
        1,
        1,
        1,
    ]


def test_update_avoids_redundant_scans_of_deliveries(
    spark, tmp_path, warehouse, as_if_large, written_plans, sampled_plans
):
    feed = [make_delivery(n, f"I{n}") for n in range(4)]
    layers = dict(
        sales_data=[staged("I1")],
        nds_sales=[stored("I1")] * 4,
        fact_sales=[stored("I1")],
    )
    tables = open_tables(
        spark,
        write_extracts(
            tmp_path / "extracts", **DIMENSION_ROWS, **layers, till_feed=feed
        ),
    )
    update(warehouse, [tables.read("till_feed")], tables)
    merge_plans = [
        plan for name in layers for plan in written_plans if f"/{name}.parquet" in plan
    ]
    assert [plan.count("/rows]") for plan in merge_plans] == [2, 2, 2]
    assert ["_salt" in plan for plan in merge_plans] == [False, True, True]
    assert sum("Expand" in plan for plan in written_plans) == 1
    sampled_plan_text = "".join(sampled_plans)
    assert "Join" not in sampled_plan_text
    assert sampled_plan_text.count("/rows]") == len(STAR.dimensions)
    assert [sampled_plan_text.count(f"/{name}.parquet") for name in layers] == [0, 1, 0]


def test_update_adds_dimension_members_only_for_sales_accepted_by_each_layer(
    spark, tmp_path, warehouse
):
    feed = [
        make_delivery(1, "good", payment_method=None),
        make_delivery(2, "wide", branch="AB", product_line="Jam"),
        make_delivery(3, "wide too", branch="AB"),
        make_delivery(4, "nowhere", city=None, product_line="Oil"),
        make_delivery(5, "voided", is_void=True, product_line="Rye"),
        make_delivery(6, None, product_line="Salt"),
        make_delivery(7, "", product_line=""),
        make_delivery(8, "undecided", is_void=None, product_line="Nuts"),
    ]
    facts = map(stored, ("wide", "wide", "undecided"))
    inputs_with_duplicates = dict(
        till_feed=feed * 2, sales_data=[staged("good")] * 2, fact_sales=facts
    )
    tables = open_tables(
        spark, write_extracts(tmp_path / "extracts", **inputs_with_duplicates)
    )
    outcomes = update(
        warehouse, [tables.read("till_feed"), tables.read("till_backlog")], tables
    )
    assert values(outcomes, *outcomes.columns) == [
        ("", "inserted", "inserted", "inserted", 21, 21, 21),
        ("good", "updated", "inserted", "inserted", 21, 21, 21),
        ("nowhere", "inserted", "rejected", "rejected", 21, None, None),
        ("undecided", "inserted", "inserted", "inserted", None, None, None),
        ("voided", "absent", "absent", "absent", None, None, None),
        ("wide", "inserted", "inserted", "rejected", 21, 21, 42),
        ("wide too", "inserted", "inserted", "rejected", 21, 21, None),
    ]
    assert values(warehouse.read("fact_sales"), "invoice_id") == [
        "",
        "good",
        "undecided",
        "wide",
        "wide",
    ]
    assert values(warehouse.read("nds_products"), "product_id", "product_line") == [
        (1, ""),
        (2, "Jam"),
        (3, "Tea"),
    ]
    assert values(warehouse.read("dim_product"), "product_id", "product_line") == [
        (2, ""),
        (3, "Tea"),
    ]
    assert values(warehouse.read("nds_branches"), "branch_code") == ["A", "AB"]
    assert values(warehouse.read("dim_branch"), "branch_code") == ["A"]


def test_extending_dimensions_is_idempotent(spark, awkward_dir, warehouse):
    staging = read_table(spark, awkward_dir, STAGING.name)
    with warehouse.draft() as first:
        extend_from_staging(first, read_normalised(spark, awkward_dir), staging)
    with warehouse.draft() as second:
        dimensions = extend_from_staging(
            second, LayerTables(first, NORMALISED), staging
        )
    assert all(df.filter("is_new").isEmpty() for df in dimensions.values())
    new_date = second.read("nds_dates").filter("full_date = '2025-10-01'")
    assert values(new_date, "day_no", "month_no", "year_no", "weekday") == [
        (1, 10, 2025, "Wednesday")
    ]


def test_merge_staging_does_not_reuse_orphaned_keys_and_is_idempotent(
    spark, tmp_path, warehouse
):
    folder = write_extracts(
        tmp_path / "extracts", **DIMENSION_ROWS, nds_sales=[stored("old", product_id=2)]
    )
    staging = create_df(
        spark,
        STAGING.name,
        [staged("new", product_line="Jam"), staged("bad", city=None)],
    )
    with warehouse.draft() as first:
        merge_staging(first, read_normalised(spark, folder), staging)
    with warehouse.draft() as second:
        merge_staging(second, LayerTables(first, NORMALISED), staging)
    assert values(first.read("nds_sales"), "invoice_id", "product_id") == [
        ("new", 3),
        ("old", 2),
    ]
    assert values(first.read(REJECTED_SALES), "invoice_id", "reason") == [
        ("bad", "city_null")
    ]
    for table in NORMALISED.tables:
        assert_same_rows(second.read(table.name), first.read(table.name))


def test_incremental_star_merge_matches_full_rebuild(spark, awkward_dir, warehouse):
    normalised = read_normalised(spark, awkward_dir)
    staging = read_table(spark, awkward_dir, STAGING.name)
    with warehouse.draft() as merged:
        build_star(merged, normalised)
        merge_into_star(merged, staging)
    with warehouse.draft() as rebuilt:
        merge_staging(rebuilt, normalised, staging)
        build_star(rebuilt, LayerTables(rebuilt, NORMALISED))
    merged_facts, rebuilt_facts = (
        facts_with_keys(LayerTables(version, STAR), "total").select(
            "invoice_id", *NATURAL_KEYS, "total"
        )
        for version in (merged, rebuilt)
    )
    assert_same_rows(merged_facts, rebuilt_facts)


def test_partition_overwrite_leaves_other_months_untouched(spark, warehouse):
    january = staged("I1")
    february = staged("I2", sale_date=date(2025, 2, 1))
    with warehouse.draft() as before:
        archive.overwrite_month_partitions(
            before, create_df(spark, STAGING.name, [january, february])
        )
    january_dir, _ = before.folders(archive.ARCHIVE)
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(january_dir).iterdir()
    }
    for _ in range(2):
        with warehouse.draft() as after:
            archive.overwrite_month_partitions(
                after, create_df(spark, STAGING.name, [february | {"invoice_id": "I3"}])
            )
    assert january_dir.endswith(
        "month_start=2025-01-01"
    ) and january_dir in after.folders(archive.ARCHIVE)
    assert {
        file: file.stat().st_mtime_ns for file in Path(january_dir).iterdir()
    } == original_mtimes
    assert values(after.read(archive.ARCHIVE), "invoice_id") == ["I1", "I3"]


def test_mart_retracts_max_total_and_rewrites_only_affected_groups(spark, warehouse):
    today = dict(sale_date=NOON.date())
    staging = [
        staged("large", total="90", **today),
        staged("small", **today),
        staged("other", city="Bray", **today),
    ]
    correction = create_df(
        spark,
        "till_feed",
        [make_delivery(1, "large", total="50", sold_at=NOON + timedelta(1))],
    )
    with warehouse.draft() as draft:
        mart.initialise_mart(draft, create_df(spark, STAGING.name, staging))
    for _ in range(2):
        with warehouse.draft() as draft:
            mart.apply_deliveries(draft, correction)
        assert values(
            mart.DAILY_MART.read(draft),
            "sale_date",
            "city",
            "invoice_count",
            "largest_total",
        ) == [
            (date(2026, 1, 5), "Ashford", 1, 21),
            (date(2026, 1, 5), "Bray", 1, 21),
            (date(2026, 1, 6), "Ashford", 1, 50),
        ]
        assert values(draft.read("daily_mart_changes"), "city") == [
            "Ashford",
            "Ashford",
        ]


def test_repair_measures_is_idempotent(spark, awkward_dir, warehouse):
    sales = read_table(spark, awkward_dir, "nds_sales")
    with warehouse.draft() as draft:
        repaired_count = repair_measures(draft, sales).count()
        assert repaired_count == sales.exceptAll(draft.read("nds_sales")).count() > 0
        assert draft.read("nds_sales").count() == sales.count()
        assert repair_measures(draft, draft.read("nds_sales")).isEmpty()
