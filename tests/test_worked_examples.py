"""Query tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.samples import (
    DIMENSION_ROWS,
    NOON,
    day,
    make_delivery,
    record,
    staged,
    stored,
    values,
    write_extracts,
)
from tillhouse.catalog import discover_queries
from tillhouse.plans.unload import EXCLUDED_SALES, unload, unloaded_lines
from tillhouse.sources.inputs import read_normalised


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns sorted rows (all columns by default)."""

    def run_query(name: str, *columns: str, **tables) -> list:
        result = discover_queries()[name](
            spark, write_extracts(tmp_path / "tables", **DIMENSION_ROWS | tables)
        )
        return values(result, *(columns or result.columns))

    return run_query


def make_january_dates(*days: int) -> list[dict]:
    return [day(day_no, date(2025, 1, day_no)) for day_no in days]


def test_customer_dimension_ids_match_dashboard(run):
    groups = [
        ("Male", "Normal"),
        ("Male", "Member"),
        ("Female", "Normal"),
        ("Female", "Member"),
        (None, "Member"),
    ]
    sales = [
        staged(f"I{n}", gender=gender, customer_type=kind)
        for n, (gender, kind) in enumerate(groups * 2)
    ]
    actual = run(
        "customer_dimension",
        "customer_id",
        "label",
        sales_data=[*sales, staged("X", customer_type="m" * 21)],
    )
    assert actual == [
        (1, "Female Member"),
        (2, "Female Normal"),
        (3, "Male Member"),
        (4, "Male Normal"),
    ]


def test_product_dimension_deduplicates_on_rounded_price(run):
    sales = [
        staged(f"I{price}", unit_price=price)
        for price in ("10.005", "10.01", "10.004", "99999999.995", None)
    ]
    assert run(
        "product_dimension",
        sales_data=[*sales, staged("J", product_line="Jam", unit_price="50")],
    ) == [
        (1, "Jam", 50, 1),
        (2, "Tea", 10, 1),
        (3, "Tea", Decimal("10.01"), 2),
    ]


def test_branch_dimension_is_keyed_by_code_and_city(run):
    stores = [("AB", "Bray"), ("A", "bray"), ("A", "Zeal"), ("A", "Zeal"), ("A", None)]
    sales = [
        staged(f"I{n}", branch=code, city=city) for n, (code, city) in enumerate(stores)
    ]
    expected = [
        (1, "A", "Zeal", True),
        (2, "A", "bray", True),
        (3, "AB", "Bray", False),
    ]
    assert run("branch_dimension", sales_data=sales) == expected


def test_date_dimension_derives_date_parts_without_filling_gaps(run):
    sales = [
        staged("I1"),
        staged("I2", sale_date=date(2024, 2, 29)),
        staged("I3", sale_date=None),
    ]
    assert run("date_dimension", sales_data=sales) == [
        (1, date(2024, 2, 29), 29, 2, 2024, "Thursday"),
        (2, date(2025, 1, 5), 5, 1, 2025, "Sunday"),
    ]


def test_field_profile_distinguishes_missing_from_malformed_values(run):
    raw = [
        record("I1", total=total)
        for total in ("9", "9", "1e3", "1e3", "12.50", "NA", None)
    ]
    profile = {
        name: metrics for name, *metrics in run("raw_field_profile", sales_raw=raw)
    }
    assert (len(profile), profile["total"]) == (17, [2, 2, 3, 5, "1e3", 2])


def test_min_and_max_days_break_ties_by_earliest_date(run):
    bills = [
        (3, "0.1"),
        (3, "0.2"),
        (4, "0.15"),
        (5, "7"),
        (6, "9"),
        (6, "5"),
        (7, None),
        (8, "4"),
    ]
    sales = [stored("I", date_id=date_id, total=total) for date_id, total in bills]
    dates = [*make_january_dates(3, 4, 5, 6, 7), day(8, date(2025, 2, 8))]
    assert run("extreme_days_by_month", nds_sales=sales, nds_dates=dates) == [
        (1, 3, 0.15, 5, 7),
        (2, 8, 4, 8, 4),
    ]


def test_rating_rank_puts_nulls_first_and_breaks_ties_by_month(run):
    ratings = [(1, "5"), (2, "2"), (2, "3"), (3, None), (4, "1")]
    sales = [stored("I", date_id=month, rating=rating) for month, rating in ratings]
    dates = [day(month, date(2025, month, 1)) for month in range(1, 5)]
    assert run("months_ranked_by_rating", nds_sales=sales, nds_dates=dates) == [
        ("Tea", 1, 5, 5.0, 3),
        ("Tea", 2, 5, 2.5, 4),
        ("Tea", 3, None, None, 1),
        ("Tea", 4, 1, 1.0, 2),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    cube = run(
        "sales_cube",
        nds_sales=[
            stored("I1", total="10"),
            stored("I2", total="30", payment_method=None),
        ],
    )
    assert len(cube) == 8 * 2 + 8
    assert cube[-3:] == [
        (14, None, None, None, None, 1, 30, 30.0, 1),
        (14, None, None, None, "Cash", 1, 10, 10.0, 1),
        (15, None, None, None, None, 2, 40, 20.0, 1),
    ]


def test_bill_at_iqr_threshold_is_not_an_outlier(run):
    sales = [
        stored(f"I{total}", total=total)
        for total in ("-99", "0", "1", "2", "3", "4", "5", "6", "18", "18.01")
    ]
    assert run("outlier_bills", nds_sales=sales) == [
        ("I18.01", "Tea", Decimal("18.01"), 2, 6)
    ]


def test_detects_double_charges_within_120_seconds(run):
    times = {
        "A": "09:00:00",
        "B": "09:00:00",
        "C": "09:02:00",
        "D": "09:04:01",
        "E": "9:04:02",
    }
    sales = [staged(invoice, sale_time=time) for invoice, time in times.items()]
    actual = run(
        "suspected_double_charges",
        sales_data=[*sales, staged("F", sale_time="09:00:01", quantity=1)],
    )
    assert actual == [("B", "A", 0, 21), ("C", "B", 120, 21)]


def test_detects_store_sales_gaps_of_at_least_five_trading_days(run):
    stores = [
        dict(branch_id=branch_id, branch_code="A", city=str(branch_id))
        for branch_id in (1, 2, 3)
    ]
    sales = [
        stored("I", branch_id=branch_id, date_id=date_id)
        for branch_id, date_id in ((1, 1), (1, 13), (2, 11))
    ]
    actual = run(
        "branch_silent_spells",
        nds_sales=sales,
        nds_branches=stores,
        nds_dates=make_january_dates(*range(1, 22, 2)),
    )
    assert [
        (branch_id, start.day, end.day, *rest)
        for branch_id, start, end, *rest in actual
    ] == [
        (1, 3, 11, 5, "between"),
        (2, 1, 9, 5, "leading"),
        (2, 13, 21, 5, "trailing"),
        (3, 1, 21, 11, "never"),
    ]


def test_city_spellings_cluster_transitively_within_edit_distance_one(run):
    cities = ["Bray", "Bray", " BRAY ", "Brae", "Brie", "Cork"]
    assert run(
        "conform_city_spellings",
        sales_data=[staged(f"I{n}", city=city) for n, city in enumerate(cities)],
    ) == [
        (" BRAY ", "Bray", 1, 5),
        ("Brae", "Bray", 1, 5),
        ("Bray", "Bray", 2, 5),
        ("Brie", "Bray", 1, 5),
        ("Cork", "Cork", 1, 1),
    ]


def test_version_history_ignores_resends_but_records_reverts(run):
    changes = [{}, {}, dict(total="5"), {}, dict(is_void=True)]
    feed = [
        make_delivery(delivery_id, "I1", **change)
        for delivery_id, change in enumerate(changes, 1)
    ] * 2
    assert run(
        "invoice_version_history",
        "version_no",
        "delivery_id",
        "total",
        "is_current",
        till_feed=feed,
    ) == [
        (1, 1, 21, False),
        (2, 3, 5, False),
        (3, 4, 21, False),
        (4, 5, 21, True),
    ]


def test_counts_corrections_per_field_excluding_voids(run):
    changes = [
        {},
        dict(total="5", rating=None),
        dict(total="6", rating=None),
        dict(is_void=True, city="Bray"),
    ]
    actual = run(
        "corrected_fields",
        till_feed=[
            make_delivery(n, "I1", **change) for n, change in enumerate(changes)
        ],
    )
    assert [row for row in actual if row[1]] == [("rating", 1, 0.5), ("total", 2, 1.0)]


def test_delivery_at_midnight_restates_previous_day(run):
    midnight = dict(received_at=datetime(2026, 1, 6, tzinfo=UTC))
    late = [
        make_delivery(3, "I1", total="30.005", **midnight),
        make_delivery(4, "I2", is_void=True, **midnight),
    ]
    actual = run(
        "daily_restatements",
        till_feed=[make_delivery(1, "I1"), make_delivery(2, "I2"), *late],
    )
    assert actual == [(date(2026, 1, 5), 2, 42, 1, Decimal("30.01"), Decimal("-11.99"))]


def test_margin_bridge_effects_sum_to_profit_change(run):
    products = [
        dict(product_id=price, product_line="Tea", unit_price=price)
        for price in (10, 12)
    ]
    sales = [
        stored("I1", date_id=2024, product_id=10, quantity=2, cogs="12"),
        stored("I2", date_id=2025, product_id=12, quantity=5, cogs="35"),
    ]
    dates = [day(year, date(year, 1, 1)) for year in (2024, 2025)]
    assert run(
        "margin_bridge_by_line", nds_sales=sales, nds_products=products, nds_dates=dates
    ) == [
        ("Tea", 2024, 2, 20, 8, None, None, None),
        ("Tea", 2025, 5, 60, 25, 12.0, 10.0, -5.0),
    ]


def test_new_store_does_not_inflate_like_for_like_index(run):
    bills = [(1, 1, "10"), (2, 1, "10"), (2, 2, "5"), (3, 1, "20"), (3, 2, "10")]
    sales = [
        stored("I", date_id=date_id, branch_id=branch_id, total=total)
        for date_id, branch_id, total in bills
    ]
    actual = run(
        "like_for_like_index", nds_sales=sales, nds_dates=make_january_dates(1, 2, 3)
    )
    assert [row[1:3] for row in actual] == [(1, 10), (2, 15), (2, 30)]
    assert [row[3] for row in actual] == pytest.approx([0.75, 0.75, 1.5])


def test_category_drift_detects_renamed_payment_method(run):
    sales = [
        staged("I1"),
        staged("I2", sale_date=date(2025, 2, 1), payment_method="Notes"),
    ]
    actual = {
        name: metrics for name, _, *metrics in run("category_drift", sales_data=sales)
    }
    # With a pseudocount of 0.5, the shares go from 3/4 and 1/4 to 1/4 and 3/4.
    assert actual["payment_method"] == [
        1,
        1,
        1,
        1,
        pytest.approx(math.log(3)),
        "shifted",
    ]
    assert actual["city"] == [1, 1, 0, 0, 0, "stable"]


def test_delivery_lag_uses_first_delivery_and_whole_hours(run):
    lags = [
        ("I1", -1),
        ("I2", 1),
        ("I3", 3601),
        ("I4", 86_400),
        ("I5", 86_401),
        ("I2", 900_000),
    ]
    feed = [
        make_delivery(n, invoice, received_at=NOON + timedelta(seconds=lag))
        for n, (invoice, lag) in enumerate(lags)
    ]
    assert run("delivery_lag_by_store", till_feed=feed) == [
        ("A", "Ashford", 5, 1, 1, 2, 25, 25)
    ]


def test_unload_overwrites_previous_output_and_reports_excluded_rows(
    spark, tmp_path, warehouse
):
    sales = [
        stored("#1", payment_method=' "Gift", card', total="-0.5"),
        *[stored("copy", sale_time=time) for time in ("09:05:00", "09:05:59")],
        *[stored("clash", total=total) for total in ("1", "2")],
        stored("gap", rating=None),
        stored("break", payment_method="a\nb"),
        stored("lost", product_id=9),
    ]
    for name, rows in (("before", [stored("old")]), ("now", sales)):
        with warehouse.draft() as txn:
            unload(
                txn,
                read_normalised(
                    spark,
                    write_extracts(tmp_path / name, **DIMENSION_ROWS, nds_sales=rows),
                ),
            )
    assert values(unloaded_lines(warehouse.snapshot()), "line_text") == [
        '#1,A,Ashford,Normal,Male,Tea,10.00,2,1.00,-0.50,1/5/2025,09:05," ""Gift"", card",15.00,25.00,5.00,7.5',
        "copy,A,Ashford,Normal,Male,Tea,10.00,2,1.00,21.00,1/5/2025,09:05,Cash,15.00,25.00,5.00,7.5",
    ]
    assert values(warehouse.read(EXCLUDED_SALES), "invoice_id", "reason") == [
        ("break", "line_break"),
        *[("clash", "conflicting_invoice")] * 2,
        ("gap", "missing_field"),
        ("lost", "no_product"),
    ]
