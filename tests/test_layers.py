"""Tests for the normalisation, data quality and star schema jobs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import concat_ws, udf

from tests.comparison import assert_same_rows
from tests.samples import (
    DIMENSION_ROWS,
    day,
    create_df,
    staged,
    stored,
    values,
    write_extracts,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import normalise, quality, star
from tillhouse.plans.dimensions import validate_dimensions, validate_sales
from tillhouse.plans.queries import quality_checks_by_layer, run_quality_checks
from tillhouse.reports.parameters import CUSTOMER_LABELS
from tillhouse.schemas import NORMALISED, QUALITY_LOG, STAR
from tillhouse.sources.inputs import read_normalised, read_table


def test_standard_customer_group_ids_match_dashboard_labels(spark, warehouse):
    groups = [label.split() for label in reversed(CUSTOMER_LABELS.values())]
    staging = [
        staged(f"{gender}{kind}", gender=gender, customer_type=kind)
        for gender, kind in groups
    ]
    with warehouse.draft() as draft:
        normalise.write_dimensions(draft, create_df(spark, "sales_data", staging))
    labels = draft.read("nds_customers").select(
        "customer_id", concat_ws(" ", "gender", "customer_type")
    )
    assert dict(labels.collect()) == CUSTOMER_LABELS


def test_staged_rows_are_loaded_or_rejected_with_all_reasons(spark, warehouse):
    staging = [
        staged("rounds up", unit_price="10.005"),
        staged("as it is", unit_price="10.01", rating=None),
        staged("no city", city=None),
        staged("two faults", payment_method="p" * 21, rating="99.95"),
    ]
    with warehouse.draft() as draft:
        normalise.build_normalised(draft, create_df(spark, "sales_data", staging))
    assert values(draft.read("nds_sales"), "invoice_id", "product_id") == [
        ("as it is", 1),
        ("rounds up", 1),
    ]
    assert values(draft.read(normalise.REJECTED_SALES), "invoice_id", "reason") == [
        ("no city", "city_null"),
        ("two faults", "payment_method_too_long,rating_overflow"),
    ]
    assert all(
        draft.read(table.name).schema == table.schema for table in NORMALISED.tables
    )


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_do_not_change_rows_or_surrogate_keys(
    spark, awkward_dir, warehouse
):
    @udf("string")
    def fail_on_first_attempt(invoice_id):
        if invoice_id == "S200" and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return invoice_id

    staging = read_table(spark, awkward_dir, "sales_data")
    with warehouse.draft() as baseline:
        normalise.build_normalised(baseline, staging)
    with warehouse.draft() as retried:
        normalise.build_normalised(
            retried,
            staging.withColumn("invoice_id", fail_on_first_attempt("invoice_id")),
        )
    for table in NORMALISED.tables:
        assert_same_rows(retried.read(table.name), baseline.read(table.name))


def test_measures_are_swapped_only_when_requested(spark, warehouse):
    staging = create_df(
        spark, "sales_data", [staged("small"), staged("large", gross_income="999.995")]
    )
    columns = ("invoice_id", "gross_income", "gross_margin_percentage")
    with warehouse.draft() as draft:
        normalise.build_normalised(draft, staging)
        assert values(draft.read("nds_sales"), *columns) == [
            ("large", 1000, 25),
            ("small", 5, 25),
        ]
        normalise.build_normalised(draft, staging, exchange_measures=True)
        assert values(draft.read("nds_sales"), *columns) == [("small", 25, 5)]


def test_duplicate_invoice_in_staging_fails_job(spark, warehouse):
    with pytest.raises(
        ConstraintViolation, match="primary key of nds_sales"
    ), warehouse.draft() as draft:
        normalise.build_normalised(
            draft,
            create_df(spark, "sales_data", [staged("I1"), staged("I1", total="1")]),
        )
    assert warehouse.snapshot().table_names == []


@pytest.mark.parametrize("validate", [validate_dimensions, validate_sales])
def test_validation_detects_every_violation_type(spark, tmp_path, validate):
    customers = [
        *DIMENSION_ROWS["nds_customers"] * 2,
        dict(customer_id=2, gender="Male"),
    ]
    sales = [stored(None), stored("I1", product_id=9), stored("i" * 21)]
    folder = write_extracts(
        tmp_path, **DIMENSION_ROWS | dict(nds_customers=customers, nds_sales=sales)
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        validate(read_normalised(spark, folder).source, NORMALISED)
    assert list(exc_info.value.counts.values()) == [1, 1, 1]


def test_build_star_deduplicates_sales_and_keeps_source_ids_on_rejects(
    spark, tmp_path, warehouse
):
    dates = [day(70, date(2025, 1, 5)), day(80, date(2025, 1, 5))]
    sales = [
        stored("plain", date_id=70),
        stored("copy", date_id=70),
        stored("copy", date_id=80, gross_margin_percentage="1"),
        stored("copy", date_id=90),
        stored("clash", date_id=70),
        stored("clash", date_id=80, total="1"),
        stored(None, date_id=70, product_id=None),
    ]
    folder = write_extracts(
        tmp_path / "extracts", **DIMENSION_ROWS | dict(nds_dates=dates, nds_sales=sales)
    )
    with warehouse.draft() as draft:
        star.build_star(draft, read_normalised(spark, folder))
    assert values(draft.read("fact_sales"), "invoice_id", "date_id") == [
        ("copy", 1),
        ("plain", 1),
    ]
    assert values(
        draft.read(star.REJECTED_SALES.name), "invoice_id", "date_id", "reason"
    ) == [
        (None, 70, "no_product,invoice_id_null"),
        ("clash", 70, "conflicting_invoice"),
        ("clash", 80, "conflicting_invoice"),
        ("copy", 90, "no_date"),
    ]
    assert all(draft.read(table.name).schema == table.schema for table in STAR.tables)


def test_quality_log_is_append_only_and_usable_as_quality_gate(spark, warehouse):
    invalid_sales = [
        stored(None),
        stored(None),
        *[stored("I1", total=Decimal("-0.01"))] * 3,
        stored("", total=None),
    ]
    with warehouse.draft() as first:
        failed_checks = quality.log_checks(
            first, create_df(spark, "nds_sales", invalid_sales), "nds_sales"
        )
    with pytest.raises(ConstraintViolation):
        quality.require_passed(failed_checks)
    with warehouse.draft() as second:
        passed_checks = quality.log_checks(
            second, create_df(spark, "nds_sales", []), "nds_sales"
        )
    quality.require_passed(passed_checks)

    log = warehouse.read(QUALITY_LOG.name)
    assert_same_rows(log.filter("check_id <= 3"), first.read(QUALITY_LOG.name))
    assert values(log, "check_id", "check_name", "check_result", "row_count") == [
        (1, "Check NULL invoice_id", "FAIL", 2),
        (2, "Check Duplicate invoice_id", "FAIL", 2),
        (3, "Check Negative Total", "FAIL", 3),
        (4, "Check NULL invoice_id", "PASS", 0),
        (5, "Check Duplicate invoice_id", "PASS", 0),
        (6, "Check Negative Total", "PASS", 0),
    ]


def test_both_logged_runs_match_quality_checks_by_layer(spark, awkward_dir):
    log = run_quality_checks(spark, awkward_dir)
    expected = quality_checks_by_layer(spark, awkward_dir).filter(
        "table_name = 'nds_sales'"
    )
    result_columns = ("check_name", "check_result", "row_count")
    assert values(log, *result_columns) == sorted(values(expected, *result_columns) * 2)
    timestamps = [
        timestamp for _, timestamp in values(log, "check_id", "check_timestamp")
    ]
    assert timestamps == sorted(timestamps)
    assert all(
        "nds_sales." in description for description in values(log, "check_description")
    )


def test_one_invalid_row_quarantines_entire_batch(spark, warehouse):
    sales = [stored("I1"), stored("I2", total="-1"), stored("I1", branch_id=2)]
    dates = create_df(spark, "nds_dates", DIMENSION_ROWS["nds_dates"])
    with warehouse.draft() as draft:
        quality.gate_batches(draft, create_df(spark, "nds_sales", sales), dates)
    assert values(draft.read(quality.PUBLISHED_SALES), "branch_id", "invoice_id") == [
        (2, "I1")
    ]
    assert values(draft.read(quality.HELD_SALES), "branch_id", "invoice_id") == [
        (1, "I1"),
        (1, "I2"),
    ]
