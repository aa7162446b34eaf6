"""An unload processes most records in a single pass and rereads only those flagged for further validation."""

import pytest

from tests.samples import (
    LARGE_DATA_CONF,
    DIMENSION_ROWS,
    stored,
    values,
    write_extracts,
)
from tillhouse.plans.unload import EXCLUDED_SALES, unload, unloaded_lines
from tillhouse.schemas import RECORD_FIELDS
from tillhouse.session import temporary_settings
from tillhouse.sources.inputs import read_normalised
from tillhouse.sources.warehouse import Snapshot


@pytest.fixture
def unloaded(spark, tmp_path, warehouse):
    """Provide a function that unloads tables with the given Spark config and returns the warehouse snapshot."""

    def run_unload(conf: dict, **tables) -> Snapshot:
        with temporary_settings(spark, conf), warehouse.draft() as txn:
            unload(
                txn,
                read_normalised(
                    spark,
                    write_extracts(tmp_path / "tables", **DIMENSION_ROWS | tables),
                ),
            )
        return warehouse.snapshot()

    return run_unload


def test_flagged_records_are_resolved_once_without_rescanning_valid_records(
    unloaded, written_plans, sampled_plans
):
    conf = LARGE_DATA_CONF | {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    unloaded(
        conf, nds_sales=[stored("plain"), stored("clash"), stored("clash", total="1")]
    )
    _, *later_plans = written_plans
    assert later_plans and all(
        "NOT is_plain" in plan.partition("PartitionFilters")[2].partition("\n")[0]
        for plan in later_plans
    )
    assert "partial_min" not in later_plans[-1]
    assert sampled_plans and "Join" not in "".join(sampled_plans)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_null_and_duplicate_ids_are_resolved_after_joins(unloaded, settings):
    # Deliberately invalid data: product 2 is an exact duplicate, and product 3 has conflicting product lines.
    product_lines = [
        (1, "Tea"),
        (2, "Jam"),
        (2, "Jam"),
        (3, "Oil"),
        (3, "Rye"),
        (4, None),
    ]
    products = [
        dict(product_id=product_id, product_line=line, unit_price="10")
        for product_id, line in product_lines
    ]
    product_by_invoice = {
        "plain": 1,
        "copy": 2,
        "clash": 3,
        "unnamed": 4,
        "lost": None,
        "": 1,
    }
    sales = [
        *(
            stored(invoice_id, product_id=product_id)
            for invoice_id, product_id in product_by_invoice.items()
        ),
        *[stored(None)] * 3,
    ]
    snapshot = unloaded(settings, nds_products=products, nds_sales=sales)
    assert values(unloaded_lines(snapshot), "invoice_id") == ["copy", "plain"]
    assert values(snapshot.read(EXCLUDED_SALES), "invoice_id", "reason") == [
        *[(None, "missing_field")] * 3,
        ("", "missing_field"),
        *[("clash", "conflicting_invoice")] * 2,
        ("lost", "no_product"),
        ("unnamed", "missing_field"),
    ]


def test_empty_sales_table_produces_empty_unload(unloaded):
    snapshot = unloaded({})
    assert (
        unloaded_lines(snapshot).isEmpty() and snapshot.read(EXCLUDED_SALES).isEmpty()
    )
    assert snapshot.read(EXCLUDED_SALES).columns == [*RECORD_FIELDS, "reason"]
