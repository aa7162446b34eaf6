"""Tests for dashboard parameters, sheets and their query plans."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    LARGE_DATA_CONF,
    DIMENSION_ROWS,
    day,
    get_query_plan,
    stored,
    write_extracts,
)
from tillhouse.plans.star import build_star
from tillhouse.reports import dashboard, queries
from tillhouse.reports.model import MODEL_VIEW, sales_model, prune_sales_by_date
from tillhouse.reports.parameters import Parameters
from tillhouse.reports.selections import selected_sales
from tillhouse.schemas import DAY, STAR
from tillhouse.session import temporary_settings
from tillhouse.sources.inputs import read_normalised, read_table
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import create_scratch_warehouse
from tillhouse.statements import statement

NON_DEFAULT_PARAMETERS = Parameters(
    month=2, customer_group="Female Member", customer_type="Member"
)


@pytest.fixture(scope="module")
def star(spark, data_dir) -> LayerTables:
    with create_scratch_warehouse(spark).draft() as txn:
        build_star(txn, read_normalised(spark, data_dir))
    return LayerTables(txn, STAR)


@pytest.mark.parametrize(
    "choice", [dict(month=4), dict(customer_group="Male"), dict(customer_type="normal")]
)
def test_invalid_parameter_values_are_rejected(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        Parameters(**choice)


def test_allowed_values_can_be_extended():
    assert Parameters(month=12, allowed_months=range(1, 13)).month == 12


@pytest.mark.parametrize(
    "query", [queries.refresh_dashboard, queries.customer_type_weekly_sales]
)
def test_query_matches_sql_with_non_default_parameters(spark, data_dir, query):
    sql = statement(query.__name__).replace("month_no = 1", "month_no = 2")
    sql = sql.replace("Male", "Female").replace("Normal", "Member")
    assert_same_rows(
        query(spark, data_dir, NON_DEFAULT_PARAMETERS), run_sql(data_dir, sql)
    )


def test_single_pass_refresh_matches_per_sheet_queries(star):
    for name, sheet_df in dashboard.refresh(star, NON_DEFAULT_PARAMETERS).items():
        assert_same_rows(
            sheet_df,
            dashboard.SHEETS[name].compute_validated(star, NON_DEFAULT_PARAMETERS),
        )


def test_sheet_on_validated_star_reads_only_required_dimensions(star):
    input_files = " ".join(dashboard.CITY_PAYMENT.compute_validated(star).inputFiles())
    assert [
        table.name for table in STAR.tables if f"/{table.name}/" in input_files
    ] == ["dim_branch", "fact_sales"]


def test_month_filter_prunes_fact_table_scan(spark, warehouse, tmp_path):
    dates = [day(i * 7 % 24, date(2024 + i // 12, 1 + i % 12, 5)) for i in range(24)]
    sales = [stored(f"I{i}", date_id=i % 24) for i in range(24_000)]
    extracts_dir = write_extracts(
        tmp_path / "extracts", **DIMENSION_ROWS | dict(nds_dates=dates, nds_sales=sales)
    )
    with temporary_settings(
        spark, {"parquet.page.row.count.limit": "100"}
    ), warehouse.draft() as txn:
        build_star(txn, read_normalised(spark, extracts_dir))
    star_tables = LayerTables(txn, STAR)
    february_sales_df = prune_sales_by_date(
        star_tables.restricted({DAY: NON_DEFAULT_PARAMETERS.in_month()})
    )
    assert len(february_sales_df.collect()) == 2000
    scan = february_sales_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 6000
    sheet_df = dashboard.RATING.compute_validated(star_tables, NON_DEFAULT_PARAMETERS)
    assert "GreaterThanOrEqual(date_id,14)" in get_query_plan(sheet_df)
    assert sheet_df.collect() == [("Tea", 2, 7.5, 15_000)]
    assert prune_sales_by_date(
        star_tables.restricted({DAY: col("year_no") == 1999})
    ).isEmpty()


def test_mark_selection_filters_sheet(spark, awkward_dir):
    marks_df = read_table(spark, awkward_dir, "mark_selections").filter(
        "selection_id < 4 AND field_set != 'everything'"
    )
    selected_df = selected_sales(
        sales_model(read_normalised(spark, awkward_dir)), marks_df
    )
    expected_sql = f"""
        WITH mark_selections AS (
            SELECT * REPLACE (0 AS selection_id) FROM main.mark_selections
            WHERE selection_id < 4 AND field_set != 'everything'
        )
        SELECT city, payment_method, sum(total)::DECIMAL(20, 2) AS total_sum
        FROM ({statement("selected_rows")}) GROUP BY ALL
    """
    assert not selected_df.isEmpty()
    assert_same_rows(
        dashboard.CITY_PAYMENT.compute(selected_df), run_sql(awkward_dir, expected_sql)
    )


def test_model_is_registered_as_view(spark, data_dir):
    assert (
        queries.star_model(spark, data_dir).columns == spark.table(MODEL_VIEW).columns
    )


def test_sheet_prunes_columns_and_shuffles_only_aggregates(spark, data_dir):
    plan = get_query_plan(queries.sales_by_city_payment(spark, data_dir))
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 4
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.search("ReadSchema.*(invoice_id|rating|product_line)", plan)


@pytest.fixture
def many_products(spark, tmp_path):
    """Yield extracts whose product dimension exceeds the broadcast threshold."""
    products = [
        dict(product_id=i, product_line="Tea", unit_price=i) for i in range(20_000)
    ]
    sales = [stored("I1", product_id=product_id) for product_id in (1, 2, -1, None)]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield write_extracts(
            tmp_path, **DIMENSION_ROWS | dict(nds_products=products, nds_sales=sales)
        )


def shuffles_sales(plan: str) -> bool:
    return bool(re.search(r"\) Exchange\nInput.*\b(total|rating)#", plan))


def test_sheet_without_product_columns_does_not_shuffle_sales(spark, many_products):
    sheet_df = queries.sales_by_city_payment(spark, many_products)
    assert not shuffles_sales(get_query_plan(sheet_df))
    assert sheet_df.collect() == [("Ashford", "Cash", 42)]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (queries.rating_by_product_line, "EqualTo(month_no,1)"),
        (queries.customer_basket, "EqualTo(gender,Male)"),
    ],
)
def test_sales_are_filtered_and_aggregated_before_large_dimension_join(
    spark, many_products, query, pushed
):
    plan = get_query_plan(query(spark, many_products))
    assert pushed in plan and "SortMergeJoin" in plan and not shuffles_sales(plan)
    with temporary_settings(spark, LARGE_DATA_CONF):
        assert pushed in get_query_plan(query(spark, many_products))


@pytest.mark.parametrize(
    "query", [queries.refresh_dashboard, queries.dashboard_parameter_extract]
)
def test_materialised_results_are_aggregated_before_large_dimension_join(
    spark, many_products, written_plans, query
):
    assert not query(spark, many_products).isEmpty()
    assert written_plans and not any(map(shuffles_sales, written_plans))


def test_parameter_filters_are_pushed_down(spark, data_dir):
    assert "EqualTo(month_no,1)" in get_query_plan(
        queries.rating_by_product_line(spark, data_dir)
    )
    assert "EqualTo(gender,Male)" in get_query_plan(
        queries.customer_basket(spark, data_dir)
    )
