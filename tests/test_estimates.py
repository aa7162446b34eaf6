"""Check sketches, filters and samples against exact results to verify their error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import create_df, staged, values
from tillhouse.analytics.queries import approx_bill_quantiles, approx_distinct_products
from tillhouse.analytics.sketches import find_heavy_hitters
from tillhouse.audits.queries import audit_sample, known_invoice_screen
from tillhouse.audits.sample import draw_stratified_sample
from tillhouse.sources.inputs import read_table


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_products_within_tolerance_at_every_grain(spark, tables):
    expected = {
        row[:3]: row[3] for row in run_reference_sql(tables, "exact_distinct_products")
    }
    actual = {
        row[:3]: row[3] for row in approx_distinct_products(spark, tables).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_approx_bill_quantiles_are_observed_values_within_rank_error(spark, tables):
    bills_by_city = dict(run_reference_sql(tables, "sorted_bills_by_city"))
    actual = approx_bill_quantiles(spark, tables).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (city, p) for city in bills_by_city for p in (25, 50, 90, 99)
    )
    for city, percentile, count, estimate in actual:
        ranks = [
            rank
            for rank, bill in enumerate(bills_by_city[city], start=1)
            if bill == estimate
        ]
        assert count == len(bills_by_city[city])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_finds_heavy_hitter_at_exact_threshold_among_rare_products(spark):
    sales_df = spark.range(40_000, numPartitions=16).selectExpr(
        "if(id % 200 = 0, -1, id) AS product_id"
    )
    assert find_heavy_hitters(sales_df).collect() == [(-1, 200, 40_000)]


def test_invoice_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    is_known = dict(run_reference_sql(tables, "known_feed_invoices"))
    actual = known_invoice_screen(spark, tables).collect()
    assert sorted(invoice_id for invoice_id, _ in actual) == sorted(is_known)
    assert all(passed for invoice_id, passed in actual if is_known[invoice_id])
    false_positive_flags = [
        passed for invoice_id, passed in actual if not is_known[invoice_id]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_sample_meets_quota_for_each_store(spark, tables):
    sampled_rows = audit_sample(spark, tables).collect()
    assert len({row.invoice_id for row in sampled_rows}) == len(sampled_rows)
    assert Counter(
        (row.branch, row.city, row.stratum_size, row.weight) for row in sampled_rows
    ) == {
        (branch, city, size, size / quota): quota
        for branch, city, size, quota in run_reference_sql(tables, "sample_quotas")
    }


@pytest.mark.usefixtures("as_if_large")
def test_sample_is_independent_of_row_order(spark, awkward_dir):
    staging_df = read_table(spark, awkward_dir, "sales_data")
    assert_same_rows(
        draw_stratified_sample(staging_df, one_in=3),
        draw_stratified_sample(staging_df.repartition(5), one_in=3),
    )


def test_sample_is_uniform_and_depends_on_seed(spark):
    staging_df = create_df(
        spark, "sales_data", [staged(f"I{i:04}", total=i) for i in range(5000)]
    )
    sampled_totals = values(draw_stratified_sample(staging_df, one_in=10), "total")
    assert (
        np.abs(np.array(sampled_totals, float) / 5000 - np.arange(500) / 500).max()
        < 0.08
    )
    assert (
        values(draw_stratified_sample(staging_df, one_in=10, seed=1), "total")
        != sampled_totals
    )
