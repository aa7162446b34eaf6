"""Tests that models match a brute-force reference or beat a baseline on held-out sales, without data leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    weekday,
    when,
)

from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import create_df, staged, values
from tillhouse.learning import predictions, queries, unusual
from tillhouse.learning.forecast import backtest_forecast
from tillhouse.learning.segments import segment_invoices
from tillhouse.sources.inputs import read_table

CUTOFF = queries.DEFAULT_CUTOFF


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_segments_match_numpy_kmeans(spark, request, tables):
    folder = request.getfixturevalue(tables)
    points = np.array(run_reference_sql(folder, "segment_points"))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = points[:5].copy()
    for _ in range(10):
        assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    actual = queries.invoice_segments(spark, folder).toArrow().sort_by("invoice_id")
    np.testing.assert_array_equal(actual["segment"], distances.argmin(axis=1) + 1)
    np.testing.assert_allclose(actual["distance"], distances.min(axis=1), atol=1e-9)


def test_identical_invoices_are_assigned_to_first_segment(spark):
    staging = create_df(
        spark, "sales_data", [staged("I1"), staged("I2"), staged("refund", quantity=-1)]
    )
    assert sorted(segment_invoices(staging).collect()) == [
        ("I1", 1, 0.0),
        ("I2", 1, 0.0),
    ]


def test_predicted_ratings_beat_mean_baseline_on_holdout(spark, data_dir, warehouse):
    staging = read_table(spark, data_dir, "sales_data")
    with warehouse.draft() as draft:
        predictions.predict_ratings(draft, staging, CUTOFF)
    is_rated = col("rating").between(1, 10)
    train_mean = (
        staging.filter(is_rated & (col("sale_date") < CUTOFF))
        .agg(avg("rating").cast("double"))
        .first()[0]
    )
    rated = draft.read(predictions.RATING_PREDICTIONS).filter(is_rated)
    actual, predicted = np.array(values(rated, "rating", "predicted_rating"), float).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse <= 0.85 * baseline_rmse
    metrics = draft.read(predictions.RATING_QUALITY).first()
    assert (metrics.rmse, metrics.baseline_rmse) == pytest.approx((rmse, baseline_rmse))


def test_rating_model_learns_effect_of_rare_store_among_thousands(spark, warehouse):
    common = [
        staged(f"I{n}", city=f"Town {n % 2500}", rating="8") for n in range(30_000)
    ]
    rare = [staged(f"R{n}", city="Remote", rating="2") for n in range(10)]
    holdout = [
        staged(city, city=city, sale_date=CUTOFF) for city in ("Remote", "Town 1")
    ]
    with warehouse.draft() as draft:
        predictions.predict_ratings(
            draft, create_df(spark, "sales_data", common + rare + holdout), CUTOFF
        )
    predicted = dict(
        values(
            draft.read(predictions.RATING_PREDICTIONS), "invoice_id", "predicted_rating"
        )
    )
    assert predicted["Remote"] < 6 and predicted["Town 1"] == pytest.approx(8, abs=0.1)


def test_member_probabilities_meet_holdout_auc_threshold_and_are_calibrated(
    spark, data_dir, warehouse
):
    with warehouse.draft() as draft:
        predictions.predict_members(
            draft, read_table(spark, data_dir, "sales_data"), CUTOFF
        )
    scored = draft.read(predictions.MEMBER_PREDICTIONS)
    members, non_members = (
        np.array(
            values(scored.filter(col("customer_type") == kind), "member_probability")
        )
        for kind in ("Member", "Normal")
    )
    auc = np.mean(members[:, None] > non_members)
    assert auc >= 0.72
    assert np.mean([*members, *non_members]) == pytest.approx(
        len(members) / (len(members) + len(non_members)), abs=0.06
    )
    assert draft.read(
        predictions.MEMBER_QUALITY
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("predict", "table", "target", "bounds"),
    [
        (
            predictions.predict_ratings,
            predictions.RATING_PREDICTIONS,
            "rating",
            (1, 10),
        ),
        (
            predictions.predict_members,
            predictions.MEMBER_PREDICTIONS,
            "customer_type",
            (0, 1),
        ),
    ],
)
def test_holdout_predictions_have_no_label_leakage(
    spark, awkward_dir, warehouse, predict, table, target, bounds
):
    staging = read_table(spark, awkward_dir, "sales_data")
    with warehouse.draft() as labelled:
        predict(labelled, staging, CUTOFF)
    with warehouse.draft() as masked:
        predict(
            masked,
            staging.withColumn(target, when(col("sale_date") < CUTOFF, col(target))),
            CUTOFF,
        )
    predicted = labelled.read(table).drop(target)
    assert_same_rows(predicted, masked.read(table).drop(target))
    within_bounds = predicted.filter(predicted[1].between(*bounds))
    assert values(within_bounds, "invoice_id") == values(
        staging.filter(col("sale_date") >= CUTOFF), "invoice_id"
    )


@pytest.mark.parametrize(
    ("training", "rating"), [([], 5.5), ([staged("I1"), staged("I2")], 7.5)]
)
def test_predictions_with_empty_or_constant_training_data(
    spark, warehouse, training, rating
):
    staging = create_df(
        spark,
        "sales_data",
        [*training, staged("later", sale_date=CUTOFF, city="Unseen")],
    )
    with warehouse.draft() as draft:
        predictions.predict_ratings(draft, staging, CUTOFF)
        predictions.predict_members(draft, staging, CUTOFF)
    assert values(draft.read(predictions.RATING_PREDICTIONS), "predicted_rating") == [
        rating
    ]
    assert values(draft.read(predictions.MEMBER_PREDICTIONS), "member_probability") == [
        0.5
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = {
        (line, day): count
        for line, day, count in run_reference_sql(data_dir, "daily_line_counts")
    }
    rows = queries.forecast_daily_sales(spark, data_dir).collect()
    start = min(row.full_date for row in rows)
    assert len(rows) == 28 * len({line for line, day in counts if day < start})
    assert all(
        actual == counts.get((line, day), 0) and predicted >= 0
        for line, day, actual, predicted in rows
    )

    errors = [actual - predicted for _, _, actual, predicted in rows]
    naive_errors = [
        actual - counts.get((line, start + timedelta((day - start).days % 7 - 7)), 0)
        for line, day, actual, _ in rows
    ]
    assert np.linalg.norm(errors) <= 0.95 * np.linalg.norm(naive_errors)


def test_forecast_learns_weekly_seasonality_from_training_period_only(spark):
    days = spark.range(112).withColumn(
        "full_date", date_add(lit(date(2025, 1, 6)), col("id").cast("int"))
    )
    base_count = when(weekday("full_date") == 5, 400).otherwise(100)

    def run_backtest(horizon_factor: int):
        sales = explode(
            sequence(
                lit(1), base_count * when(col("id") >= 84, horizon_factor).otherwise(1)
            )
        )
        return backtest_forecast(
            days.select(lit("Tea").alias("product_line"), "full_date", sales)
        )

    baseline = run_backtest(1)
    assert all(
        row.forecast_count == pytest.approx(row.actual_count, rel=0.02)
        for row in baseline.collect()
    )
    assert_same_rows(
        baseline.drop("actual_count"), run_backtest(3).drop("actual_count")
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark, warehouse):
    rng = Random(0)

    def make_sale(
        invoice_id: str,
        price: int | None = None,
        quantity: int | None = None,
        **overrides,
    ) -> dict:
        price = price or rng.randint(8, 12)
        quantity = quantity or rng.randint(1, 4)
        amounts = dict(
            unit_price=price, quantity=quantity, total=f"{price * quantity * 1.05:.2f}"
        )
        return staged(invoice_id, **amounts, rating=rng.randint(6, 9)) | overrides

    normal_sales = [make_sale(f"I{number}") for number in range(2000)]
    # Each anomaly's invoice ID is its expected main_reason.
    anomalies = [
        make_sale("unit_price", price=900),
        make_sale("quantity", quantity=500),
        make_sale("total", total="2100"),
        make_sale("rating", rating="77"),
        make_sale("refund", quantity=-2),
    ]
    with warehouse.draft() as draft:
        unusual.fit_baseline_profiles(
            draft, create_df(spark, "sales_data", normal_sales[:1500])
        )
    scores = unusual.score_invoices(
        draft, create_df(spark, "sales_data", normal_sales[1500:] + anomalies)
    )
    top_scores = scores.orderBy(desc("unusual_score")).limit(len(anomalies))
    assert values(top_scores, "invoice_id", "main_reason") == sorted(
        (row["invoice_id"],) * 2 for row in anomalies
    )


def test_every_invoice_gets_a_finite_score(spark, awkward_dir):
    scored = queries.unusual_invoice_scores(spark, awkward_dir).filter(
        col("unusual_score").between(0, 1e6)
    )
    assert values(scored, "invoice_id") == values(
        read_table(spark, awkward_dir, "sales_data"), "invoice_id"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.invoice_segments,
        queries.forecast_daily_sales,
        queries.unusual_invoice_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
