"""Anomaly scoring for invoices, relative to their store, product line and hour.

The baseline has two levels. For each product line, every measure gets a median and a scale, both robust to
outliers. Each (store, line, hour) cell then adds an offset to the median, shrunk towards zero when the cell
has few sales. An invoice's score is a sum of negative log-likelihoods: one per measure, one for how rarely
its store sells that line at that hour, and one for being a refund.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    percentile_approx,
    signum,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.dates import hour_of_day
from tillhouse.operators.joins import lookup
from tillhouse.schemas import STORE_KEY
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Transaction

LINE_PROFILES = "usual_sales_by_line"
CELL_PROFILES = "usual_sales_by_cell"

_PROFILE_KEY_COLUMNS = (*STORE_KEY, "product_line", "hour_no")

# Minimum scale per measure, so that a product line with near-zero variance does not inflate z-scores.
_MIN_SCALES = {
    "unit_price": 0.25,
    "quantity": 0.25,
    "total": 0.01,
    "rating": 0.5,
    "gross_margin_percentage": 2.0,
}
_IQR_PER_STDDEV = 1.349
_PRIOR_SALES = 10
_Z_SCORE_CLIP = 3.0
_DEGREES_OF_FREEDOM = 4


def fit_baseline_profiles(transaction: Transaction, staging: DataFrame) -> None:
    """Compute and write baseline sales statistics per product line and per (store, line, hour) cell."""
    sales = _transform_measures(staging)
    line_profiles = transaction.replace(
        LINE_PROFILES,
        sales.groupBy("product_line").agg(
            _negative_log_frequency(col("is_refund")).alias("refund_surprise"),
            *[
                _line_profile(measure).alias(f"{measure}_usual")
                for measure in _MIN_SCALES
            ],
        ),
    )
    shifts = [
        (
            coalesce_zero(F.sum(_clip_z_score(_robust_z_score(measure))))
            / (count(measure) + _PRIOR_SALES)
        ).alias(f"{measure}_shift")
        for measure in _MIN_SCALES
    ]
    with_profiles = lookup(sales, line_profiles, ["product_line"], nulls_match=True)
    cell_profiles = with_profiles.groupBy(*_PROFILE_KEY_COLUMNS).agg(
        count("*").alias("sales"), *shifts
    )
    rarity = _rarity_in_store("product_line") + _rarity_in_store("hour_no")
    transaction.replace(CELL_PROFILES, cell_profiles.withColumn("rarity", rarity))


def score_invoices(source: TableSource, staging: DataFrame) -> DataFrame:
    """Return each invoice's non-negative `unusual_score` and its `main_reason`, using the stored profiles.

    The invoices need not come from the training data: an unseen cell gets the maximum known rarity.
    """
    cell_profiles = source.read(CELL_PROFILES)
    sales = lookup(
        _transform_measures(staging),
        source.read(LINE_PROFILES),
        ["product_line"],
        "left",
        nulls_match=True,
    )
    sales = lookup(sales, cell_profiles, _PROFILE_KEY_COLUMNS, "left", nulls_match=True)
    subscores = {measure: _measure_anomaly_score(measure) for measure in _MIN_SCALES}
    subscores["store_line_hour"] = coalesce(
        "rarity", cell_profiles.select(F.max("rarity")).scalar()
    )
    subscores["refund"] = when(col("is_refund"), col("refund_surprise"))
    scored = sales.select(
        "invoice_id",
        *_PROFILE_KEY_COLUMNS,
        *[coalesce_zero(value).alias(name) for name, value in subscores.items()],
    )
    max_subscore = greatest(*subscores)
    return scored.select(
        "invoice_id",
        *_PROFILE_KEY_COLUMNS,
        F.round(sum(map(col, subscores)), 6).alias("unusual_score"),
        coalesce(*[when(col(name) == max_subscore, name) for name in subscores]).alias(
            "main_reason"
        ),
    )


def _transform_measures(staging: DataFrame) -> DataFrame:
    """Log-transform skewed measures to make them roughly symmetric. The total is relative to the net amount."""
    price, quantity, total = (
        col(name).cast("double") for name in ("unit_price", "quantity", "total")
    )
    return staging.select(
        "invoice_id",
        *STORE_KEY,
        "product_line",
        hour_of_day("sale_time").alias("hour_no"),
        (quantity < 0).alias("is_refund"),
        log(price).alias("unit_price"),
        log(F.abs(quantity)).alias("quantity"),
        log(try_divide(total, price * quantity)).alias("total"),
        col("rating").cast("double"),
        col("gross_margin_percentage").cast("double"),
    )


def _line_profile(measure: str) -> Column:
    quartiles = percentile_approx(measure, [0.25, 0.5, 0.75], 1000)
    return struct(
        quartiles[1].alias("median"),
        greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(_MIN_SCALES[measure])
        ).alias("spread"),
        _negative_log_frequency(isnull(measure)).alias("missing_surprise"),
    )


def _negative_log_frequency(condition: Column) -> Column:
    """Return an aggregate expression for the negative log of the Laplace-smoothed frequency of `condition`."""
    return -log((count_if(condition) + 1) / (count("*") + 2))


def _robust_z_score(measure: str) -> Column:
    return (col(measure) - col(f"{measure}_usual.median")) / col(
        f"{measure}_usual.spread"
    )


def _clip_z_score(z_score: Column) -> Column:
    return when(
        F.abs(z_score) > _Z_SCORE_CLIP, signum(z_score) * _Z_SCORE_CLIP
    ).otherwise(z_score)


def _rarity_in_store(column: str) -> Column:
    """Return the log count ratio of a store's most common value to this one. Each store's window has few rows."""
    sales_count = F.sum("sales").over(Window.partitionBy(*STORE_KEY, column))
    return log(F.max(sales_count).over(Window.partitionBy(*STORE_KEY)) / sales_count)


def _measure_anomaly_score(measure: str) -> Column:
    """Return the Student's t negative log-likelihood. Its heavy tails keep one measure from dominating the score."""
    residual = _robust_z_score(measure) - coalesce_zero(f"{measure}_shift")
    neg_log_likelihood = (
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(residual * residual / _DEGREES_OF_FREEDOM)
    )
    return when(isnull(measure), col(f"{measure}_usual.missing_surprise")).otherwise(
        neg_log_likelihood
    )
