"""Entry points that train and apply the models on the tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import predictions, unusual
from tillhouse.learning.elasticity import fit_elasticity_by_line
from tillhouse.learning.forecast import backtest_forecast
from tillhouse.learning.segments import segment_invoices
from tillhouse.reports.model import sales_with_dimensions
from tillhouse.schemas import DAY, PRODUCT
from tillhouse.sources.inputs import read_normalised, read_table
from tillhouse.sources.warehouse import create_scratch_warehouse

DEFAULT_CUTOFF = date(2025, 10, 1)


def invoice_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staged invoices into five segments by price, quantity and rating."""
    return segment_invoices(read_table(spark, data_dir, "sales_data"))


def predict_rating(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the rating of each staged sale on or after `cutoff`, training on earlier sales."""
    with create_scratch_warehouse(spark).draft() as transaction:
        predictions.predict_ratings(
            transaction, read_table(spark, data_dir, "sales_data"), cutoff
        )
    return transaction.read(predictions.RATING_PREDICTIONS)


def predict_membership(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the membership probability of each staged sale on or after `cutoff`, training on earlier sales."""
    with create_scratch_warehouse(spark).draft() as transaction:
        predictions.predict_members(
            transaction, read_table(spark, data_dir, "sales_data"), cutoff
        )
    return transaction.read(predictions.MEMBER_PREDICTIONS)


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily sales per product line, holding out the last four weeks of data."""
    return backtest_forecast(
        sales_with_dimensions(read_normalised(spark, data_dir), DAY, PRODUCT)
    )


def price_elasticity_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product line."""
    return fit_elasticity_by_line(
        sales_with_dimensions(read_normalised(spark, data_dir), PRODUCT)
    )


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged invoice's anomaly score for its store, product line and hour, with the top contributor."""
    staging = read_table(spark, data_dir, "sales_data")
    with create_scratch_warehouse(spark).draft() as transaction:
        unusual.fit_baseline_profiles(transaction, staging)
    return unusual.score_invoices(transaction, staging)
