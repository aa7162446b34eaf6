"""Analytics query entry points that read the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import products, sketches, trends
from tillhouse.analytics.rules import mine_association_rules
from tillhouse.reports.model import sales_with_dimensions
from tillhouse.schemas import BRANCH, CUSTOMER, DAY, PRODUCT
from tillhouse.sources.inputs import read_normalised, read_table
from tillhouse.sources.warehouse import create_scratch_warehouse


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly revenue with previous-month, year-over-year and year-to-date metrics."""
    return trends.compute_monthly_growth(
        sales_with_dimensions(read_normalised(spark, data_dir), DAY)
    )


def rolling_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue, rolling revenue and rolling mean bill, filling in days without sales."""
    return trends.compute_rolling_revenue(
        sales_with_dimensions(read_normalised(spark, data_dir), DAY)
    )


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily revenue index adjusted for store openings and temporary or permanent closures."""
    return trends.compute_same_store_index(
        sales_with_dimensions(read_normalised(spark, data_dir), DAY)
    )


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five products by revenue per year, using the sales in the reporting model."""
    tables = read_normalised(spark, data_dir)
    return products.rank_top_products(
        sales_with_dimensions(tables, CUSTOMER, BRANCH, DAY), tables.dimension(PRODUCT)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    tables = read_normalised(spark, data_dir)
    return products.assign_abc_classes(tables.sales, tables.dimension(PRODUCT))


def margin_bridge_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product line's year-over-year gross profit change into volume, price and cost effects."""
    return products.compute_margin_bridge(
        sales_with_dimensions(read_normalised(spark, data_dir), DAY, PRODUCT)
    )


def purchase_profile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between cities, customer groups, product lines and payment methods."""
    return mine_association_rules(read_table(spark, data_dir, "sales_data"))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per store and year from stored monthly sketches."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.draft() as txn:
        sketches.write_product_sketches(
            txn, sales_with_dimensions(read_normalised(spark, data_dir), DAY)
        )
    return sketches.estimate_distinct_products(warehouse)


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of bill totals per city."""
    return sketches.estimate_bill_quantiles(
        sales_with_dimensions(read_normalised(spark, data_dir), BRANCH)
    )


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear in at least 0.5% of stored sales."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "nds_sales"))
