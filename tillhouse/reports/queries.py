"""Report queries over the tables in `data_dir`. They read the normalised layer unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.star import build_star
from tillhouse.reports import cube, dashboard, selections, summaries
from tillhouse.reports.model import model_without_products, register_model, sales_model
from tillhouse.reports.parameters import DEFAULTS, Parameters
from tillhouse.schemas import STAR
from tillhouse.sources.inputs import open_tables, read_normalised
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import create_scratch_warehouse


def star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales joined to all four dimensions, and register the result as the `sales_model` view."""
    return register_model(read_normalised(spark, data_dir))


def refresh_dashboard(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Compute the marks of all dashboard sheets for the selected month and customer group in a single pass."""
    return dashboard.as_marks(
        dashboard.refresh(read_normalised(spark, data_dir), parameters), parameters
    )


def stored_star_dashboard(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Compute the marks of all dashboard sheets from the stored star schema that reporting tools read."""
    star = LayerTables(open_tables(spark, data_dir), STAR)
    return dashboard.as_marks(dashboard.refresh(star, parameters), parameters)


def built_star_sheets(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Build the star schema and return each sheet's marks, computed separately from only the dimensions it uses."""
    with create_scratch_warehouse(spark).draft() as transaction:
        build_star(transaction, read_normalised(spark, data_dir))
    star = LayerTables(transaction, STAR)
    sheets = {
        sheet.name: sheet.compute_validated(star, parameters)
        for sheet in dashboard.DASHBOARD
    }
    return dashboard.as_marks(sheets, parameters)


def sales_by_city_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city and payment method."""
    return dashboard.CITY_PAYMENT.compute_layer(read_normalised(spark, data_dir))


def sales_by_city_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city and branch, plus the bill amount if it is constant within the group."""
    return dashboard.CITY_BRANCH.compute_layer(read_normalised(spark, data_dir))


def mean_bill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean bill by month and day, aggregated across years."""
    return dashboard.MEAN_BILL.compute_layer(read_normalised(spark, data_dir)).drop(
        "total_sum"
    )


def extreme_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the lowest and highest mean bill in each month."""
    return dashboard.EXTREME_DAYS.compute_layer(read_normalised(spark, data_dir))


def rating_by_product_line(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the mean and total rating per product line for the selected month."""
    return dashboard.RATING.compute_layer(read_normalised(spark, data_dir), parameters)


def months_ranked_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months within each product line by ascending total rating."""
    return dashboard.RATING_RANKS.compute_layer(read_normalised(spark, data_dir))


def customer_basket(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the selected customer group's spend per product line, numbered in alphabetical order."""
    return dashboard.BASKET.compute_layer(read_normalised(spark, data_dir), parameters)


def customer_type_weekly_sales(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return weekly revenue for the selected customer type, pivoted by weekday."""
    return summaries.weekly_sales(_without_products(spark, data_dir), parameters)


def selection_totals(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the sale count, revenue and mean rating for each dashboard selection."""
    tables = read_normalised(spark, data_dir)
    return selections.totals_by_selection(
        sales_model(tables), tables.source.read("mark_selections"), parameters
    )


def selection_city_payment(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return revenue by city and payment method for each dashboard selection."""
    tables = read_normalised(spark, data_dir)
    marks = tables.source.read("mark_selections")
    return selections.breakdown_by_selection(
        sales_model(tables), marks, dashboard.CITY_PAYMENT.grain, parameters
    )


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, revenue and mean bill by weekday, week number, week, month and year."""
    return summaries.period_totals(_without_products(spark, data_dir))


def default_measures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's default aggregates by year and hour of sale."""
    return summaries.default_measures(_without_products(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals for every combination of year, city, product line and payment method."""
    return cube.subtotals(_model(spark, data_dir))


def dashboard_parameter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute rating and basket measures for every selectable month and customer group."""
    tables = read_normalised(spark, data_dir)
    with create_scratch_warehouse(spark).draft() as transaction:
        summaries.write_parameter_extract(transaction, tables)
    return transaction.read(summaries.PARAMETER_EXTRACT)


def _model(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_model(read_normalised(spark, data_dir))


def _without_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_without_products(read_normalised(spark, data_dir))
