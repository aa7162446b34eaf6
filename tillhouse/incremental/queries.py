"""Entry points for the incremental jobs. Each reads from `data_dir` and writes only to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.incremental import archive, history, mart, normalised, staging, star
from tillhouse.incremental.update import update
from tillhouse.operators.joins import union_all
from tillhouse.plans.star import build_star
from tillhouse.reports.model import NATURAL_KEYS, sales_with_dimensions, with_attributes
from tillhouse.schemas import DAY, DIMENSIONS, FACT_SALES, NORMALISED, Dimension
from tillhouse.sources.inputs import open_tables, read_normalised, read_table
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import create_scratch_warehouse


def upsert_staging_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, corrected and voided invoices into staging and return its rows with their origin."""
    tables = open_tables(spark, data_dir)
    with create_scratch_warehouse(spark).draft() as draft:
        return staging.merge_feed(
            draft, tables.read("sales_data"), tables.read("till_feed")
        )


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new members from staging to the dimensions and return all members, with natural keys cast to strings."""
    stored = read_normalised(spark, data_dir)
    with create_scratch_warehouse(spark).draft() as draft:
        dimensions = normalised.extend_from_staging(
            draft, stored, stored.source.read("sales_data")
        )
    return union_all(
        _format_dimension_members(dimension, df) for dimension, df in dimensions.items()
    )


def merge_staging_into_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the normalised layer and return every sale with its origin and natural keys."""
    stored = read_normalised(spark, data_dir)
    with create_scratch_warehouse(spark).draft() as draft:
        merged = normalised.merge_staging(
            draft, stored, stored.source.read("sales_data")
        )
    return _with_natural_keys(merged, LayerTables(draft, NORMALISED))


def merge_feed_into_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the till feed into staging and then the normalised layer, deleting voided invoices from both."""
    stored = read_normalised(spark, data_dir)
    with create_scratch_warehouse(spark).draft() as draft:
        staging.merge_feed(
            draft, stored.source.read("sales_data"), stored.source.read("till_feed")
        )
        voided = draft.read(staging.VOIDED_INVOICES.name)
        merged = normalised.merge_staging(
            draft, stored, draft.read("sales_data"), voided
        )
    return _with_natural_keys(merged, LayerTables(draft, NORMALISED))


def merge_staging_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the stored sales, upsert staging with stable surrogate keys, and return the facts."""
    stored = read_normalised(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.draft() as draft:
        build_star(draft, stored)
    with warehouse.draft() as draft:
        star.merge_into_star(draft, stored.source.read("sales_data"))
    return warehouse.read(FACT_SALES.name)


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed and backlog to all layers, enforcing their constraints, and return each invoice's outcomes."""
    tables = open_tables(spark, data_dir)
    return update(
        create_scratch_warehouse(spark),
        [tables.read("till_feed"), tables.read("till_backlog")],
        tables,
    )


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored sales by month, reload the months present in staging, and return each month's status."""
    warehouse = create_scratch_warehouse(spark)
    stored = read_normalised(spark, data_dir)
    with warehouse.draft() as before:
        archive.overwrite_month_partitions(
            before,
            sales_with_dimensions(stored, DAY).withColumnRenamed(
                "full_date", "sale_date"
            ),
        )
    with warehouse.draft() as after:
        reloaded = archive.overwrite_month_partitions(
            after, stored.source.read("sales_data")
        )
    return archive.build_reload_report(before, after, reloaded)


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each invoice in the till feed, with its validity period."""
    with create_scratch_warehouse(spark).draft() as draft:
        history.write_history(draft, read_table(spark, data_dir, "till_feed"))
    columns = (
        "delivery_id",
        "is_void",
        "quantity",
        "total",
        "payment_method",
        "valid_from",
        "valid_to",
        "is_current",
    )
    return draft.read(history.INVOICE_HISTORY).select(
        "invoice_id", "version_no", *columns
    )


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often till corrections change each invoice field."""
    return history.count_corrections_by_field(read_table(spark, data_dir, "till_feed"))


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's revenue as of the end of that day with its final value."""
    return history.compute_restatements(read_table(spark, data_dir, "till_feed"))


def maintain_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staging by day and store, apply the till feed in monthly batches, and return the summary."""
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.draft() as draft:
        mart.initialise_mart(draft, tables.read("sales_data"))
    for deliveries in mart.split_feed_by_month(tables.read("till_feed")):
        with warehouse.draft() as draft:
            mart.apply_deliveries(draft, deliveries)
    return mart.DAILY_MART.read(warehouse.snapshot())


def _with_natural_keys(merged: DataFrame, tables: LayerTables) -> DataFrame:
    enriched = with_attributes(merged, tables, DIMENSIONS, "left")
    return enriched.select(
        "invoice_id", "origin", *NATURAL_KEYS, "quantity", "total", "rating"
    )


def _format_dimension_members(dimension: Dimension, df: DataFrame) -> DataFrame:
    first_key, second_key, *_ = [*map(col, dimension.natural_key), lit(None)]
    return df.select(
        lit(dimension.name).alias("dimension"),
        col(dimension.id).alias("member_id"),
        first_key.cast("string").alias("first_key"),
        second_key.cast("string").alias("second_key"),
        "is_new",
    )
