"""Queries that replay `data_dir` through a streaming job into a scratch warehouse and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.model import facts_with_keys
from tillhouse.sources.inputs import read_table
from tillhouse.sources.warehouse import Snapshot, create_scratch_warehouse
from tillhouse.streaming import load, quality, refunds, routing, spells, star, totals
from tillhouse.streaming.replay import Job, replay_exports, replay_feed


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports as they arrive and return each file's status, row count and revenue."""
    warehouse = create_scratch_warehouse(spark)
    replay_exports(
        load.start_loading, read_table(spark, data_dir, "export_lines"), warehouse
    )
    return load.get_load_summary(warehouse.snapshot())


def stream_route_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each delivery exactly once to the on-time, late, early, void or incomplete output."""
    routed_df = routing.routed_deliveries(
        _replay_to_snapshot(routing.start_routing, spark, data_dir)
    )
    return routed_df.select("delivery_id", "invoice_id", "route", "lag_seconds")


def stream_star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the till stream into a star schema and return the facts with their natural keys."""
    return facts_with_keys(
        star.read_live_star(_replay_to_snapshot(star.start_star, spark, data_dir)),
        "quantity",
        "total",
    )


def stream_city_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue by city and payment method, retracting amounts that were corrected or voided."""
    return totals.city_payment_totals(
        _replay_to_snapshot(totals.start_city_payment_totals, spark, data_dir)
    )


def stream_hourly_branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and average invoice total by store and hour of sale, as originally recorded."""
    return totals.hourly_totals(
        _replay_to_snapshot(totals.start_hourly_totals, spark, data_dir)
    )


def stream_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the three data quality checks for each arrival date."""
    return quality.DAILY_QUALITY_LOG.read(
        _replay_to_snapshot(quality.start_quality_log, spark, data_dir)
    )


def stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each store's sales into periods of continuous trading."""
    return spells.trading_spells(
        _replay_to_snapshot(spells.start_spells, spark, data_dir)
    )


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund with its matching recent sale, if any."""
    return refunds.REFUND_MATCHES.read(
        _replay_to_snapshot(refunds.start_matching, spark, data_dir)
    )


def _replay_to_snapshot(job: Job, spark: SparkSession, data_dir: str) -> Snapshot:
    warehouse = create_scratch_warehouse(spark)
    replay_feed(job, read_table(spark, data_dir, "till_feed"), warehouse)
    return warehouse.snapshot()
