"""Entry points for the build jobs. Each reads from `data_dir`, writes to a scratch warehouse and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, count_distinct, lit

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.constraints import exceeds_any_width
from tillhouse.operators.joins import union_all
from tillhouse.plans import load, normalise, quality, raw, star, unload
from tillhouse.plans.dimensions import dimensions_to_members
from tillhouse.plans.rebuild import failed_checks, rebuild
from tillhouse.plans.summary import record_funnel, table_summary
from tillhouse.reports import dashboard
from tillhouse.reports.model import facts_with_keys, sales_with_dimensions
from tillhouse.schemas import (
    BRANCH,
    CUSTOMER,
    DAY,
    DIM_BRANCH,
    EXACT_SUM,
    FACT_SALES,
    NDS_SALES,
    NORMALISED,
    PRODUCT,
    QUALITY_LOG,
    STAGING,
    STAR,
)
from tillhouse.sources.inputs import (
    open_tables,
    read_normalised,
    read_table,
    restored_exports,
)
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Snapshot, Warehouse, create_scratch_warehouse


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the layers, run the strict load on the CSV exports and return the staging table."""
    with create_scratch_warehouse(spark).draft() as draft, restored_exports(
        spark, data_dir
    ) as exports_dir:
        load.reset_layers(draft)
        load.load_exports(draft, exports_dir)
    return draft.read(STAGING.name)


def scan_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as untyped records, each tagged with its source file."""
    with create_scratch_warehouse(spark).draft() as draft, restored_exports(
        spark, data_dir
    ) as exports_dir:
        load.land_exports(draft, exports_dir)
    return draft.read(load.LANDED_RECORDS).drop("wide_line")


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exports the strict load would reject and why, without loading them."""
    with create_scratch_warehouse(spark).draft() as draft, restored_exports(
        spark, data_dir
    ) as exports_dir:
        load.inspect_exports(draft, exports_dir)
    return draft.read(load.FILE_REPORT)


def clean_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records that pass row-level validation and return the staging table."""
    with create_scratch_warehouse(spark).draft() as draft:
        raw.stage_clean_records(draft, read_table(spark, data_dir, "sales_raw"))
    return draft.read(STAGING.name)


def quarantine_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that cannot be staged, so that stores can correct and resend them."""
    with create_scratch_warehouse(spark).draft() as draft:
        raw.quarantine_records(draft, read_table(spark, data_dir, "sales_raw"))
    return draft.read(raw.QUARANTINE).select(
        "invoice_id", "branch", "city", "total", "reason", "bad_fields"
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field for missing, malformed and over-long values."""
    return raw.profile_fields(read_table(spark, data_dir, "sales_raw"))


def build_normalised_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised layer from staging and return its sales with each product's unit price."""
    with create_scratch_warehouse(spark).draft() as draft:
        normalise.build_normalised(draft, read_table(spark, data_dir, "sales_data"))
    ids = NDS_SALES.columns[:5]
    measures = NDS_SALES.columns[5:]
    return sales_with_dimensions(LayerTables(draft, NORMALISED), PRODUCT).select(
        *ids, "unit_price", *measures
    )


def legacy_measure_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income and margin with their columns swapped, as the legacy positional insert stored them."""
    return normalise.swapped_measures_report(read_table(spark, data_dir, "sales_data"))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the customer dimension and add each customer group's dashboard label."""
    with create_scratch_warehouse(spark).draft() as draft:
        customers = normalise.refresh_dimension(
            draft, read_table(spark, data_dir, "sales_data"), CUSTOMER
        )
    return customers.withColumn("label", concat_ws(" ", *CUSTOMER.natural_key))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the product dimension and count the distinct unrounded source prices per product."""
    staging = read_table(spark, data_dir, "sales_data")
    with create_scratch_warehouse(spark).draft() as draft:
        return normalise.refresh_dimension(
            draft, staging, PRODUCT, source_prices=count_distinct("unit_price")
        )


def branch_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the branch dimension and flag the rows that fit the star schema's column widths."""
    with create_scratch_warehouse(spark).draft() as draft:
        branches = normalise.refresh_dimension(
            draft, read_table(spark, data_dir, "sales_data"), BRANCH
        )
    return branches.withColumn("fits_star", ~exceeds_any_width(DIM_BRANCH.widths))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the date dimension, using the distinct sale dates."""
    with create_scratch_warehouse(spark).draft() as draft:
        return normalise.refresh_dimension(
            draft, read_table(spark, data_dir, "sales_data"), DAY
        )


def run_quality_checks(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the quality checks on the normalised sales `runs` times in an empty warehouse and return the log."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(runs):
        with warehouse.draft() as draft:
            quality.log_checks(
                draft, read_table(spark, data_dir, NDS_SALES.name), NDS_SALES.name
            )
    return warehouse.read(QUALITY_LOG.name)


def quality_checks_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the raw, till feed, staging and normalised sales to locate failures by layer."""
    tables = open_tables(spark, data_dir)
    typed_tables = {
        name: tables.read(name) for name in ("till_feed", "sales_data", "nds_sales")
    }
    return quality.check_tables(
        {
            "sales_raw": quality.parse_check_columns(tables.read("sales_raw")),
            **typed_tables,
        }
    )


def publish_checked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the branch-month batches that pass the quality checks and return each batch's result."""
    tables = open_tables(spark, data_dir)
    with create_scratch_warehouse(spark).draft() as draft:
        quality.gate_batches(draft, tables.read("nds_sales"), tables.read("nds_dates"))
    return quality.gate_report(draft)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the normalised layer with new surrogate keys and return the fact table."""
    with create_scratch_warehouse(spark).draft() as draft:
        star.build_star(draft, read_normalised(spark, data_dir))
    return draft.read(FACT_SALES.name)


def star_key_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalised id to its star schema id, for row lineage and re-keying dependent tables."""
    nds_members = dimensions_to_members(read_normalised(spark, data_dir).dimensions)
    return star.key_maps(nds_members, star.star_members(nds_members))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from CSV exports to star schema and return the control totals of all twelve tables."""
    return table_summary(_rebuild_and_snapshot(spark, data_dir))


def resume_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild after the normalised dimensions, resume it and return the published facts."""
    warehouse = create_scratch_warehouse(spark)
    with restored_exports(spark, data_dir) as exports_dir:
        rebuild(warehouse, exports_dir, stop_after="normalised_dimensions")
        rebuild(warehouse, exports_dir)
    return facts_with_keys(LayerTables(warehouse.snapshot(), STAR), "total")


def rebuild_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of three strict rebuilds: all exports, accepted files only, then with no quality gate."""
    warehouse = create_scratch_warehouse(spark)
    with restored_exports(spark, data_dir) as exports_dir:
        attempts = [_try_strict_rebuild(warehouse, exports_dir, is_gated=True)]
    snapshot = warehouse.snapshot()
    rejected_files = (
        snapshot.read(load.REJECTED_FILES) if load.REJECTED_FILES in snapshot else None
    )
    with restored_exports(spark, data_dir, without=rejected_files) as exports_dir:
        attempts += [
            _try_strict_rebuild(warehouse, exports_dir, is_gated)
            for is_gated in (True, False)
        ]
    return union_all(
        df.select(lit(number).alias("attempt"), "*")
        for number, df in enumerate(attempts, 1)
    )


def unload_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the normalised sales as reloadable monthly CSV files and return their lines."""
    with create_scratch_warehouse(spark).draft() as draft:
        unload.unload(draft, read_normalised(spark, data_dir))
    return unload.unloaded_lines(draft)


def trace_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild and reconcile source record counts: published, or rejected by stage and reason."""
    return record_funnel(_rebuild_and_snapshot(spark, data_dir))


def dashboard_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: rebuild from the CSV exports, then compute the dashboard from the star schema."""
    return dashboard.as_marks(
        dashboard.refresh(LayerTables(_rebuild_and_snapshot(spark, data_dir), STAR))
    )


def _try_strict_rebuild(
    warehouse: Warehouse, exports_dir: str, is_gated: bool
) -> DataFrame:
    """Attempt a strict rebuild and return its outcome with the published fact table's control totals."""
    outcome, num_rejected = "published", 0
    try:
        rebuild(
            warehouse, exports_dir, all_or_nothing=True, stop_on_failed_check=is_gated
        )
    except load.ExportsRejectedError as error:
        outcome, num_rejected = "load_failed", sum(error.counts.values())
    except quality.QualityCheckError:
        outcome = "checks_failed"
    snapshot = warehouse.snapshot()
    return snapshot.read_or_empty(FACT_SALES.name, FACT_SALES.schema).agg(
        lit(outcome).alias("outcome"),
        lit(num_rejected).cast("bigint").alias("refused_files"),
        lit(None if num_rejected else len(failed_checks(snapshot)))
        .cast("bigint")
        .alias("failed_checks"),
        count("*").alias("fact_count"),
        sum_or_zero("total", EXACT_SUM).alias("total_sum"),
    )


def _rebuild_and_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    warehouse = create_scratch_warehouse(spark)
    with restored_exports(spark, data_dir) as exports_dir:
        rebuild(warehouse, exports_dir)
    return warehouse.snapshot()
