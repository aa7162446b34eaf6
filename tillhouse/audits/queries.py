"""Data quality audit queries over the tables at `data_dir`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.audits import amounts, keys, layers, repeats
from tillhouse.audits.drift import compute_monthly_drift
from tillhouse.audits.sample import draw_stratified_sample
from tillhouse.audits.silence import find_sales_gaps
from tillhouse.audits.spellings import conform_cities
from tillhouse.audits.timeliness import compute_arrival_lag_by_store
from tillhouse.operators.joins import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.reports.model import sales_with_dimensions
from tillhouse.schemas import BRANCH, DAY, PRODUCT
from tillhouse.sources.inputs import open_tables, read_normalised, read_table
from tillhouse.sources.warehouse import create_scratch_warehouse

_UNENFORCED_KEYS = {
    "sales_raw": "invoice_id",
    "nds_sales": "invoice_id",
    "nds_dates": "full_date",
}


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the raw sales, normalised sales and date tables."""
    tables = open_tables(spark, data_dir)
    checks = [
        partial(keys.repeated_keys, tables.read(name), key)
        for name, key in _UNENFORCED_KEYS.items()
    ]
    results = zip(_UNENFORCED_KEYS, run_concurrently(spark, checks))
    return union_all(
        violations.select(lit(name).alias("table_name"), "*")
        for name, violations in results
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in normalised sales and the revenue they drop from joins."""
    return keys.find_orphan_keys(read_normalised(spark, data_dir))


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged sales that dimension lookups would silently drop."""
    tables = read_normalised(spark, data_dir)
    return keys.find_failed_lookups(tables.source.read("sales_data"), tables)


def narrowing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that would overflow the narrower column types of downstream layers."""
    return layers.find_overflowing_values(read_table(spark, data_dir, "sales_data"))


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rounding to cents changes each store's monthly revenue."""
    return layers.compute_rounding_drift(read_table(spark, data_dir, "sales_data"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with normalised sales by month: missing, duplicate, mismatched and matching invoices."""
    tables = read_normalised(spark, data_dir)
    return layers.reconcile(
        tables.source.read("sales_data"), sales_with_dimensions(tables, DAY, how="left")
    )


def amount_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per store, sales whose tax, total or income is inconsistent with price and quantity."""
    return amounts.check_amount_consistency(
        sales_with_dimensions(read_normalised(spark, data_dir), PRODUCT)
    )


def repair_swapped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write normalised sales with swapped income and margin corrected, and return the repaired rows."""
    with create_scratch_warehouse(spark).draft() as txn:
        repaired = amounts.repair_measures(
            txn, read_table(spark, data_dir, "nds_sales")
        )
    return repaired.select(
        "invoice_id", "date_id", "gross_margin_percentage", "gross_income"
    )


def outlier_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that are high outliers for their product line."""
    return amounts.find_iqr_outliers(
        sales_with_dimensions(read_normalised(spark, data_dir), PRODUCT)
    )


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that appear to have been charged twice under different invoice ids."""
    return repeats.find_double_charges(read_table(spark, data_dir, "sales_data"))


def reissued_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoice ids in the till feed that refer to the same sale across reissues and corrections."""
    return repeats.group_reissued_invoices(read_table(spark, data_dir, "till_feed"))


def known_invoice_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's invoice ids against a Bloom filter of all staged and normalised invoice ids."""
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.draft() as txn:
        repeats.write_invoice_bloom_filter(
            txn, tables.read("sales_data"), tables.read("nds_sales")
        )
    return repeats.probe_invoice_bloom_filter(
        warehouse.snapshot(), tables.read("till_feed")
    )


def conform_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant and misspelt city names in staging to their canonical spellings."""
    return conform_cities(read_table(spark, data_dir, "sales_data"))


def branch_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more consecutive trading days in which a store reported no sales."""
    tables = read_normalised(spark, data_dir)
    return find_sales_gaps(
        tables.sales, tables.dimension(BRANCH), tables.dimension(DAY)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 1 in 100 staged invoices per store, with a minimum of five."""
    return draw_stratified_sample(read_table(spark, data_dir, "sales_data"))


def delivery_lag_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice arrival lag per store, with counts of invoices that are early or over a day late."""
    return compute_arrival_lag_by_store(read_table(spark, data_dir, "till_feed"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the city, customer, product line and payment method distributions in staging."""
    return compute_monthly_drift(read_table(spark, data_dir, "sales_data"))
