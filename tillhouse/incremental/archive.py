"""A sales archive partitioned by month, so that individual months can be reloaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit

from tillhouse.functions.amounts import round_to_cents, coalesce_zero, sum_or_zero
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.dates import month_start
from tillhouse.schemas import SOURCE_SUM
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Transaction

ARCHIVE = "sales_archive"


def overwrite_month_partitions(txn: Transaction, sales: DataFrame) -> DataFrame:
    """Overwrite each month partition in which `sales` has a `sale_date`, and return the rows written.

    Other partitions are neither read nor written. Rows with a null date are dropped.
    """
    archive_df = sales.filter(isnotnull("sale_date")).select(
        "invoice_id",
        "sale_date",
        "quantity",
        round_to_cents("total").cast(SOURCE_SUM).alias("total"),
        "payment_method",
        month_start("sale_date").alias("month_start"),
    )
    # Rebalancing coalesces a small month into one file while still splitting a large one across many tasks.
    return txn.replace_partitions(
        ARCHIVE, archive_df.hint("rebalance", "month_start"), "month_start"
    )


def build_reload_report(
    before: TableSource, after: TableSource, reloaded: DataFrame
) -> DataFrame:
    """Report whether a reload kept, replaced or added each archive month, with its row counts and sales total."""
    month = month_start("sale_date").alias("month_start")
    counts_before = (
        before.read(ARCHIVE).groupBy(month).agg(count("*").alias("rows_before"))
    )
    reloaded_months = reloaded.select(
        "month_start", lit(True).alias("was_reloaded")
    ).distinct()
    outcome = first_matching_label(
        {"kept": isnull("was_reloaded"), "added": isnull("rows_before")}, "replaced"
    )
    return (
        after.read(ARCHIVE)
        .groupBy(month)
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("total", SOURCE_SUM).alias("total_sum"),
        )
        .join(counts_before, "month_start", "left")
        .join(reloaded_months, "month_start", "left")
        .withColumns({"outcome": outcome, "rows_before": coalesce_zero("rows_before")})
        .select("month_start", "outcome", "rows_before", "row_count", "total_sum")
    )
