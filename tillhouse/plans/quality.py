"""Data quality checks on sales: null invoice ids, duplicate invoice ids and negative totals.

All three checks share one scan and one shuffle: rows are counted per invoice, then the counts are summed.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    current_timestamp,
    element_at,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.amounts import coalesce_zero
from tillhouse.functions.conditions import any_of
from tillhouse.functions.dates import month_start
from tillhouse.functions.records import is_malformed, is_missing, typed, unless_missing
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.joins import join, lookup, union_all
from tillhouse.schemas import QUALITY_LOG
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Transaction

PUBLISHED_SALES = "published_sales"
HELD_SALES = "held_sales"
BATCH_CHECK_RESULTS = "batch_verdicts"

_BATCH_KEY = ("branch_id", "month_start")


class QualityCheckError(ConstraintViolation):
    """Raised when blocking quality checks fail."""


class Check(NamedTuple):
    """A quality check and the `count_violations` column that holds its violation count."""

    name: str
    count_column: str
    description: str


# Listed in logging order. Consumers of the quality log rely on these names.
CHECKS = (
    Check(
        "Check NULL invoice_id", "null_ids", "Rows in which {table}.invoice_id is null"
    ),
    Check(
        "Check Duplicate invoice_id",
        "duplicate_ids",
        "Values of {table}.invoice_id that occur more than once",
    ),
    Check(
        "Check Negative Total",
        "negative_totals",
        "Rows in which {table}.total is below zero",
    ),
)


def count_by_invoice(
    sales: DataFrame, by: Sequence[str] = (), **extra: Column
) -> DataFrame:
    """Count all `rows`, `negatives` and rows matching each extra condition, per group and invoice id.

    Counts for the same key are additive.
    """
    counts = [
        count_if(condition).alias(name)
        for name, condition in {"negatives": col("total") < 0, **extra}.items()
    ]
    return sales.groupBy(*by, "invoice_id").agg(F.count("*").alias("rows"), *counts)


def count_violations(
    invoice_counts: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Return `rows_checked` and each check's violation count per group. Multiple null ids count as one duplicate value."""
    return invoice_counts.groupBy(*by).agg(
        coalesce_zero(F.sum("rows")).alias("rows_checked"),
        coalesce_zero(F.sum(when(isnull("invoice_id"), col("rows")))).alias("null_ids"),
        count_if(col("rows") > 1).alias("duplicate_ids"),
        coalesce_zero(F.sum("negatives")).alias("negative_totals"),
        *[coalesce_zero(F.sum(name)).alias(name) for name in extra],
    )


def verdicts(violation_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and check, with `check_name`, `check_result`, `row_count` and `rows_checked`."""
    result_structs = [
        struct(
            lit(check.name).alias("check_name"),
            when(col(check.count_column) > 0, "FAIL")
            .otherwise("PASS")
            .alias("check_result"),
            col(check.count_column).alias("row_count"),
        )
        for check in CHECKS
    ]
    return violation_counts.select(*by, inline(array(*result_structs)), "rows_checked")


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the quality checks on several tables and return the results, labelled by `table_name`."""
    violation_counts = [
        count_violations(count_by_invoice(df)).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    return verdicts(union_all(violation_counts), ["table_name"])


def parse_check_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the invoice id and total from raw records. Missing values and malformed totals become null."""
    has_total = ~is_missing("total") & ~is_malformed("total")
    return raw_df.select(
        unless_missing("invoice_id"), when(has_total, typed("total")).alias("total")
    )


def log_checks(draft: Transaction, sales: DataFrame, table_name: str) -> DataFrame:
    """Check the sales, append the results to the quality log and return them. Failed checks do not raise."""
    return _append_quality_log(
        draft, count_violations(count_by_invoice(sales)), table_name
    )


def log_counts(
    draft: Transaction, counts: Mapping[str, int], table_name: str
) -> DataFrame:
    """Log and return the check results for a precomputed `count_violations` row. Failed checks do not raise."""
    violation_counts = draft.spark.range(1).withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )
    return _append_quality_log(draft, violation_counts, table_name)


def failed_checks(counts: Mapping[str, int]) -> dict[str, int]:
    """Return the violation count of each failed check in a `count_violations` row, keyed by check name."""
    return {
        check.name: counts[check.count_column]
        for check in CHECKS
        if counts[check.count_column]
    }


def require_passed(log_entries: DataFrame) -> None:
    """Raise QualityCheckError if any of a run's logged check results is FAIL."""
    failed = dict(
        log_entries.filter(col("check_result") == "FAIL")
        .select("check_name", "row_count")
        .collect()
    )
    if failed:
        raise QualityCheckError(failed)


def gate_batches(draft: Transaction, sales: DataFrame, dates: DataFrame) -> None:
    """Publish each branch's monthly batch only if it passes all checks, and quarantine the other batches."""
    months = dates.select("date_id", month_start("full_date").alias("month_start"))
    batched = lookup(sales, months, ["date_id"], "left")
    has_failed = any_of(col(check.count_column) > 0 for check in CHECKS)
    violation_counts = count_violations(
        count_by_invoice(batched, _BATCH_KEY), _BATCH_KEY
    ).withColumnRenamed("rows_checked", "row_count")
    batch_results = draft.replace(
        BATCH_CHECK_RESULTS,
        violation_counts.withColumn(
            "status", when(has_failed, "held").otherwise("published")
        ),
    )
    labelled = lookup(
        batched,
        batch_results.select(*_BATCH_KEY, "status"),
        _BATCH_KEY,
        nulls_match=True,
    )
    draft.route(labelled, "status", {"published": PUBLISHED_SALES, "held": HELD_SALES})


def gate_report(source: TableSource) -> DataFrame:
    """Return each batch's check results and its row count in the published table."""
    published_counts = (
        source.read(PUBLISHED_SALES)
        .groupBy(*_BATCH_KEY)
        .agg(F.count("*").alias("published_rows"))
    )
    report = join(
        source.read(BATCH_CHECK_RESULTS),
        published_counts,
        _BATCH_KEY,
        "left",
        nulls_match=True,
    )
    return report.withColumn("published_rows", coalesce_zero("published_rows"))


def _append_quality_log(
    draft: Transaction, violation_counts: DataFrame, table_name: str
) -> DataFrame:
    log = draft.read_or_empty(QUALITY_LOG.name, QUALITY_LOG.schema)
    latest = log.select(
        struct(F.max("check_id").alias("id"), F.max("check_timestamp").alias("time"))
    ).scalar()
    position = array_position(lit([check.name for check in CHECKS]), col("check_name"))
    descriptions = lit([check.description.format(table=table_name) for check in CHECKS])
    log_entries = verdicts(violation_counts).withColumns(
        {
            "check_id": coalesce_zero(latest["id"]) + position,
            "check_description": element_at(descriptions, position.cast("int")),
            "check_timestamp": greatest(current_timestamp(), latest["time"]),
        }
    )
    return draft.append(QUALITY_LOG.name, log_entries.select(*QUALITY_LOG.columns))
