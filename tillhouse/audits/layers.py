"""Overflow, rounding and reconciliation audits between staging and downstream layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.amounts import round_to_cents, overflows, sum_or_zero
from tillhouse.functions.conditions import all_of, any_of, first_matching_label
from tillhouse.functions.dates import month_start
from tillhouse.operators.constraints import is_too_long
from tillhouse.schemas import (
    SOURCE_SUM,
    NORMALISED,
    STAGING_TO_NORMALISED_NAMES,
    STAGING,
    STAR,
)

_UNROUNDED_SUM_TYPE = DecimalType(30, 6)


def find_overflowing_values(staging: DataFrame) -> DataFrame:
    """Return one row per staged value that exceeds the length or precision of its narrowest target column."""
    target_widths = NORMALISED.widths | STAR.widths
    widths = {
        c: target_widths.get(STAGING_TO_NORMALISED_NAMES.get(c, c), width)
        for c, width in STAGING.widths.items()
    }
    checks = [
        (is_too_long(c, width), _violation_struct(c, "too_long", length=F.length(c)))
        for c, width in widths.items()
    ]
    checks += [
        (overflows(c, dtype), _violation_struct(c, "overflow", value=col(c)))
        for c, dtype in NORMALISED.decimals.items()
    ]
    violations = array_compact(
        array(*[when(is_invalid, violation) for is_invalid, violation in checks])
    )
    return staging.filter(any_of(is_invalid for is_invalid, _ in checks)).select(
        "invoice_id", inline(violations)
    )


def compute_rounding_drift(staging: DataFrame) -> DataFrame:
    """Compute the error in each store's monthly revenue caused by rounding every invoice to cents."""
    total = col("total")
    return (
        staging.filter(total.isNotNull())
        .groupBy("branch", "city", month_start("sale_date").alias("month_start"))
        .agg(
            count("*").alias("invoice_count"),
            count_if(round_to_cents(total) != total).alias("rounded_count"),
            F.sum(total).cast(_UNROUNDED_SUM_TYPE).alias("exact_total"),
            F.sum(round_to_cents(total)).cast(SOURCE_SUM).alias("booked_total"),
        )
        .withColumn(
            "drift",
            (col("booked_total") - col("exact_total")).cast(_UNROUNDED_SUM_TYPE),
        )
    )


def reconcile(staging: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Reconcile staged and stored invoices, totalling the missing, duplicated, mismatched and equal ones per month.

    `stored_sales` must include `full_date`, null where the date is unknown. It is aggregated by invoice
    before the join, so both sides have one row per join key.
    """
    staged = staging.select(
        "invoice_id",
        struct(
            col("sale_date").alias("date"),
            "quantity",
            round_to_cents("total").alias("total"),
            "payment_method",
        ).alias("staged"),
    )
    summary = struct(
        count("*").alias("rows"),
        F.min("full_date").alias("date"),
        F.min("quantity").alias("quantity"),
        F.sum("total").alias("total"),
        F.min("payment_method").alias("payment_method"),
    )
    stored = (
        stored_sales.filter(isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(summary.alias("stored"))
    )
    compare_fields = ("date", "quantity", "total", "payment_method")
    status = first_matching_label(
        {
            "staged_only": isnull("stored"),
            "stored_only": isnull("staged"),
            "repeated": col("stored.rows") > 1,
            "different": ~all_of(
                col(f"staged.{field}").eqNullSafe(col(f"stored.{field}"))
                for field in compare_fields
            ),
        },
        "equal",
    )
    return (
        staged.join(stored, "invoice_id", "full")
        .groupBy(
            month_start(coalesce("staged.date", "stored.date")).alias("month_start"),
            status.alias("status"),
        )
        .agg(
            count("*").alias("invoice_count"),
            sum_or_zero("staged.total", SOURCE_SUM).alias("staged_total"),
            sum_or_zero("stored.total", SOURCE_SUM).alias("stored_total"),
        )
    )


def _violation_struct(
    column: str, reason: str, length: Column | None = None, value: Column | None = None
) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(reason).alias("problem"),
        lit(length).alias("text_length"),
        lit(value).alias("number_value"),
    )
