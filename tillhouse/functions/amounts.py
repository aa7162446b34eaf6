"""Exact arithmetic on amounts. Monetary values are rounded per row, half away from zero, and summed as decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when
from pyspark.sql.types import DecimalType


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to two decimal places, in a type wide enough to avoid overflow."""
    return F.round(amount, 2)


def try_cast_decimal(column: str, target_type: DecimalType) -> Column:
    """Cast the column to `target_type`, rounding as needed and returning null on overflow."""
    return col(column).try_cast(target_type)


def overflows(column: str, target_type: DecimalType) -> Column:
    """Check whether the value overflows `target_type` after rounding. Nulls never overflow."""
    limit = (10**target_type.precision - Decimal("0.5")).scaleb(-target_type.scale)
    return isnotnull(column) & ((col(column) >= limit) | (col(column) <= -limit))


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(amount: Column | str, result_type: DecimalType) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def single_value(column: Column | str) -> Column:
    """Aggregate function: return the only distinct non-null value, or null if the values differ."""
    return when(F.min(column) == F.max(column), F.min(column))
