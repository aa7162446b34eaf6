"""Validation and parsing rules for the fields of a raw sales record.

The rules are written as SQL strings. A record has 17 fields, and building their checks with the Column API
would take thousands of calls into the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_parts
from tillhouse.schemas import RECORD_FIELDS, STAGING

# Placeholder strings that spreadsheet and dataframe tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted formats for fields that are not free text: month/day/year, hour:minute, plain numbers.
DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]"
QUANTITY_PATTERN = "-?[0-9]{1,9}"
NUMBER_PATTERN = r"-?[0-9]{1,20}(?:\.[0-9]{1,18})?"
FIRST_YEAR, LAST_YEAR = 1678, 2261

_FIELD_PATTERNS = {
    "sale_date": DATE_PATTERN,
    "sale_time": TIME_PATTERN,
    "quantity": QUANTITY_PATTERN,
    **dict.fromkeys(STAGING.decimals, NUMBER_PATTERN),
}


def is_missing(column: str) -> Column:
    """Check whether the raw value is null or exactly matches a missing-value marker."""
    return F.expr(_is_missing_sql(column))


def unless_missing(column: str) -> Column:
    """Replace missing-value markers with null, keeping the column name."""
    return F.expr(f"if({_is_missing_sql(column)}, NULL, {column}) AS {column}")


def is_malformed(field: str, column: str | None = None) -> Column:
    """Check whether a raw value is present but does not match the format of `field`. Values are not trimmed.

    The value is read from `column`, which defaults to the field name.
    """
    return F.expr(_is_malformed_sql(field, column or field))


def any_missing() -> Column:
    """Check whether any field of the record is missing."""
    return F.expr(" OR ".join(map(_is_missing_sql, RECORD_FIELDS)))


def all_well_formed() -> Column:
    """Check whether a record with no missing fields is valid for staging.

    No format allows a comma, so the formatted fields are joined with commas and matched by a single regex.
    """
    format_check = _full_match_sql(
        f"concat_ws(',', {', '.join(_FIELD_PATTERNS)})",
        ",".join(_FIELD_PATTERNS.values()),
    )
    length_checks = [_is_well_formed_sql(field, field) for field in STAGING.widths]
    return F.expr(
        " AND ".join([*length_checks, format_check, _is_valid_date_sql("sale_date")])
    )


def missing_fields() -> Column:
    """Return the comma-separated names of the record's missing fields, in field order."""
    return _concat_matching_fields(_is_missing_sql)


def malformed_fields() -> Column:
    """Return the comma-separated names of the record's malformed fields, in field order."""
    return _concat_matching_fields(lambda field: _is_malformed_sql(field, field))


def typed(field: str) -> Column:
    """Parse a well-formed raw field into its staging type, keeping its name. Malformed input never raises."""
    if field == "sale_date":
        value_sql = _parse_date_sql(field)
    elif field == "sale_time":
        hour, minute = (
            f"lpad(substring_index({field}, ':', {index}), 2, '0')" for index in (1, -1)
        )
        value_sql = f"concat({hour}, ':', {minute}, ':00')"
    else:
        value_sql = (
            f"try_cast({field} AS {STAGING.schema[field].dataType.simpleString()})"
        )
    return F.expr(f"{value_sql} AS {field}")


def staging_columns() -> list[Column]:
    """Return the expressions that derive the staging columns from a well-formed raw record."""
    parts = date_parts(F.expr(_parse_date_sql("sale_date")))
    return [
        parts[name].alias(name) if name in parts else typed(name)
        for name in STAGING.columns
    ]


def _is_missing_sql(column: str) -> str:
    return f"(coalesce({column}, '') IN {MISSING_MARKERS})"


def _is_malformed_sql(field: str, column: str) -> str:
    return (
        f"NOT {_is_missing_sql(column)} AND NOT ({_is_well_formed_sql(field, column)})"
    )


def _is_well_formed_sql(field: str, column: str) -> str:
    if field in STAGING.widths:
        return f"length({column}) <= {STAGING.widths[field]}"
    format_check = _full_match_sql(column, _FIELD_PATTERNS[field])
    return (
        f"{format_check} AND {_is_valid_date_sql(column)}"
        if field == "sale_date"
        else format_check
    )


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _is_valid_date_sql(column: str) -> str:
    return f"right({column}, 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}' AND {_parse_date_sql(column)} IS NOT NULL"


def _parse_date_sql(column: str) -> str:
    year = f"substring_index({column}, '/', -1)"
    month_and_day = f"substring_index({column}, '/', 2)"
    return f"try_cast(concat({year}, '-', replace({month_and_day}, '/', '-')) AS DATE)"


def _concat_matching_fields(condition: Callable[[str], str]) -> Column:
    names = ", ".join(
        f"if({condition(field)}, '{field}', NULL)" for field in RECORD_FIELDS
    )
    return F.expr(f"concat_ws(',', {names})")
