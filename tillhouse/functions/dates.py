"""Date and time helpers. Timestamps are interpreted in UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    expr,
    floor,
    get,
    lit,
    month,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the day of month, month, year and English weekday name, keyed by table column name."""
    return {
        "day_no": dayofmonth(date),
        "month_no": month(date),
        "year_no": year(date),
        "weekday": get(lit(list(WEEKDAYS)), weekday(date)),
    }


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def week_year(date: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year, which is the year of that week's Thursday."""
    return year(date_add(week_start(date), 3))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def utc_time(timestamp: Column | str) -> Column:
    """Format the timestamp's UTC time of day as HH:mm:ss, truncating fractional seconds."""
    return substring(
        substring_index(_to_utc_timestamp_ntz(timestamp).cast("string"), " ", -1), 1, 8
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, MICROS_PER_HOUR))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 3600)


def start_of_hour(number: int) -> datetime:
    """Convert an `epoch_hour` value to the UTC datetime at which that hour starts."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=number)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_seconds(timestamp_micros(micros))


def hour_of_day(column: str) -> Column:
    """Extract the hour from an HH:mm:ss string column; null for malformed values."""
    return when(col(column).rlike(_TIME_OF_DAY_PATTERN), _parse_two_digits(column, 1))


def second_of_day(column: str) -> Column:
    """Convert an HH:mm:ss string column to seconds since midnight; null for malformed values."""
    seconds = (
        _parse_two_digits(column, 1) * 3600
        + _parse_two_digits(column, 4) * 60
        + _parse_two_digits(column, 7)
    )
    return when(col(column).rlike(_TIME_OF_DAY_PATTERN), seconds)


def _parse_two_digits(column: str, position: int) -> Column:
    return substring(column, position, 2).try_cast("int")


def _to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert the timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )
