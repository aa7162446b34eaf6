"""Check column expressions against Python's parsing and arithmetic. All field values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tests.samples import create_df, record, values
from tillhouse.functions import dates
from tillhouse.functions.amounts import try_cast_decimal, overflows, single_value
from tillhouse.functions.records import (
    all_well_formed,
    malformed_fields,
    missing_fields,
    staging_columns,
)
from tillhouse.schemas import MONEY, PERCENTAGE, RATING
from tillhouse.session import temporary_settings


@pytest.mark.parametrize(
    ("field", "good", "bad"),
    [
        ("quantity", ["0", "-7", "999999999"], ["1.0", "+1", " 1", "1000000000", "٣"]),
        (
            "total",
            ["5", "-0.5", "9" * 20 + "." + "9" * 18],
            ["5.", ".5", "1e3", "1,5", "5\n", "9" * 21],
        ),
        (
            "sale_date",
            ["1/5/2025", "02/29/2024", "1/1/1678"],
            ["2/29/2025", "13/1/2025", "1/1/2262", "1/5/25"],
        ),
        ("sale_time", ["0:00", "9:5", "23:59"], ["24:00", "9:60", "9:05:00", "905"]),
        ("branch", ["ABCDE", "😀" * 5, " "], ["ABCDEF"]),
    ],
)
def test_validates_field_formats(spark, field, good, bad):
    raw_df = create_df(
        spark, "sales_raw", [record("I1", **{field: text}) for text in good + bad]
    )
    result_df = raw_df.select(field, all_well_formed(), malformed_fields())
    assert set(result_df.collect()) == {(text, True, "") for text in good} | {
        (text, False, field) for text in bad
    }


def test_missing_value_markers_require_exact_match(spark):
    raw_df = create_df(
        spark,
        "sales_raw",
        [record("NA", city="na", gender=" ", total=None, cogs="", rating="null")],
    )
    assert raw_df.select(missing_fields()).first()[0] == "invoice_id,total,cogs,rating"


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)),
            st.decimals(-(10**9), 10**9, places=18),
        ),
        min_size=30,
    )
)
def test_staging_casts_round_trip_formatted_values(spark, sales):
    raw_records = [
        record(
            "I1",
            sale_date=f"{ts.month}/{ts.day}/{ts.year}",
            sale_time=f"{ts.hour}:{ts.minute}",
            total=f"{total:f}",
        )
        for ts, total in sales
    ]
    staging_df = (
        create_df(spark, "sales_raw", raw_records)
        .filter(all_well_formed())
        .select(*staging_columns())
    )
    assert values(
        staging_df,
        "sale_date",
        "day_no",
        "month_no",
        "year_no",
        "weekday",
        "sale_time",
        "total",
    ) == sorted(
        (ts.date(), ts.day, ts.month, ts.year, f"{ts:%A}", f"{ts:%H:%M}:00", total)
        for ts, total in sales
    )


@pytest.mark.parametrize(
    ("target", "rounded"),
    [
        (
            MONEY,
            {
                "26.145": "26.15",
                "-26.145": "-26.15",
                "99999999.994999": "99999999.99",
                "99999999.995": None,
            },
        ),
        (
            PERCENTAGE,
            {
                "-999.994": "-999.99",
                "-999.995": None,
                "-" + "9" * 20 + "." + "9" * 18: None,
            },
        ),
        (RATING, {"99.94": "99.9", "99.95": None}),
    ],
)
def test_decimal_cast_rounds_half_away_from_zero_and_detects_overflow(
    spark, target, rounded
):
    numbers_df = spark.range(1).select(explode(lit([*rounded, None])).alias("text"))
    numbers_df = numbers_df.withColumn("number", col("text").cast("decimal(38,18)"))
    result_df = numbers_df.select(
        "text",
        try_cast_decimal("number", target).cast("string"),
        overflows("number", target),
    )
    assert set(result_df.collect()) == {
        (None, None, False),
        *((text, expected, expected is None) for text, expected in rounded.items()),
    }


def test_single_value_is_null_when_values_differ(spark):
    df = spark.sql(
        "VALUES (1, 2.5), (1, 2.5), (1, NULL), (2, 2.5), (2, 3.5), (3, NULL) AS t(k, v)"
    )
    result_df = df.groupBy("k").agg(single_value("v").alias("v"))
    assert values(result_df, "k", "v") == [(1, Decimal("2.5")), (2, None), (3, None)]


def test_weeks_follow_iso_8601_across_year_boundary(spark):
    days = [
        date(year, 12, 26) + timedelta(offset)
        for year in (2020, 2024)
        for offset in range(12)
    ]
    days_df = spark.range(1).select(explode(lit(days)).alias("day"))
    actual = days_df.select(dates.week_start("day"), dates.week_year("day")).collect()
    assert actual == [
        (day - timedelta(day.weekday()), day.isocalendar().year) for day in days
    ]


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    timestamp = lit(datetime(2026, 3, 31, 23, 59, 59, 999999, UTC))
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hour_start = dates.utc_hour_start(timestamp)
        result_df = spark.range(1).select(
            dates.utc_date(timestamp),
            dates.utc_time(timestamp),
            dates.whole_seconds_between(timestamp, hour_start),
        )
        assert result_df.first() == (date(2026, 3, 31), "23:59:59", -3600)
