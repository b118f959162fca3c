"""Tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfrank.functions import time
from shelfrank.functions.events import event_weight
from shelfrank.functions.numbers import parse_integer, parse_price
from shelfrank.operators.frames import create_local_df


def assert_column_mapping(spark, column_fn, input_type, expected):
    input_df = create_local_df(spark, zip(expected), f"x {input_type}")
    assert dict(input_df.select("x", column_fn(F.col("x"))).collect()) == expected


def test_event_weight_requires_exact_event_name(spark):
    unknown_events = dict.fromkeys(["View", "view ", "", None])
    weights = {"view": 1, "addtocart": 2, "transaction": 3}
    assert_column_mapping(spark, event_weight, "string", weights | unknown_events)


def test_parse_price_accepts_only_single_finite_decimal(spark):
    valid = {"n149.900": 149.9, " n7 ": 7, "1n2": 12, "n-50": -50}
    valid |= {"+.5": 0.5, "5.": 5, "1E2": 100}
    # Synthetic malformed values, most of which a plain cast would accept.
    invalid = [
        "",
        "n",
        "NaN",
        "n36d",
        "N720",
        "1,5",
        "n5 n6",
        "\t7",
        "7\n",
        "1e999",
        "٣",
        None,
    ]
    assert_column_mapping(spark, parse_price, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {"007": 7, "+5": 5, str(-(2**63)): -(2**63)}
    invalid = [str(2**63), "1.0", " 1", "1L", "-", ""]
    assert_column_mapping(
        spark, parse_integer, "string", valid | dict.fromkeys(invalid)
    )


def test_event_times_are_utc_and_sentinel_values_are_null(spark):
    timestamps = {
        0: datetime(1970, 1, 1),
        1_710_037_800_123: datetime(2024, 3, 10, 2, 30, 0, 123_000),
        time.MAX_EVENT_TIME_MS: datetime(2261, 12, 31, 23, 59, 59, 999_000),
        **dict.fromkeys([-1, time.MAX_EVENT_TIME_MS + 1, 2**63 - 1, None]),
    }
    assert_column_mapping(spark, time.event_time, "bigint", timestamps)
    assert_column_mapping(
        spark,
        time.event_date,
        "bigint",
        {ms: ts and ts.date() for ms, ts in timestamps.items()},
    )


def test_to_micros_ignores_session_time_zone_dst_gap(spark):
    micros = {datetime(2024, 3, 10, 2, 30, 0, 1): 1_710_037_800_000_001}
    assert_column_mapping(spark, time.to_micros, "timestamp_ntz", micros)


def test_weeks_start_on_monday(spark):
    sunday = date(2024, 3, 3)
    monday = date(2024, 3, 4)
    assert_column_mapping(
        spark, time.week_start, "date", {sunday: date(2024, 2, 26), monday: monday}
    )
    assert_column_mapping(
        spark,
        time.weekday_name,
        "date",
        {sunday: "Sunday", monday: "Monday", None: None},
    )


def test_full_days_between_counts_elapsed_days_not_calendar_dates(spark):
    def days_since_noon(end_time):
        return time.full_days_between(
            time.timestamp_ntz_literal(datetime(2024, 3, 9, 12)), end_time
        )

    expected_days = {datetime(2024, 3, 11, 11, 59): 1, datetime(2024, 3, 11, 12): 2}
    assert_column_mapping(spark, days_since_noon, "timestamp_ntz", expected_days)
