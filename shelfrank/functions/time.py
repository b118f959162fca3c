"""Conversions between epoch values and UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# The last millisecond of 2261. Clients send later or negative timestamps as sentinel values.
MAX_EVENT_TIME_MS = 9_214_646_399_999
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(time: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would assume local time and shift it."""
    return F.lit(time and time.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def is_valid_event_time(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1970 to 2261."""
    return epoch_ms.between(0, MAX_EVENT_TIME_MS)


def event_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null for sentinel values."""
    return F.when(
        is_valid_event_time(epoch_ms),
        F.timestamp_add("MILLISECOND", epoch_ms, _epoch()),
    )


def event_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null for sentinel values."""
    epoch_days = F.floor(epoch_ms / MS_PER_DAY).cast("int")
    return F.when(is_valid_event_time(epoch_ms), F.date_from_unix_date(epoch_days))


def to_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch microseconds."""
    return ((time - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("long")


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour periods between two timestamps."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def weekday_name(date: Column) -> Column:
    """Return the English weekday name of a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))
