"""Seasonality of the deduplicated raw events, by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import funnel_count_aggregates, is_known_event
from shelfrank.functions.time import WEEKDAYS, event_date, is_valid_event_time
from shelfrank.operators.frames import create_local_df


def count_by_weekday(events_df: DataFrame) -> DataFrame:
    """Count events for all seven weekdays, Monday to Sunday. The count is null if there are none."""
    counts_df = (
        events_df.filter(is_valid_event_time(F.col("timestamp")))
        .groupBy((F.weekday(event_date(F.col("timestamp"))) + 1).alias("day_no"))
        .agg(F.count("*").alias("events"))
    )
    weekdays_df = create_local_df(
        events_df.sparkSession, enumerate(WEEKDAYS, 1), "day_no int, weekday string"
    )
    return weekdays_df.join(counts_df, "day_no", "left")


def get_dated_funnel_events(events_df: DataFrame) -> DataFrame:
    """Filter to events with a known type and a valid timestamp, and add ``event_date``."""
    is_valid = is_valid_event_time(F.col("timestamp")) & is_known_event(F.col("event"))
    return events_df.filter(is_valid).withColumn(
        "event_date", event_date(F.col("timestamp"))
    )


def count_by_day(events_df: DataFrame, recent_days: int = 15) -> DataFrame:
    """Compute funnel counts for each day with events, flagging the latest `recent_days` of them."""
    daily_df = (
        get_dated_funnel_events(events_df)
        .groupBy("event_date")
        .agg(*funnel_count_aggregates(F.col("event")))
    )
    recent_df = daily_df.orderBy(F.desc("event_date")).limit(recent_days)
    cutoff_date = recent_df.agg(F.min("event_date")).scalar()
    return daily_df.withColumn(
        f"in_last_{recent_days}", F.col("event_date") >= cutoff_date
    )
