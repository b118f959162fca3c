"""Event-level datasets: cleaned clickstream events, joined with item prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import event_weight
from shelfrank.functions.time import event_date, event_time, weekday_name
from shelfrank.operators.asof import asof_join
from shelfrank.operators.joins import hash_lookup_join
from shelfrank.preparation.prices import parse_price_observations
from shelfrank.quality.contracts import RAW_EVENTS_CONTRACT
from shelfrank.quality.profile import count_row_occurrences

EVENT_COLUMNS = ("timestamp", "visitorid", "event", "itemid", "transactionid")


def filter_valid_events(raw_events: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, event, timestamp)`` for events that satisfy the data contract."""
    return RAW_EVENTS_CONTRACT.valid(raw_events).select(
        F.col("visitorid").alias("user_id"),
        F.col("itemid").alias("item_id"),
        "event",
        event_time(F.col("timestamp")).alias("timestamp"),
    )


def consolidate(raw_events: DataFrame, prices: DataFrame) -> DataFrame:
    """Join valid events with item prices (``value``), dropping events for unpriced items."""
    priced_events = hash_lookup_join(filter_valid_events(raw_events), prices, "item_id")
    return priced_events.select("user_id", "item_id", "event", "value", "timestamp")


def join_prices_asof(raw_events: DataFrame, properties: DataFrame) -> DataFrame:
    """Join valid events with the item's price as of the event time and its latest price.

    ``value_then`` is null for events that precede the item's first price observation.
    """
    events = RAW_EVENTS_CONTRACT.valid(raw_events).selectExpr(
        "visitorid AS user_id", "itemid AS item_id", "event", "timestamp AS ms"
    )
    observations = (
        parse_price_observations(properties)
        .groupBy("item_id", F.col("observed_ms").alias("ms"))
        .agg(F.max("value").alias("value"))
    )
    return asof_join(events, observations, key="item_id", time="ms").select(
        "user_id",
        "item_id",
        "event",
        event_time(F.col("ms")).alias("timestamp"),
        F.col("then.value").alias("value_then"),
        F.col("then.ms").alias("observed_ms"),
        F.col("latest.value").alias("latest_value"),
    )


def drop_duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate redelivered raw events. Invalid rows are not filtered out."""
    return raw_events.select(*EVENT_COLUMNS).distinct()


def deduplicate_with_calendar(raw_events: DataFrame) -> DataFrame:
    """Deduplicate raw events and add their occurrence count, UTC time, date and weekday."""
    date = event_date(F.col("timestamp"))
    return count_row_occurrences(raw_events.select(*EVENT_COLUMNS)).withColumns(
        {
            "event_time": event_time(F.col("timestamp")),
            "event_date": date,
            "weekday": weekday_name(date),
        }
    )


def score_events(events: DataFrame, item_values: DataFrame) -> DataFrame:
    """Build the analytics dataset by adding event weights and item values to deduplicated `events`.

    No validation is applied, so user IDs, scores and timestamps can be null.
    """
    scored_events = events.select(
        F.col("visitorid").alias("user_id"),
        F.col("itemid").alias("item_id"),
        event_weight(F.col("event")).alias("score"),
        event_time(F.col("timestamp")).alias("timestamp"),
    )
    enriched_events = hash_lookup_join(scored_events, item_values, "item_id")
    return enriched_events.select("user_id", "item_id", "score", "value", "timestamp")
