"""Streaming queries that process all available input and return the final output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.inputs import QueryInputs
from shelfrank.preparation.prices import get_latest_valid_prices
from shelfrank.sources.store import TableStore
from shelfrank.streaming import tables
from shelfrank.streaming.runner import ShopStreamSource, await_all


def stream_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate the event stream into weighted interactions."""
    inputs = QueryInputs(spark, sf_dir)
    source = ShopStreamSource(inputs.shop)
    output_path = inputs.location("stream")
    await_all(
        tables.start_quarantine_stream(source.events(), inputs.location("quarantine")),
        tables.keep_interactions(
            source.events(),
            get_latest_valid_prices(inputs.shop.properties()),
            output_path,
        ),
    )
    return TableStore(spark, output_path).read("interactions")


def stream_latest_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each item's latest valid price from both property change streams."""
    inputs = QueryInputs(spark, sf_dir)
    source = ShopStreamSource(inputs.shop)
    output_path = inputs.location("stream")
    await_all(tables.keep_latest_prices(source.properties(), output_path))
    return TableStore(spark, output_path).read("prices")


def stream_daily_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the event stream into daily funnel counts, deduplicating redelivered events."""
    inputs = QueryInputs(spark, sf_dir)
    source = ShopStreamSource(inputs.shop)
    output_path = inputs.location("stream")
    await_all(tables.keep_daily_counts(source.events(), output_path))
    return TableStore(spark, output_path).read("days")


def stream_weekly_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each week's 10 most popular items from the event stream."""
    inputs = QueryInputs(spark, sf_dir)
    source = ShopStreamSource(inputs.shop)
    output_path = inputs.location("stream")
    await_all(tables.keep_weekly_popularity(source.events(), output_path))
    return TableStore(spark, output_path).read("weeks")


def stream_request_serving(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve the request stream with the production model and return the responses."""
    inputs = QueryInputs(spark, sf_dir)
    source = ShopStreamSource(inputs.shop)
    output_path = inputs.location("stream")
    await_all(
        tables.keep_answering(source.requests(), inputs.production_model, output_path)
    )
    return TableStore(spark, output_path).read("answers")
