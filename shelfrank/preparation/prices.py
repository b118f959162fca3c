"""Extract item prices from the item property history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import parse_price
from shelfrank.operators.frames import create_local_df
from shelfrank.quality.contracts import ContractError

# Property code for an item's price.
PRICE_PROPERTY = "790"
PARSE_OUTCOMES = ("missing", "unreadable", "not_positive", "ok")


def filter_price_rows(properties: DataFrame) -> DataFrame:
    """Filter the property history to price rows, leaving ``value`` unparsed."""
    prices = properties.filter(F.col("property") == PRICE_PROPERTY)
    return prices.select("itemid", "timestamp", "value")


def parse_price_observations(properties: DataFrame) -> DataFrame:
    """Return ``(item_id, value, observed_ms)`` for each parseable, positive, timestamped price."""
    return (
        filter_price_rows(properties)
        .filter("itemid IS NOT NULL AND timestamp IS NOT NULL")
        .select(
            F.col("itemid").alias("item_id"),
            parse_price(F.col("value")).alias("value"),
            F.col("timestamp").alias("observed_ms"),
        )
        .filter("value > 0")
    )


def get_latest_valid_prices(properties: DataFrame) -> DataFrame:
    """Return the latest valid price for each item, breaking ties by highest price.

    Invalid prices are filtered out first, so an item whose latest row is invalid falls back to its
    previous valid price. Supports streaming DataFrames.
    """
    latest_struct = F.max(F.struct("observed_ms", "value")).alias("newest")
    latest_df = (
        parse_price_observations(properties).groupBy("item_id").agg(latest_struct)
    )
    return latest_df.select("item_id", "newest.value", "newest.observed_ms")


def get_latest_unvalidated_prices(properties: DataFrame) -> DataFrame:
    """Return ``(item_id, value)`` from each item's latest price row, without validation.

    This analytics view reflects the catalogue as is. Unlike `get_latest_valid_prices`, it keeps
    zero and negative prices and omits items whose latest row cannot be parsed.
    """
    latest_df = (
        filter_price_rows(properties)
        .filter("itemid IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(F.col("itemid").alias("item_id"))
        .agg(F.max(F.struct("timestamp", "value")).alias("newest"))
    )
    parsed_df = latest_df.select(
        "item_id", parse_price(F.col("newest.value")).alias("value")
    )
    return parsed_df.filter("value IS NOT NULL")


def audit_prices(properties: DataFrame, strict: bool = False) -> DataFrame:
    """Count price rows and distinct items by parse outcome.

    If `strict` is set, an unparseable price raises a `ContractError` that includes the raw value.
    """
    parsed_price = parse_price(F.col("value"))
    outcome = (
        F.when(F.isnull("value"), "missing")
        .when(parsed_price.isNull(), "unreadable")
        .when(parsed_price <= 0, "not_positive")
        .otherwise("ok")
    )
    classified = filter_price_rows(properties).withColumn("outcome", outcome)
    if strict and (invalid_row := classified.filter("outcome = 'unreadable'").first()):
        raise ContractError(
            f"Unreadable price {invalid_row.value!r} of item {invalid_row.itemid}"
        )

    counts = classified.groupBy("outcome").agg(
        F.count("*").alias("row_count"), F.count_distinct("itemid").alias("item_count")
    )
    outcomes = create_local_df(
        properties.sparkSession, zip(PARSE_OUTCOMES), "outcome string"
    )
    return outcomes.join(counts, "outcome", "left").fillna(0)
