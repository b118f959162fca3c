"""Exploratory analysis of the price distribution."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.numbers import parse_price
from shelfrank.operators.frames import create_local_df
from shelfrank.operators.ranking import global_top_k
from shelfrank.operators.selection import (
    KeyRange,
    exact_quantiles,
    find_keys_at_positions,
)
from shelfrank.preparation.prices import filter_price_rows
from shelfrank.settings import SEED
from shelfrank.sources.scratch import stage

_HISTOGRAM_BINS_SCHEMA = "bin int, lower_edge double, upper_edge double"
_STATISTICS_SCHEMA = (
    "population string, value_count bigint, mean double, stddev double, "
    "minimum double, p25 double, p50 double, p75 double, maximum double"
)


def get_trimmed_prices(
    properties: DataFrame, upper_quantile: float = 0.99
) -> DataFrame:
    """Return all positive price observations up to the exact `upper_quantile`, as ``value``."""
    parsed = filter_price_rows(properties).select(
        parse_price(F.col("value")).alias("value")
    )
    prices = stage(parsed.filter("value > 0"), low=F.min("value"), high=F.max("value"))
    if prices.count == 0:
        return prices.rows
    # No interpolation needed: no price lies between the quantile and the nearest price below it.
    position = int((prices.count - 1) * Fraction(str(upper_quantile)))
    (cutoff,) = find_keys_at_positions(
        prices.rows, [position], [KeyRange(**prices.measured)]
    )[position]
    return prices.rows.filter(F.col("value") <= cutoff)


def compute_log_histogram(prices: DataFrame, num_bins: int = 40) -> DataFrame:
    """Compute an equal-width histogram of ``ln(1 + value)``; the last bin includes its upper edge."""
    log_prices = prices.select(F.log1p("value").alias("x"))
    low, high = log_prices.agg(F.min("x"), F.max("x")).first()
    if low is None:
        return create_local_df(
            prices.sparkSession, [], f"{_HISTOGRAM_BINS_SCHEMA}, observations bigint"
        )

    bin_width = (high - low) / num_bins
    bin_index = F.floor((F.col("x") - low) / (bin_width or math.inf))
    counts = log_prices.groupBy(
        F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("bin")
    ).agg(F.count("*").alias("observations"))
    edges = [
        (n, low + n * bin_width, low + (n + 1) * bin_width) for n in range(num_bins)
    ]
    all_bins = create_local_df(prices.sparkSession, edges, _HISTOGRAM_BINS_SCHEMA)
    return all_bins.join(counts, "bin", "left").fillna(0, "observations")


def describe_values(populations: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of ``value`` per population."""
    spark = next(iter(populations.values())).sparkSession

    def compute_stats(name: str) -> tuple:
        staged = stage(
            populations[name].select("value"),
            mean=F.avg("value"),
            stddev=F.stddev_samp("value"),
            low=F.min("value"),
            high=F.max("value"),
        )
        mean, stddev, low, high = map(
            staged.measured.get, ("mean", "stddev", "low", "high")
        )
        quartiles = exact_quantiles(
            staged.rows, (0.25, 0.5, 0.75), KeyRange(staged.count, low, high)
        )
        staged.discard()
        return name, staged.count, mean, stddev, low, *quartiles, high

    return create_local_df(
        spark, map_concurrently(spark, compute_stats, populations), _STATISTICS_SCHEMA
    )


def describe_prices(
    trimmed_prices: DataFrame, item_prices: DataFrame, scored_events: DataFrame
) -> DataFrame:
    """Compute price statistics at three grains: per observation, per item and per scored event."""
    return describe_values(
        {
            "trimmed_observations": trimmed_prices,
            "item_values": item_prices,
            "event_values": scored_events,
        }
    )


def sample_price_texts(
    properties: DataFrame, size: int = 20, seed: int = SEED
) -> DataFrame:
    """Sample raw price rows uniformly without replacement, independently of input order.

    Each row gets an exponentially distributed sort key, and the `size` smallest are selected.
    Duplicate rows have the same hash, so a group of c duplicates generates its order statistics
    directly: the spacing before the n-th smallest key is exponential with rate ``c - n + 1``.
    """
    columns = ["itemid", "timestamp", "value"]
    row_counts = (
        filter_price_rows(properties)
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))

    def add_exponential_spacing(acc: Column, n: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("identity", n), 11) + 1) / 2.0**53
        return acc - F.log(uniform) / (F.col("copies") - n + 1)

    copy_number = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size))))
    exploded_df = row_counts.withColumn("identity", row_hash).withColumn(
        "copy_no", copy_number
    )
    sort_key = F.aggregate(
        F.sequence(F.lit(1), "copy_no"), F.lit(0.0), add_exponential_spacing
    )
    candidates = exploded_df.select(sort_key.alias("wait"), *columns)
    return global_top_k(candidates, size, "sample_no").drop("wait")
