"""Distribution of activity across visitors and items.

Unless noted otherwise, `events_df` holds the deduplicated raw events. Spark's exact ``percentile``
is safe to use here because its state grows with the number of distinct values, and counts that
sum to n have fewer than sqrt(2n) distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import PURCHASE
from shelfrank.operators.frames import create_local_df

PERCENTILES = (25, 50, 75, 90, 95, 99)
ENTITY_TYPES = ("visitor", "item", "buyer")
_QUANTILE_PROBABILITIES = [percent / 100 for percent in PERCENTILES]


def _aggregate_by_entity_type(events_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the ``events`` counts of visitors, items and buyers. Always returns three rows."""
    buyer_id = F.when(F.col("event") == PURCHASE, F.col("visitorid"))
    entity_ids = F.posexplode(F.array("visitorid", "itemid", buyer_id)).alias(
        "subject_no", "id"
    )
    counts_df = (
        events_df.select(entity_ids)
        .filter("id IS NOT NULL")
        .groupBy("subject_no", "id")
        .agg(F.count("*").alias("events"))
    )
    entity_types_df = create_local_df(
        events_df.sparkSession,
        enumerate(ENTITY_TYPES),
        "subject_no int, subject string",
    )
    return entity_types_df.join(
        counts_df.groupBy("subject_no").agg(*aggregates), "subject_no", "left"
    )


def describe_activity(events_df: DataFrame) -> DataFrame:
    """Compute moments and exact quantiles of events per visitor and item, and purchases per buyer."""
    stats_df = _aggregate_by_entity_type(
        events_df,
        F.count("*").alias("subjects"),
        F.count_if(F.col("events") <= 5).alias("at_most_5"),
        F.avg("events").alias("mean"),
        F.stddev_samp("events").alias("stddev"),
        F.min("events").alias("minimum"),
        F.percentile("events", _QUANTILE_PROBABILITIES).alias("quantiles"),
        F.max("events").alias("maximum"),
    ).fillna(0, ["subjects", "at_most_5"])
    quantile_cols = [
        F.col("quantiles")[i].alias(f"p{percent}")
        for i, percent in enumerate(PERCENTILES)
    ]
    return stats_df.select(
        "subject",
        "subjects",
        "at_most_5",
        "mean",
        "stddev",
        "minimum",
        *quantile_cols,
        "maximum",
    )


def estimate_activity_quantiles(
    events_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate activity quantiles with a fixed-size sketch; rank error is within ``1 / accuracy``."""
    quantiles_df = _aggregate_by_entity_type(
        events_df,
        F.percentile_approx("events", _QUANTILE_PROBABILITIES, accuracy).alias(
            "quantiles"
        ),
    )
    return quantiles_df.select(
        "*", F.posexplode(F.lit(list(PERCENTILES))).alias("n", "percent")
    ).select("subject", "percent", F.get("quantiles", "n").alias("events"))


def count_long_tail_items(events_df: DataFrame, max_events: int = 50) -> DataFrame:
    """Count the items with exactly 1, 2, ... `max_events` events."""
    item_counts_df = events_df.filter("itemid IS NOT NULL").groupBy("itemid").count()
    return (
        item_counts_df.filter(F.col("count") <= max_events)
        .groupBy(F.col("count").alias("events"))
        .agg(F.count("*").alias("item_count"))
    )


def _compute_density_stats(
    df: DataFrame, count_distinct: Callable[[str], Column], pair_count: Column
) -> DataFrame:
    counts_df = df.agg(
        count_distinct("visitorid").alias("user_count"),
        count_distinct("itemid").alias("item_count"),
        pair_count.alias("pair_count"),
    )
    possible_pairs = F.col("user_count").cast("double") * F.col("item_count")
    return counts_df.withColumns(
        {
            "possible_pairs": possible_pairs,
            "density": F.try_divide("pair_count", possible_pairs),
        }
    )


def _has_user_and_item() -> Column:
    return F.isnotnull("visitorid") & F.isnotnull("itemid")


def measure_density(raw_events_df: DataFrame) -> DataFrame:
    """Compute exact user, item and pair counts, and the density of the user-item matrix."""
    pairs_df = raw_events_df.select("visitorid", "itemid").distinct()
    stats_df = _compute_density_stats(
        pairs_df, F.count_distinct, F.count_if(_has_user_and_item())
    )
    return stats_df.withColumn("sparsity", 1 - F.col("density"))


def estimate_density(raw_events_df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate density in one scan, shuffling only HLL sketches; 15 bits give about 0.6% error."""

    def estimate_distinct(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision_bits))

    pair_hash = F.when(_has_user_and_item(), F.xxhash64("visitorid", "itemid"))
    return _compute_density_stats(
        raw_events_df, estimate_distinct, estimate_distinct(pair_hash)
    ).drop("possible_pairs")
