"""Aggregate events into interactions: one scored row per user-item pair."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import event_weight
from shelfrank.operators.joins import hash_lookup_join, spread
from shelfrank.preparation.events import filter_valid_events
from shelfrank.sources.scratch import stage

USER_ITEM_KEY = ("user_id", "item_id")
INTERACTION_COLUMNS = (*USER_ITEM_KEY, "score", "value", "timestamp")

# A scoring strategy aggregates a user-item pair's event weights into a single score.
ScoringStrategy = Callable[[Column], Column]

SCORING_STRATEGIES: Mapping[str, ScoringStrategy] = {
    "weighted": F.sum,
    "doubled": lambda weight: 2 * F.sum(weight),
    "strongest": F.max,
}


def build_interactions(
    consolidated_events: DataFrame, strategy: ScoringStrategy = F.sum
) -> DataFrame:
    """Score each user-item pair, keeping its earliest non-null value and latest timestamp."""
    return _aggregate_pairs(consolidated_events, {"score": strategy}).select(
        *INTERACTION_COLUMNS
    )


def compare_strategies(
    consolidated_events: DataFrame,
    strategies: Mapping[str, ScoringStrategy] = SCORING_STRATEGIES,
) -> DataFrame:
    """Compute the interactions for each named scoring strategy in a single aggregation."""
    scores = _aggregate_pairs(consolidated_events, strategies)
    unpivoted = scores.unpivot(
        [*USER_ITEM_KEY, "value", "timestamp"], list(strategies), "strategy", "score"
    )
    return unpivoted.select("strategy", *INTERACTION_COLUMNS)


def _aggregate_pairs(
    consolidated_events: DataFrame, strategies: Mapping[str, ScoringStrategy]
) -> DataFrame:
    weight = event_weight(F.col("event")).cast("long")
    return (
        spread(consolidated_events, *USER_ITEM_KEY)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            *(strategy(weight).alias(name) for name, strategy in strategies.items()),
            F.min_by("value", F.when(F.isnotnull("value"), F.col("timestamp"))).alias(
                "value"
            ),
            F.max("timestamp").alias("timestamp"),
        )
    )


class InteractionBuilder(Transformer):
    """Spark ML ``Pipeline`` stage that wraps `build_interactions`."""

    def __init__(self, strategy: ScoringStrategy = F.sum) -> None:
        super().__init__()
        self.strategy = strategy

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_interactions(dataset, self.strategy)


def aggregate_pair_totals(raw_events: DataFrame) -> DataFrame:
    """Aggregate valid events into a total weight and latest timestamp per user-item pair.

    Supports streaming DataFrames.
    """
    return (
        filter_valid_events(raw_events)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum(event_weight(F.col("event"))).alias("score"),
            F.max("timestamp").alias("timestamp"),
        )
    )


def join_pair_prices(pair_totals: DataFrame, prices: DataFrame) -> DataFrame:
    """Join the output of `aggregate_pair_totals` with prices, dropping unpriced items.

    Equivalent to running `build_interactions` on the consolidated events, but joins one row per
    pair instead of one per event.
    """
    return hash_lookup_join(pair_totals, prices, "item_id").select(*INTERACTION_COLUMNS)


def compute_upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` with the `existing` interactions and return only the affected pairs."""
    matched = existing.join(updates, list(USER_ITEM_KEY), "left_semi").withColumn(
        "value", F.lit(None)
    )
    return (
        updates.unionByName(matched)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum("score").alias("score"),
            F.max("value").alias("value"),
            F.max("timestamp").alias("timestamp"),
        )
    )


def label_upsert_outcomes(
    before_df: DataFrame, upsert_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Add ``outcome`` (inserted, updated or unchanged) to the post-upsert rows in `after_df`."""
    join_keys = list(USER_ITEM_KEY)
    updated = before_df.join(upsert_df, join_keys, "left_semi").selectExpr(
        *join_keys, "'updated' AS outcome"
    )
    outcomes = (
        upsert_df.select(*join_keys)
        .join(updated, join_keys, "left")
        .fillna("inserted", "outcome")
    )
    return after_df.join(stage(outcomes).rows, join_keys, "left").fillna(
        "unchanged", "outcome"
    )


def log_scale_scores(interactions: DataFrame) -> DataFrame:
    """Replace ``score`` with ``ln(1 + score)`` so repeated page views can't dominate training."""
    return interactions.withColumn("score", F.log1p("score"))
