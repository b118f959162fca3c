"""Ranking and business metrics for recommendation lists.

Recommendations are ``(user_id, rank, item_id)`` rows with 1-based ranks and no duplicate items
within a list. Any number of systems can be evaluated against any number of ground truth sets in a
single query plan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import EVENT_WEIGHTS, PURCHASE
from shelfrank.functions.numbers import ratio_or_zero
from shelfrank.models import Model
from shelfrank.operators.frames import create_local_df, union_with_label
from shelfrank.preparation.splits import Splits
from shelfrank.settings import DEFAULT_TOP_K
from shelfrank.sources.scratch import stage

METRICS = ("precision", "recall", "ndcg", "hit_rate", "coverage", "revenue")
# Reaching the purchase weight is a proxy for a purchase, although three views also reach it.
RELEVANCE_THRESHOLD = EVENT_WEIGHTS[PURCHASE]


@dataclass(frozen=True)
class GroundTruth:
    """One or more named ground truth sets, identified by the ``truth`` column."""

    pairs: DataFrame
    users: DataFrame
    user_counts: dict[str, int]

    def sizes(self) -> Column:
        """Return a generator column that emits one ``(truth, users)`` row per ground truth set."""
        size_structs = [
            F.struct(
                F.lit(name).alias("truth"), F.lit(count).cast("long").alias("users")
            )
            for name, count in self.user_counts.items()
        ]
        return F.inline(F.array(*size_structs))


def build_ground_truth(
    interactions_df: DataFrame, conditions: Mapping[str, Column]
) -> GroundTruth:
    """Build one ground truth set per named condition: the matching interactions and their users."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    relevant_df = interactions_df.filter(reduce(or_, conditions.values()))
    pairs_df = relevant_df.select(
        F.explode(F.array_compact(names)).alias("truth"), "user_id", "item_id", "value"
    )
    staged_users = stage(
        pairs_df.groupBy("truth", "user_id").agg(F.count("*").alias("relevant_count")),
        **{name: F.count_if(F.col("truth") == name) for name in conditions},
    )
    return GroundTruth(
        pairs_df,
        staged_users.rows,
        {name: staged_users.measured[name] for name in conditions},
    )


def is_relevant(split: str, threshold: int = RELEVANCE_THRESHOLD) -> Column:
    """Return a predicate matching interactions in `split` that score at least `threshold`."""
    return (F.col("split") == split) & (F.col("score") >= threshold)


def build_split_ground_truth(splits: Splits, *names: str) -> GroundTruth:
    """Build the ground truth for each named split using the default relevance threshold."""
    return build_ground_truth(splits.rows, {name: is_relevant(name) for name in names})


def evaluate_recommendations(
    recs_df: DataFrame,
    ground_truth: GroundTruth,
    k: int = DEFAULT_TOP_K,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for each evaluated user, grouped by ground truth set and `group_cols`.

    Precision divides by `k` even for shorter lists. Users without recommendations are omitted.
    """
    top_k_df = recs_df.filter(F.col("rank") <= k).select(
        *group_cols, "user_id", "rank", "item_id"
    )
    relevant_df = ground_truth.pairs.groupBy("user_id", "item_id").agg(
        F.collect_list(F.struct("truth", "value")).alias("truths")
    )
    # Fan out each recommendation to its user's ground truth sets only after its last shuffle.
    per_truth_df = top_k_df.join(relevant_df, ["user_id", "item_id"], "left").join(
        ground_truth.users, "user_id"
    )
    matches = F.filter("truths", lambda pair: pair["truth"] == F.col("truth"))
    matched_df = per_truth_df.withColumn("match", F.explode_outer(matches)).withColumns(
        {"hit": F.when(F.isnotnull("match"), True), "value": F.col("match.value")}
    )
    hits = F.count("hit")
    hit_rank = F.when(F.col("hit"), F.col("rank"))
    idcg_values = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    idcg = F.element_at(
        F.lit(idcg_values), F.least("relevant_count", F.lit(k)).cast("int")
    )
    dcg = F.coalesce(F.sum(1 / F.log2(hit_rank + 1)), F.lit(0.0))
    return matched_df.groupBy(*group_cols, "truth", "user_id", "relevant_count").agg(
        F.count("*").cast("int").alias("list_length"),
        hits.cast("int").alias("hits"),
        (hits / k).alias("precision"),
        (hits / F.col("relevant_count")).alias("recall"),
        F.least(dcg / idcg, F.lit(1.0)).alias("ndcg"),
        (hits > 0).cast("double").alias("hit_rate"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
        F.min(hit_rank).alias("first_hit"),
        F.collect_list("item_id").alias("item_ids"),
    )


def compute_user_metrics(
    recs_df: DataFrame, ground_truth: GroundTruth, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row per ground truth set and user; users without recommendations get zeros."""
    metrics_df = evaluate_recommendations(recs_df, ground_truth, k).drop(
        "first_hit", "item_ids"
    )
    return ground_truth.users.join(
        metrics_df, ground_truth.users.columns, "left"
    ).fillna(0)


def compare_systems(
    recs_df: DataFrame,
    systems_df: DataFrame,
    ground_truth: GroundTruth,
    catalog_size: int,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute ``users`` and all `METRICS` for each row of `systems_df` and each ground truth set.

    The columns of `systems_df` identify the system that produced each row of `recs_df`. Ranking
    metrics are averaged over all evaluated users, counting 0 for users without recommendations.
    Revenue is summed over those users. Coverage is the number of distinct items recommended to
    them, divided by `catalog_size`.
    """
    group_keys = [*systems_df.columns, "truth"]
    ranking_metrics = ("precision", "recall", "ndcg", "hit_rate")
    # Explode to one row per item for coverage. Count per-user metrics on the first row only.
    exploded_df = evaluate_recommendations(
        recs_df, ground_truth, k, systems_df.columns
    ).select("*", F.posexplode("item_ids").alias("position", "item_id"))
    is_first = F.col("position") == 0
    totals_df = exploded_df.groupBy(*group_keys).agg(
        F.count_if(is_first).alias("users_with_list"),
        *(
            F.sum(F.when(is_first, F.col(name))).alias(name)
            for name in (*ranking_metrics, "revenue")
        ),
        F.count_distinct("item_id").alias("items"),
    )
    return (
        systems_df.select("*", ground_truth.sizes())
        .join(totals_df, group_keys, "left")
        .fillna(0)
        .withColumns(
            {
                name: ratio_or_zero(F.col(name), F.col("users"))
                for name in ranking_metrics
            }
        )
        .withColumn("coverage", ratio_or_zero(F.col("items"), F.lit(catalog_size)))
        .select(*group_keys, "users", "users_with_list", *METRICS)
    )


def compare_recommendations(
    recs_by_model: Mapping[str, DataFrame],
    ground_truth: GroundTruth,
    catalog_size: int,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``(model, truth, users)`` and all `METRICS` for recommendations keyed by model name."""
    projected_recs = {
        name: df.select("user_id", "rank", "item_id")
        for name, df in recs_by_model.items()
    }
    models_df = create_local_df(
        ground_truth.users.sparkSession, zip(recs_by_model), "model string"
    )
    metrics_df = compare_systems(
        union_with_label("model", projected_recs),
        models_df,
        ground_truth,
        catalog_size,
        k,
    )
    return metrics_df.drop("users_with_list")


def evaluate_model(
    model: Model, splits: Splits, split: str = "test", k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row with ``users`` and all `METRICS`, recommending only for evaluated users."""
    ground_truth = build_split_ground_truth(splits, split)
    recs_by_model = {
        model.recommender.model_type: model.recommend(ground_truth.users, k)
    }
    return compare_recommendations(
        recs_by_model, ground_truth, splits.catalog_size, k
    ).select("users", *METRICS)
