"""Diagnostics for interpreting the metrics, such as relevance sensitivity and hit distribution."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.evaluation.metrics import (
    METRICS,
    RELEVANCE_THRESHOLD,
    compare_recommendations,
    compare_systems,
    build_ground_truth,
    is_relevant,
    evaluate_recommendations,
    build_split_ground_truth,
)
from shelfrank.functions.events import PURCHASE
from shelfrank.functions.numbers import ratio_or_zero
from shelfrank.models import Model
from shelfrank.operators.frames import create_local_df
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.preparation.splits import Splits
from shelfrank.settings import DEFAULT_TOP_K
from shelfrank.sources.scratch import stage

HOLDOUT_SPLITS = ("val", "test")

# Takes a DataFrame of users and k, and returns top-k recommendations, like `Model.recommend`.
RecommendFn = Callable[[DataFrame, int], DataFrame]


def collect_relevant_items(splits: Splits) -> DataFrame:
    """Collect validation and test ground truth into a sorted array per split and user, for export."""
    relevant_df = splits.rows.filter(is_relevant("val") | is_relevant("test"))
    return relevant_df.groupBy("split", "user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.count("*").alias("relevant_count"),
        F.sum("value").alias("relevant_value"),
    )


def compare_thresholds(
    models: Mapping[str, RecommendFn],
    splits: Splits,
    thresholds: Sequence[int] = (3, 2, 1),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Evaluate every model on both holdout splits at each relevance threshold."""
    cases = {
        f"{split}_{threshold}": (split, threshold)
        for split, threshold in product(HOLDOUT_SPLITS, thresholds)
    }
    ground_truth = build_ground_truth(
        splits.rows, {name: is_relevant(*case) for name, case in cases.items()}
    )
    recs_by_model = {
        name: recommend(ground_truth.users, k) for name, recommend in models.items()
    }
    labels_df = create_local_df(
        splits.rows.sparkSession,
        [(name, *case) for name, case in cases.items()],
        "truth string, split string, threshold int",
    )
    metrics_df = compare_recommendations(
        recs_by_model, ground_truth, splits.catalog_size, k
    ).join(labels_df, "truth")
    return metrics_df.select("model", "split", "threshold", "users", *METRICS)


def compare_purchase_proxy(
    recommend: RecommendFn, splits: Splits, events_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare test metrics with relevance defined by score versus by purchases in `events_df`."""
    purchases_df = (
        events_df.filter(F.col("event") == PURCHASE).select(*USER_ITEM_KEY).distinct()
    )
    test_df = splits.part("test").join(
        purchases_df.withColumn("bought", F.lit(True)), list(USER_ITEM_KEY), "left"
    )
    ground_truth = build_ground_truth(
        test_df,
        {
            "score_proxy": F.col("score") >= RELEVANCE_THRESHOLD,
            "purchase": F.col("bought"),
        },
    )
    pair_counts_df = ground_truth.users.groupBy("truth").agg(
        F.sum("relevant_count").alias("relevant_pairs")
    )
    return (
        compare_recommendations(
            {"model": recommend(ground_truth.users, k)},
            ground_truth,
            splits.catalog_size,
            k,
        )
        .join(pair_counts_df, "truth", "left")
        .fillna(0, "relevant_pairs")
        .select("truth", "relevant_pairs", "users", *METRICS)
    )


def compare_cold_start(
    model: Model,
    fallback: Model,
    labelled_df: DataFrame,
    catalog_size: int,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compare test metrics per user segment, with and without `fallback` filling empty lists.

    Standard evaluation covers only ``known`` users. `labelled_df` is the split data before k-core
    filtering, so this also covers users removed by that filter (``thinned``) and users with no
    training interactions (``new``).
    """
    train_counts_df = labelled_df.filter("split = 'train'").groupBy("user_id").count()
    users_df = train_counts_df.join(model.table("users"), "user_id", "left")
    relevant_df = stage(
        lookup_join(
            labelled_df.filter(is_relevant("test")), users_df, "user_id", "left"
        )
    ).rows
    is_known = F.isnotnull("history_length")
    is_new = F.isnull("count")
    ground_truth = build_ground_truth(
        relevant_df, {"known": is_known, "thinned": ~is_known & ~is_new, "new": is_new}
    )

    model_recs_df = stage(model.recommend(ground_truth.users, k)).rows
    fallback_recs_df = fallback.recommend(
        ground_truth.users.join(model_recs_df, "user_id", "left_anti"), k
    )
    recs_by_strategy = {
        "alone": model_recs_df,
        "with_fallback": model_recs_df.unionByName(fallback_recs_df),
    }
    metrics_df = compare_recommendations(
        recs_by_strategy, ground_truth, catalog_size, k
    )
    return metrics_df.withColumnsRenamed({"model": "serving", "truth": "segment"})


def summarize_first_hit_ranks(
    recommend: RecommendFn, splits: Splits, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count users with a hit and summarize the rank of their first hit, per holdout split."""
    ground_truth = build_split_ground_truth(splits, *HOLDOUT_SPLITS)
    first_hit = F.col("first_hit")
    hits_df = evaluate_recommendations(
        recommend(ground_truth.users, k), ground_truth, k
    ).filter(first_hit.isNotNull())
    hit_stats_df = hits_df.groupBy("truth").agg(
        F.count("*").alias("users_with_hit"),
        F.median(first_hit).alias("median_rank"),
        F.avg((first_hit <= 3).cast("double")).alias("top_share"),
        F.avg((first_hit > k - 3).cast("double")).alias("bottom_share"),
    )
    return (
        create_local_df(
            hit_stats_df.sparkSession,
            ground_truth.user_counts.items(),
            "truth string, users bigint",
        )
        .join(hit_stats_df, "truth", "left")
        .fillna(0, "users_with_hit")
        .select(
            F.col("truth").alias("split"),
            "users",
            "users_with_hit",
            ratio_or_zero(F.col("users_with_hit"), F.col("users")).alias("hit_share"),
            "median_rank",
            "top_share",
            "bottom_share",
        )
    )


def measure_popularity_bias(
    recs_df: DataFrame, ranking: DataFrame, catalog_size: int
) -> DataFrame:
    """Compute each popularity decile's share of the training score and of recommendation slots."""
    slots_df = recs_df.groupBy("item_id").agg(F.count("*").alias("slots"))
    decile = (
        F.call_function("div", 10 * (F.col("rank") - 1), F.lit(max(1, catalog_size)))
        + 1
    )
    deciles_df = (
        ranking.join(slots_df, "item_id", "left")
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("item_count"),
            F.sum("score").alias("score"),
            F.coalesce(F.sum("slots"), F.lit(0)).alias("slots"),
            (F.count("slots") / F.count("*")).alias("coverage"),
        )
    )
    staged_deciles = stage(deciles_df, score=F.sum("score"), slots=F.sum("slots"))

    def share_of_total(column: str) -> Column:
        return ratio_or_zero(F.col(column), F.lit(staged_deciles.measured[column] or 0))

    return staged_deciles.rows.select(
        "decile",
        "item_count",
        share_of_total("score").alias("train_share"),
        "slots",
        share_of_total("slots").alias("slot_share"),
        "coverage",
    )


def clean_external_recommendations(
    raw_recs_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the first `k` distinct items of the latest list for each recommender and user."""
    group_keys = ["recommender", "user_id"]
    deduplicated_df = (
        raw_recs_df.dropna(subset=["user_id", "slot", "item_id"])
        .groupBy(*group_keys, "list_id", "item_id")
        .agg(F.min("slot").alias("slot"))
    )
    top_k_df = top_k_per_group(
        deduplicated_df, group_keys, [F.desc("list_id"), "slot", "item_id"], k
    )
    is_latest = F.col("list_id") == F.max("list_id").over(
        Window.partitionBy(*group_keys)
    )
    return (
        top_k_df.withColumn("keep", is_latest)
        .filter("keep")
        .select(*group_keys, "rank", "item_id")
    )


def evaluate_external_recommendations(
    raw_recs_df: DataFrame, splits: Splits, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute test metrics for every external recommender in `raw_recs_df`."""
    ground_truth = build_split_ground_truth(splits, "test")
    recs_df = clean_external_recommendations(
        lookup_join(raw_recs_df, ground_truth.users, "user_id", "left_semi"), k
    )
    systems_df = raw_recs_df.select("recommender").distinct()
    return compare_systems(
        recs_df, systems_df, ground_truth, splits.catalog_size, k
    ).drop("truth")
