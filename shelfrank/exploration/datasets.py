"""Summary statistics for the prepared datasets: scored events and splits."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import EVENT_WEIGHTS
from shelfrank.functions.time import full_days_between
from shelfrank.operators.frames import create_local_df, union_with_label
from shelfrank.operators.joins import spread
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.preparation.splits import SPLITS

# Distinct user and item counts must both exceed this threshold for a dataset to be worth modelling.
MIN_DISTINCT_IDS = 1000


def _score_count_aggregates() -> dict[int, Column]:
    return {
        score: F.count_if(F.col("score") == score) for score in EVENT_WEIGHTS.values()
    }


def summarize_scored_events(
    scored_events: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Return a single row with the size, time range and score distribution of the scored events.

    Set `is_stored` to skip repartitioning: data read from storage is already evenly partitioned.
    """
    score_counts = _score_count_aggregates()
    return (scored_events if is_stored else spread(scored_events, *USER_ITEM_KEY)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        full_days_between(F.min("timestamp"), F.max("timestamp")).alias("span_days"),
        *(count.alias(f"score_{score}") for score, count in score_counts.items()),
        *(
            F.try_divide(100.0 * count, F.count("score")).alias(f"pct_{score}")
            for score, count in score_counts.items()
        ),
    )


def run_readiness_checks(scored_events: DataFrame) -> DataFrame:
    """Run pre-modelling data quality checks and return ``(check_name, observed, passed)`` rows."""
    null_count = sum(F.count_if(F.isnull(column)) for column in scored_events.columns)
    has_score = [
        (count > 0).cast("long") for count in _score_count_aggregates().values()
    ]
    has_invalid_score = (sum(_score_count_aggregates().values()) < F.count("*")).cast(
        "long"
    )
    non_positive_count = F.count_if(F.col("value") <= 0)
    user_count = F.count_distinct("user_id")
    item_count = F.count_distinct("item_id")
    checks = {
        "no_nulls": (null_count, null_count == 0),
        "ordinal_scores": (
            sum(has_score) + has_invalid_score,
            (sum(has_score) == len(has_score)) & (has_invalid_score == 0),
        ),
        "positive_values": (non_positive_count, non_positive_count == 0),
        "enough_users": (user_count, user_count > MIN_DISTINCT_IDS),
        "enough_items": (item_count, item_count > MIN_DISTINCT_IDS),
    }
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            observed.alias("observed"),
            passed.alias("passed"),
        )
        for name, (observed, passed) in checks.items()
    ]
    return (
        spread(scored_events, *USER_ITEM_KEY)
        .agg(F.array(*check_structs).alias("checks"))
        .select(F.inline("checks"))
    )


def summarize_splits(dfs_by_stage: Mapping[str, DataFrame]) -> DataFrame:
    """Return the size, time range, and median and max score per preparation stage and split."""
    combined_df = union_with_label("stage", dfs_by_stage)
    keys = ["stage", "split"]
    distinct_counts = combined_df.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
    )
    # Integer scores have low cardinality, so the exact median needs little aggregation state.
    split_stats = combined_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.median("score").alias("median_score"),
        F.max("score").alias("max_score"),
    )
    count_cols = ["row_count", "user_count", "item_count"]
    return (
        create_local_df(
            combined_df.sparkSession,
            product(dfs_by_stage, SPLITS),
            "stage string, split string",
        )
        .join(distinct_counts, keys, "left")
        .join(split_stats, keys, "left")
        .fillna(0, count_cols)
        .select(
            *keys, *count_cols, "first_time", "last_time", "median_score", "max_score"
        )
    )


def count_users_by_splits(splits_df: DataFrame) -> DataFrame:
    """Count users and interactions for each combination of splits that a user can appear in."""
    flag_cols = [f"in_{split}" for split in SPLITS]
    per_user = splits_df.groupBy("user_id").agg(
        *(F.bool_or(F.col("split") == split).alias(f"in_{split}") for split in SPLITS),
        F.count("*").alias("rows"),
    )
    counts = per_user.groupBy(*flag_cols).agg(
        F.count("*").alias("user_count"), F.sum("rows").alias("interactions")
    )
    combinations = create_local_df(
        splits_df.sparkSession,
        filter(any, product((True, False), repeat=len(flag_cols))),
        ", ".join(f"{flag} boolean" for flag in flag_cols),
    )
    filled_counts = combinations.join(counts, flag_cols, "left").fillna(0)
    return filled_counts.withColumn("cold_start", F.col("in_test") & ~F.col("in_train"))


def find_cold_start_users(splits_df: DataFrame) -> DataFrame:
    """Return users in test but not in train, with their test row count and earliest timestamp."""
    test_by_user = splits_df.filter("split = 'test'").groupBy("user_id")
    train_users = splits_df.filter("split = 'train'").select("user_id").distinct()
    test_stats = test_by_user.agg(
        F.count("*").alias("test_rows"), F.min("timestamp").alias("first_time")
    )
    return test_stats.join(train_users, "user_id", "left_anti")
