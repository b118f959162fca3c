"""Tests for ranking and business metrics."""

from __future__ import annotations

import math

import pytest

from shelfrank.evaluation.metrics import (
    METRICS,
    compare_recommendations,
    build_split_ground_truth,
    compute_user_metrics,
)
from shelfrank.operators.frames import create_local_df
from shelfrank.preparation.splits import Splits, filter_to_train_users
from tests.support import rows_of

LABELLED_SCHEMA = (
    "user_id bigint, item_id bigint, score bigint, value double, split string"
)
RANK_2_DISCOUNT = 1 / math.log2(3)


def to_recommendations_df(spark, items_by_user):
    rows = [
        (user, rank, item)
        for user in items_by_user
        for rank, item in enumerate(items_by_user[user], 1)
    ]
    return create_local_df(spark, rows, "user_id bigint, rank int, item_id bigint")


@pytest.mark.parametrize(
    ("listed", "relevant", "k", "expected"),
    [
        pytest.param([1, 2, 3], [1, 2], 3, (2 / 3, 1, 1, 1, 3), id="ideal order"),
        pytest.param(
            [1, 9, 2],
            [1, 2],
            3,
            (2 / 3, 1, 1.5 / (1 + RANK_2_DISCOUNT), 1, 3),
            id="late hit",
        ),
        pytest.param(
            [9, 4],
            [4],
            10,
            (0.1, 1, RANK_2_DISCOUNT, 1, 4),
            id="short list divides by k",
        ),
        pytest.param(
            [1, 2], [1, 2, 3, 4], 2, (1, 0.5, 1, 1, 3), id="more relevant than k"
        ),
        pytest.param([1, 2, 3], [3], 2, (0, 0, 0, 0, 0), id="hit beyond k"),
        pytest.param([], [3], 2, (0, 0, 0, 0, 0), id="no list"),
    ],
)
def test_per_user_precision_recall_ndcg_hit_rate_and_revenue(
    spark, listed, relevant, k, expected
):
    test_df = create_local_df(
        spark, [(1, item, 3, float(item), "test") for item in relevant], LABELLED_SCHEMA
    )
    metrics_df = compute_user_metrics(
        to_recommendations_df(spark, {1: listed}),
        build_split_ground_truth(Splits(test_df, 9), "test"),
        k,
    )
    (actual,) = rows_of(
        metrics_df.select("precision", "recall", "ndcg", "hit_rate", "revenue")
    )
    assert actual == pytest.approx(expected)


def test_summary_counts_only_train_users_with_relevant_items(spark):
    train_rows = [
        (user, item, 1, 1.0, "train")
        for user, item in [(1, 10), (2, 20), (3, 30), (5, 40)]
    ]
    test_rows = [
        (1, 10, 3, 5.0),
        (1, 20, 2, 2.0),
        (2, 30, 4, None),
        (4, 50, 3, 1.0),
        (5, 10, 3, 5.0),
    ]
    labelled_df = create_local_df(
        spark, train_rows + [(*row, "test") for row in test_rows], LABELLED_SCHEMA
    )
    splits = filter_to_train_users(labelled_df)
    recommendations_df = to_recommendations_df(
        spark, {1: [10, 99], 2: [99, 30], 3: [20], 4: [50]}
    )

    ground_truth = build_split_ground_truth(splits, "test", "val")
    summary_df = compare_recommendations(
        {"m": recommendations_df}, ground_truth, splits.catalog_size, k=2
    )
    test_metrics, val_metrics = (
        row[1:] for row in rows_of(summary_df.select("truth", "users", *METRICS))
    )
    assert test_metrics == pytest.approx(
        (3, 1 / 3, 2 / 3, (1 + RANK_2_DISCOUNT) / 3, 2 / 3, 3 / 4, 5.0)
    )
    assert val_metrics == (0,) * 7
