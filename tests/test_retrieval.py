"""Tests for top-k vector retrieval against brute-force scoring of every user-item pair."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from shelfrank.kernels.scoring import RankingConfig
from shelfrank.operators import retrieval
from shelfrank.operators.frames import create_local_df
from shelfrank.operators.retrieval import VectorTable, top_unseen
from tests.support import collect_ranked_lists, rows_of


def to_dataframes(spark, users, items, seen):
    def to_vector_table(side, matrix):
        schema = f"{side}_id bigint, vector array<float>"
        return VectorTable(
            create_local_df(spark, enumerate(matrix.tolist()), schema), len(matrix)
        )

    seen_df = create_local_df(
        spark, np.argwhere(seen).tolist(), "user_id bigint, item_id bigint"
    )
    return to_vector_table("user", users), to_vector_table("item", items), seen_df


def brute_force_recommendations(scores, seen, k):
    rankings = enumerate(np.argsort(-scores, axis=1, kind="stable"))
    top_items = {
        user: ranking[~seen[user, ranking]][:k].tolist() for user, ranking in rankings
    }
    return {user: items for user, items in top_items.items() if items}


@pytest.mark.parametrize(
    ("block_vectors", "k"), [(100_000, 10), (1500, 10), (100_000, 2100)]
)
def test_top_k_is_exact_with_ties_and_dense_histories(
    spark, monkeypatch, block_vectors, k
):
    monkeypatch.setattr("shelfrank.operators.retrieval.BLOCK_VECTORS", block_vectors)
    rng = np.random.default_rng(6)
    users = rng.integers(-2, 3, (3000 // k + 4, 4))
    items = rng.integers(-2, 3, (4500, 4))
    seen = rng.random((len(users), len(items))) < 0.01
    users[0], seen[1], seen[2, 3:] = 0, True, True

    result_df = top_unseen(*to_dataframes(spark, users, items, seen), RankingConfig(k))
    assert collect_ranked_lists(result_df) == brute_force_recommendations(
        users @ items.T, seen, k
    )


def test_pruning_low_norm_items_preserves_results(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.kernels.scoring._ITEMS_PER_STEP", 64)
    rng = np.random.default_rng(8)
    users = rng.integers(-3, 4, (300, 4))
    items = rng.integers(-3, 4, (3000, 4)) * rng.zipf(1.8, (3000, 1)).clip(max=1000)
    seen = rng.random((len(users), len(items))) < 0.05
    result_df = top_unseen(*to_dataframes(spark, users, items, seen), RankingConfig(5))
    assert collect_ranked_lists(result_df) == brute_force_recommendations(
        users @ items.T, seen, 5
    )


@pytest.mark.parametrize("rounded", [False, True])
def test_users_are_routed_only_to_candidate_blocks(spark, monkeypatch, rounded):
    score_tiles = retrieval.score_tiles
    routed_counts = []

    def spy_score_tiles(routed_users_df, *args, **kwargs):
        # Count now, because the backing table is released as soon as scoring finishes.
        routed_counts.append(routed_users_df.count())
        return score_tiles(routed_users_df, *args, **kwargs)

    monkeypatch.setattr(retrieval, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(retrieval, "score_tiles", spy_score_tiles)
    rng = np.random.default_rng(10)
    users = rng.integers(-3, 4, (500, 4))
    items = rng.integers(-3, 4, (2000, 4)) * rng.zipf(1.8, (2000, 1)).clip(max=1000)
    seen = rng.random((len(users), len(items))) < 0.01
    norms = np.linalg.norm(items, axis=1)
    users[0], seen[1:4] = 0, norms > np.median(norms)

    result_df = top_unseen(
        *to_dataframes(spark, users, items, seen), RankingConfig(50, rounded=rounded)
    )
    assert collect_ranked_lists(result_df) == brute_force_recommendations(
        users @ items.T, seen, 50
    )
    first_pass_count, second_pass_count = routed_counts
    assert first_pass_count == len(users) and 200 < second_pass_count < 2 * len(users)


def test_later_blocks_are_scored_in_batches_and_return_only_top_k_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(retrieval, "BLOCK_VECTORS", 20)
    monkeypatch.setattr(retrieval, "_WAVE_TILES", 1)
    for name in ("score_tiles", "_best"):
        monkeypatch.setattr(retrieval, name, Mock(wraps=getattr(retrieval, name)))
    rng = np.random.default_rng(11)
    users = rng.integers(-9, 10, (60, 6))
    items = rng.integers(-9, 10, (100, 6))
    seen = rng.random((len(users), len(items))) < 0.1

    result_df = top_unseen(*to_dataframes(spark, users, items, seen), RankingConfig(5))
    assert collect_ranked_lists(result_df) == brute_force_recommendations(
        users @ items.T, seen, 5
    )
    assert retrieval.score_tiles.call_count == 3
    assert retrieval._best.call_args.args[0].count() < 0.9 * 5 * 5 * len(users)


def test_search_stops_early_when_first_block_determines_top_k(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "BLOCK_VECTORS", 5)
    monkeypatch.setattr(retrieval, "score_tiles", Mock(wraps=retrieval.score_tiles))
    inputs = to_dataframes(
        spark, np.ones((2, 1)), np.arange(20)[:, None], np.zeros((2, 20), bool)
    )
    assert collect_ranked_lists(top_unseen(*inputs, RankingConfig(2))) == {
        0: [19, 18],
        1: [19, 18],
    }
    assert retrieval.score_tiles.call_count == 1
