"""The item-neighbour model against dense matrix arithmetic."""

from __future__ import annotations

import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels.similarity import tile_neighbors
from shelfrank.models import ItemKnn, itemknn
from shelfrank.operators.blocks import map_blocks
from shelfrank.operators.similarity import most_similar
from tests.support import assert_same_rows, get_final_plan, make_interactions, rows_of


def generate_score_matrix(crawled: int) -> np.ndarray:
    """Raw scores of 400 users for 120 items. Item 0 is hot, and users 0 and 1 are crawlers."""
    rng = np.random.default_rng(5)
    scores = rng.choice([0, 1, 3], size=(400, 120), p=[0.975, 0.02, 0.005])
    scores[::2, 0] = 1
    scores[0] = np.arange(120) < crawled
    scores[1, -crawled // 2 :] = 1
    return scores


def to_train_df(spark, scores):
    return make_interactions(
        spark, [(*map(int, at), int(scores[*at])) for at in np.argwhere(scores)]
    )


def top_k_per_row(values: np.ndarray, allowed: np.ndarray, k: int) -> list[tuple]:
    """``(row, column, value, rank)`` of each row's `k` best allowed cells."""
    cells = []
    for row, columns in enumerate(map(np.flatnonzero, allowed)):
        order = sorted(
            columns, key=lambda column: (-round(values[row, column], 6), column)
        )
        cells += [
            (row, int(c), float(values[row, c]), n + 1) for n, c in enumerate(order[:k])
        ]
    return cells


def brute_force_neighbors(scores: np.ndarray, k: int) -> list[tuple]:
    x, seen = np.log1p(scores), scores > 0
    idf = np.log(scores.shape[1]) - np.log(1 + seen.sum(axis=1, keepdims=True))
    length = x.sum(axis=0)
    weights = idf * x * 2.2 / (1.2 * (0.25 + 0.75 * length / length.mean()) + x)
    return top_k_per_row(weights.T @ weights, seen.T @ seen, k)


LONG_HISTORY_LIMITS = {"similarity.GIANT_HISTORY": 30}
SMALL_TILE_LIMITS = {"similarity.TILE_ROWS": 40}
SMALL_BLOCK_LIMITS = {"giants.BLOCK_VECTORS": 80, "retrieval.BLOCK_VECTORS": 50}


def patch_limits(monkeypatch, limits):
    for name, value in {"similarity._BLOCK_COUNTS": [3], **limits}.items():
        monkeypatch.setattr(f"shelfrank.operators.{name}", value)


@pytest.mark.parametrize(
    ("crawled", "k", "limits"),
    [
        pytest.param(90, 2, {}, id="positive weights"),
        pytest.param(119, 60, {}, id="zero weights tie"),
        pytest.param(
            120, 60, SMALL_TILE_LIMITS, id="negative weights, hot tiles sliced"
        ),
        pytest.param(90, 20, LONG_HISTORY_LIMITS, id="two giants"),
        pytest.param(
            119,
            40,
            LONG_HISTORY_LIMITS | {"similarity.MAX_GIANTS": 1},
            id="a giant of zero weight",
        ),
        pytest.param(
            120,
            30,
            LONG_HISTORY_LIMITS | SMALL_TILE_LIMITS | SMALL_BLOCK_LIMITS,
            id="giants and hot items",
        ),
    ],
)
def test_neighbors_are_exact(spark, monkeypatch, crawled, k, limits):
    patch_limits(monkeypatch, limits)
    scores = generate_score_matrix(crawled)
    found = most_similar(itemknn.compute_bm25_weights(to_train_df(spark, scores)), k)
    assert_same_rows(found.collect(), brute_force_neighbors(scores, k))


@pytest.mark.parametrize(
    ("crawlers", "recall", "limits"),
    [(2, 0.95, {}), (2, 0.6, {}), (12, 0.95, {"similarity.GIANT_HISTORY": 60})],
)
def test_approximate_neighbors_miss_few_pairs_and_misstate_none(
    spark, monkeypatch, crawlers, recall, limits
):
    patch_limits(monkeypatch, limits | {"similarity.FIRST_OFFERS": 20})
    scores = generate_score_matrix(90)
    scores[2:crawlers] = np.random.default_rng(6).random((crawlers - 2, 120)) < 0.8
    found = rows_of(
        itemknn.get_item_neighbors(ItemKnn(10, recall).fit(to_train_df(spark, scores)))
    )

    similarity = {row[:2]: row[2] for row in brute_force_neighbors(scores, 120)}
    assert [row[2] for row in found] == pytest.approx(
        [similarity[row[:2]] for row in found]
    )
    exact = {row[:2] for row in brute_force_neighbors(scores, 10)}
    assert len(exact & {row[:2] for row in found}) >= recall * len(exact)


@pytest.mark.parametrize("short_history", [1000, 4])
def test_lists_sum_the_votes_of_each_history(spark, monkeypatch, short_history):
    monkeypatch.setattr(itemknn, "SHORT_HISTORY", short_history)
    scores = generate_score_matrix(90)
    kept = np.zeros((120, 120), bool)
    similarity = np.zeros((120, 120))
    for item, neighbor, value, _ in brute_force_neighbors(scores, 7):
        kept[item, neighbor], similarity[item, neighbor] = True, value
    expected = top_k_per_row(
        np.log1p(scores) @ similarity, ((scores > 0) @ kept) & (scores == 0), 5
    )

    lists = ItemKnn(n_neighbors=7).fit(to_train_df(spark, scores)).recommend(k=5)
    assert_same_rows(
        lists.select("user_id", "item_id", "score", "rank").collect(), expected
    )


def test_neighbors_travel_once_per_block_of_users(spark, monkeypatch):
    model = ItemKnn(n_neighbors=7).fit(to_train_df(spark, generate_score_matrix(90)))
    users = model.table("users").filter("user_id % 3 = 0")
    monkeypatch.setattr(itemknn, "BLOCK_VOTES", 1000)
    monkeypatch.setattr(itemknn, "map_blocks", Mock(wraps=itemknn.map_blocks))
    in_blocks = model.recommend(users, 5).collect()
    rows, _, blocks, *_ = itemknn.map_blocks.call_args.args
    sent = rows_of(rows.filter("neighbor_id IS NOT NULL").select("block", "item_id"))
    assert blocks > 3 and len(sent) == len(set(sent))

    monkeypatch.setattr(itemknn, "SHORT_HISTORY", 0)
    assert_same_rows(in_blocks, model.recommend(users, 5).collect())


def test_the_sums_of_tiles_are_never_shuffled_as_single_pairs(spark, monkeypatch):
    patch_limits(monkeypatch, LONG_HISTORY_LIMITS)
    plan = get_final_plan(
        most_similar(
            itemknn.compute_bm25_weights(to_train_df(spark, generate_score_matrix(90))),
            5,
        )
    )
    assert not re.search(r"Exchange hashpartitioning\([^)]*neighbor_id", plan)
    assert "Exchange" not in plan[: plan.index("Generate inline")]


def test_a_long_history_does_not_fill_the_list_of_every_tile(spark, monkeypatch):
    tiles = Mock(wraps=map_blocks)
    patch_limits(
        monkeypatch, {"similarity._BLOCK_COUNTS": [6], "similarity.map_blocks": tiles}
    )
    scores = np.vstack(
        [np.arange(1, 121) * (np.arange(120) < 100), np.eye(120, dtype=int)]
    )
    found = most_similar(itemknn.compute_bm25_weights(to_train_df(spark, scores)), 3)
    assert_same_rows(found.collect(), brute_force_neighbors(scores, 3))
    sums = map_blocks(*tiles.call_args.args, **tiles.call_args.kwargs).collect()
    assert sum(len(row.neighbor_id) for row in sums) <= 100 * 4


def test_a_tile_is_multiplied_without_whole_copies_of_it():
    row = np.arange(50_000)
    constants = {
        "weight": 1.0,
        "offered": True,
        "assured": 0.0,
        "vector": [-1.0] * 8,
        "side": 0,
    }
    tile = pa.table(
        {
            "user_id": row // 2,
            "item_id": row % 100,
            "slice": pa.nulls(len(row), pa.int32()),
        }
        | {name: pa.repeat(value, len(row)) for name, value in constants.items()}
    )
    before = pa.total_allocated_bytes()
    results = tile_neighbors(tile, 5)
    assert next(results)["similarity"].to_pylist() == [[500.0]] * 100
    assert pa.total_allocated_bytes() - before < tile.nbytes / 4
