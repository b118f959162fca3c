"""Tests for the rows that short user histories contribute to the item-item product tiles."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np

from shelfrank.models.itemknn import compute_bm25_weights
from shelfrank.operators.blocks import map_blocks
from shelfrank.operators.similarity import most_similar
from tests.support import assert_same_rows
from tests.test_item_neighbors import (
    LONG_HISTORY_LIMITS,
    to_train_df,
    patch_limits,
    brute_force_neighbors,
)


def measure_tile_rows(spark, monkeypatch, scores, limits):
    """Check the computed neighbors against brute force and return the tile input DataFrame."""
    map_blocks_spy = Mock(wraps=map_blocks)
    patch_limits(monkeypatch, limits | {"similarity.map_blocks": map_blocks_spy})
    neighbors_df = most_similar(compute_bm25_weights(to_train_df(spark, scores)), 3)
    assert_same_rows(neighbors_df.collect(), brute_force_neighbors(scores, 3))
    return map_blocks_spy.call_args.args[0]


def test_tiles_contain_each_pair_once_and_each_vector_once_per_item(spark, monkeypatch):
    scores = (
        np.random.default_rng(1).permuted(np.tile(np.arange(60) < 2, (500, 1)), axis=1)
        * 1
    )
    scores[0] = np.arange(60) < 40
    tile_rows = measure_tile_rows(
        spark, monkeypatch, scores, LONG_HISTORY_LIMITS
    ).collect()
    assert sum(row.weight is not None for row in tile_rows) == 499
    assert sum(row.vector is not None for row in tile_rows) == 40 * 3


def test_tile_skewed_by_duplicate_pairs_is_split_into_slices(spark, monkeypatch):
    scores = np.vstack([np.tile(np.arange(10) < 2, (400, 1)), np.eye(10, dtype=int)])
    tiles_df = measure_tile_rows(
        spark, monkeypatch, scores, {"similarity.TILE_ROWS": 40}
    )
    assert (
        max(row["count"] for row in tiles_df.groupBy("tile", "slice").count().collect())
        <= 80
    )
