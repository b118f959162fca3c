"""Tests for memory usage when ranking one block of users."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import to_vectors
from shelfrank.kernels.votes import block_best_candidates


def test_block_is_ranked_without_copying_neighbor_lists():
    def make_neighbor_table(item_ids: np.ndarray) -> pa.Table:
        neighbor_ids = item_ids[:, None] + np.arange(50)
        arrays = [item_ids, to_vectors(neighbor_ids), to_vectors(neighbor_ids / 2)]
        return pa.table(arrays, ["item_id", "neighbor_id", "similarity"])

    history = pa.table(
        {"user_id": [1, 2, 2], "item_id": [0, 999, 1000], "x": [1.0, 1.0, 1.0]}
    )
    tables = [
        make_neighbor_table(np.arange(1000, 4000)),
        history,
        make_neighbor_table(np.arange(1000)),
    ]
    block = pa.concat_tables(tables, promote_options="default")
    bytes_before = pa.total_allocated_bytes()
    results = block_best_candidates(block, 1)
    top_candidates = next(results).to_pydict()
    assert (top_candidates["item_id"], top_candidates["score"]) == (
        [49, 1048],
        [24.5, 1048.0],
    )
    assert pa.total_allocated_bytes() - bytes_before < block.nbytes / 4
