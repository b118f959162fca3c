"""Top-k candidates for one block of users, scored from the neighbours of the items they have seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    columns,
    concatenated_ranges,
    millionths,
    find_run_starts,
    sort_table,
)
from shelfrank.kernels.scoring import top_k_per_row

_VOTES_PER_BATCH = 1 << 15


class _ListColumnView:
    """Zero-copy view of a list column's flattened values, which account for most of a block's size."""

    def __init__(self, list_column: pa.ChunkedArray) -> None:
        self._chunks = [chunk.flatten().to_numpy() for chunk in list_column.chunks]
        self._starts = np.cumsum([0, *map(len, self._chunks[:-1])])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(positions, kind="stable")
        indices_by_chunk = np.split(
            order, np.searchsorted(positions[order], self._starts[1:])
        )
        values = np.empty(len(positions), self._chunks[0].dtype)
        for chunk, start, indices in zip(
            self._chunks, self._starts, indices_by_chunk, strict=True
        ):
            values[indices] = chunk[positions[indices] - start]
        return values


def block_best_candidates(block: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield each user's top-k unseen items from a block's history rows and per-item neighbour arrays."""
    history = sort_table(
        block.select(["user_id", "item_id", "x"]).drop_null(), "user_id", "item_id"
    )
    items_with_neighbors = pc.if_else(
        pc.is_valid(block["neighbor_id"]), block["item_id"], None
    )
    history = history.append_column(
        "at", pc.index_in(history["item_id"], items_with_neighbors)
    ).drop_null()
    if not len(history):
        return
    user_ids, item_ids, weights, list_idx = columns(
        history, "user_id", "item_id", "x", "at"
    )
    lengths = pc.list_value_length(block["neighbor_id"]).fill_null(0).to_numpy()
    offsets = (lengths.cumsum() - lengths)[list_idx]
    counts = lengths[list_idx]
    neighbor_ids = _ListColumnView(block["neighbor_id"])
    similarities = _ListColumnView(block["similarity"])

    user_starts = find_run_starts(user_ids)
    split_points = user_starts[
        find_run_starts(counts.cumsum()[user_starts] // _VOTES_PER_BATCH)[1:]
    ]
    for batch in np.split(np.arange(len(user_ids)), split_points):
        neighbor_idx = concatenated_ranges(offsets[batch], counts[batch])
        history_idx = batch.repeat(counts[batch])
        # Prepend a zero-weight vote for each history row's own item to mark that item as seen.
        users = user_ids[np.r_[batch, history_idx]]
        candidates = np.r_[item_ids[batch], neighbor_ids[neighbor_idx]]
        votes = np.r_[
            np.zeros(len(batch)), weights[history_idx] * similarities[neighbor_idx]
        ]
        order = np.lexsort((candidates, users))
        users = users[order]
        candidates = candidates[order]
        starts = np.flatnonzero(
            np.r_[True, (users[1:] != users[:-1]) | (candidates[1:] != candidates[:-1])]
        )
        is_unseen = order[starts] >= len(batch)
        users = users[starts[is_unseen]]
        candidates = candidates[starts[is_unseen]]
        scores = np.add.reduceat(votes[order], starts)[is_unseen]
        top_idx, rank = top_k_per_row(users, candidates, millionths(scores), k)
        arrays = [
            users[top_idx],
            rank.astype(np.int32),
            candidates[top_idx],
            scores[top_idx],
        ]
        yield pa.table(arrays, ["user_id", "rank", "item_id", "score"])
