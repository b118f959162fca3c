"""Top-k scoring of unseen items for one block of users against one block of items."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    columns,
    split_into_batches,
    millionths,
    sort_table,
    to_matrix,
)

_USERS_PER_BATCH = 256
_ITEMS_PER_STEP = 2048

# Maps user vectors and item vectors to a users-by-items score matrix.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Sorted row indices, sorted column indices, and the corresponding score matrix.
ScoredBlock = tuple[np.ndarray, np.ndarray, np.ndarray]
# Scores user vectors against its items in batches; the first batch must cover all rows. It also
# receives per-user score thresholds, which are raised in place between batches. Cells below
# their threshold may be skipped or scored as -inf.
Pruner = Callable[[np.ndarray, np.ndarray], Iterator[ScoredBlock]]
# Builds a pruner from all user vectors and item vectors of a tile.
PrunerFactory = Callable[[np.ndarray, np.ndarray], Pruner]


def dot_product(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Score all user-item pairs by dot product, as used by factor models."""
    return np.matmul(users, items.T, dtype=np.float64)


class RankingConfig(NamedTuple):
    """Number of items per user, scoring function, and whether to compare scores at six decimals.

    If `sieve` is set and the items span multiple batches, its pruner is used instead of `scorer`.
    """

    k: int
    scorer: Scorer = dot_product
    rounded: bool = False
    sieve: PrunerFactory | None = None


class ItemBatch(NamedTuple):
    """Sorted item indices, their vectors, and an upper bound on the vectors' norms."""

    columns: np.ndarray
    vectors: np.ndarray
    longest: float


def norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm, slightly inflated so bounds hold despite rounding error."""
    return np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-9)


def batch_by_descending_norm(items: np.ndarray, batch_size: int) -> list[ItemBatch]:
    """Split the items into batches of `batch_size`, largest norms first."""
    norms = norm_upper_bounds(items)
    batches = map(
        np.sort, split_into_batches(np.argsort(-norms, kind="stable"), batch_size)
    )
    return [ItemBatch(batch, items[batch], norms[batch].max()) for batch in batches]


class Tile:
    """A tile's user rows, item rows and seen pairs (rows with a null vector), sorted by id.

    A user row may include a ``floor``, the minimum score an item needs to be returned.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.users = sort_table(rows.filter(pc.is_null(rows["item_id"])), "user_id")
        self.items = sort_table(rows.filter(pc.is_null(rows["user_id"])), "item_id")
        self._user_ids = self.users["user_id"].to_numpy()
        self._item_ids = self.items["item_id"].to_numpy()
        seen_pairs = sort_table(rows.filter(pc.is_null(rows["vector"])), "user_id")
        seen_user, seen_item = columns(seen_pairs, "user_id", "item_id")
        in_tile = np.isin(seen_user, self._user_ids) & np.isin(
            seen_item, self._item_ids
        )
        self.seen_row = np.searchsorted(self._user_ids, seen_user[in_tile])
        self.seen_column = np.searchsorted(self._item_ids, seen_item[in_tile])
        has_floors = "floor" in rows.column_names
        self.floors = (
            self.users["floor"].fill_null(-np.inf).to_numpy() if has_floors else None
        )

    def lists(self, row, rank, column, score) -> pa.Table:
        """Build a recommendations table, mapping row and column indices to user and item ids."""
        arrays = [
            self._user_ids[row],
            rank.astype(np.int32),
            self._item_ids[column],
            score,
        ]
        return pa.table(arrays, ["user_id", "rank", "item_id", "score"])


def tile_top_items(rows: pa.Table, ranking: RankingConfig) -> Iterator[pa.Table]:
    """Yield the top-k unseen items for each user in a `Tile`."""
    tile = Tile(rows)
    if len(tile.users) and len(tile.items):
        users = to_matrix(tile.users["vector"])
        items = to_matrix(tile.items["vector"])
        for cells in search(
            users, items, tile.seen_row, tile.seen_column, tile.floors, ranking
        ):
            yield tile.lists(*cells)


def search(
    users: np.ndarray,
    items: np.ndarray,
    seen_row: np.ndarray,
    seen_column: np.ndarray,
    min_scores: np.ndarray | None,
    ranking: RankingConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top-k (row, rank, column, score) per user batch. `seen_row` must be sorted."""
    if ranking.sieve and len(items) > _ITEMS_PER_STEP:
        pruner = ranking.sieve(users, items)
    else:
        item_batches = batch_by_descending_norm(items, _ITEMS_PER_STEP)
        pruner = partial(_prune_by_norm, steps=item_batches, ranking=ranking)
    batch_size = _USERS_PER_BATCH * max(1, _ITEMS_PER_STEP // len(items))
    for start in range(0, len(users), batch_size):
        end = start + batch_size
        seen_slice = slice(*np.searchsorted(seen_row, [start, end]))
        seen = seen_row[seen_slice] - start, seen_column[seen_slice]
        batch_min_scores = None if min_scores is None else min_scores[start:end]
        row, *cells = _top_k_unseen_cells(
            users[start:end], pruner, seen, batch_min_scores, ranking
        )
        yield start + row, *cells


def top_k_per_row(
    row: np.ndarray, column: np.ndarray, key: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's `k` highest keys, with ties to the lower column."""
    order = np.lexsort((column, -key, row))
    rank = np.arange(len(row)) - np.searchsorted(row[order], row[order]) + 1
    return order[rank <= k], rank[rank <= k]


def _prune_by_norm(
    users: np.ndarray, floor: np.ndarray, steps: list[ItemBatch], ranking: RankingConfig
) -> Iterator[ScoredBlock]:
    """Score item batches in order, pruning dot products with the Cauchy-Schwarz bound.

    A user is skipped once their norm times the batch's largest item norm falls below `floor`.
    """
    sort_key = millionths if ranking.rounded else np.asarray
    active = np.arange(len(users))
    user_norms = norm_upper_bounds(users)
    for batch_idx, batch in enumerate(steps):
        if batch_idx and ranking.scorer is dot_product:
            active = np.flatnonzero(sort_key(user_norms * batch.longest) >= floor)
            if not len(active):
                break
        yield active, batch.columns, ranking.scorer(users[active], batch.vectors)


def _top_k_unseen_cells(
    users: np.ndarray,
    pruner: Pruner,
    seen: tuple[np.ndarray, ...],
    min_scores: np.ndarray | None,
    ranking: RankingConfig,
) -> tuple[np.ndarray, ...]:
    """Return (row, rank, column, score) of each row's top-k unseen cells.

    Items are scored in batches of a few thousand, and only those that reach a user's current k-th
    best score are merged into the result. Ties go to the lower column.
    """
    k = ranking.k
    sort_key = millionths if ranking.rounded else np.asarray
    row = np.empty(0, np.int64)
    column = np.empty(0, np.int64)
    score = np.empty(0)
    floor = np.full(len(users), -np.inf)
    for batch_idx, (active, items, scores) in enumerate(pruner(users, floor)):
        in_batch = np.isin(seen[0], active) & np.isin(seen[1], items)
        seen_cells = np.searchsorted(active, seen[0][in_batch]), np.searchsorted(
            items, seen[1][in_batch]
        )
        scores[seen_cells] = -np.inf
        keys = sort_key(scores)
        if batch_idx == 0:
            lower_bound = _top_k_lower_bound(keys, k)
            floor[:] = (
                lower_bound
                if min_scores is None
                else np.maximum(lower_bound, sort_key(min_scores))
            )
        candidates = _find_cells_reaching_threshold(keys, floor[active], k)
        row = np.r_[row, active[candidates[0]]]
        column = np.r_[column, items[candidates[1]]]
        score = np.r_[score, scores[candidates]]

        top_idx, rank = top_k_per_row(row, column, sort_key(score), k)
        row = row[top_idx]
        column = column[top_idx]
        score = score[top_idx]
        floor[row[rank == k]] = sort_key(score[rank == k])
    return row, rank, column, score


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a finite, near-tight lower bound on each row's `k` highest finite scores.

    The bound is the k-th highest of the maxima over groups of columns, which avoids sorting.
    """
    num_rows, num_cols = scores.shape
    floor = np.full(num_rows, np.finfo(scores.dtype).min)
    num_groups = min(max(256, 4 * k), num_cols)
    if num_groups < k:
        return floor
    maxima = (
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.maximum(floor, np.partition(maxima, -k, axis=1)[:, -k])


def _find_cells_reaching_threshold(
    scores: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices, in row-major order, of top-k candidates at or above `floor`.

    A cell equal to its row's threshold can be dropped if `k` earlier cells also reach it.
    """
    is_candidate = scores >= floor[:, None]
    if np.count_nonzero(is_candidate) > 4 * k * len(scores):
        in_first_k = is_candidate.cumsum(axis=1, dtype=np.int32) <= k
        is_candidate = (is_candidate & in_first_k) | (scores > floor[:, None])
    return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
