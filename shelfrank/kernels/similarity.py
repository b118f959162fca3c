"""Compute one tile of a sparse item-item product, pruning to each item's top neighbours per batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import (
    concatenated_ranges,
    split_into_batches,
    millionths,
    find_run_starts,
    sort_table,
    to_matrix,
)

_PRODUCTS_PER_BATCH = 1 << 17
_MAX_CANDIDATES_COMPARED = 4096


class _ItemBlock:
    """A block of items indexed in id order, with its entries (sorted by user) and pair endpoints."""

    def __init__(self, tile: pa.Table, rows: np.ndarray, endpoints: np.ndarray) -> None:
        """Copy the given `rows` from the tile, one column at a time."""
        self.user, item_ids, self.weight = (
            _column_to_numpy(tile, name)[rows]
            for name in ("user_id", "item_id", "weight")
        )
        self.ids = np.union1d(item_ids, endpoints)
        self.item, self.end = np.searchsorted(self.ids, item_ids), np.searchsorted(
            self.ids, endpoints
        )
        self.by_giants = _get_heavy_user_weights(tile, self.ids)
        lower_bounds = np.abs(self.weight) * _column_to_numpy(tile, "assured")[rows]
        self.floor = np.zeros(len(self.ids))
        np.fmax.at(self.floor, self.item, millionths(lower_bounds))


def _column_to_numpy(tile: pa.Table, name: str) -> np.ndarray:
    """Convert a column to NumPy, filling nulls with zero so that ids aren't cast to float."""
    return tile[name].fill_null(pa.scalar(0).cast(tile[name].type)).to_numpy()


def _get_heavy_user_weights(tile: pa.Table, item_ids: np.ndarray) -> np.ndarray:
    """Return each item's ``vector`` as a matrix row, with zero where a heavy user hasn't seen it."""
    rows = np.flatnonzero(tile["vector"].is_valid().to_numpy())
    if not len(rows):
        return np.zeros((len(item_ids), 0))
    known_ids, first_idx = np.unique(
        _column_to_numpy(tile, "item_id")[rows], return_index=True
    )
    positions = np.searchsorted(known_ids, item_ids).clip(max=len(known_ids) - 1)
    vectors = to_matrix(tile["vector"].take(rows[first_idx]))
    return vectors[positions].clip(min=0) * (known_ids[positions] == item_ids)[:, None]


def _get_directed_pairs(
    tile: pa.Table, forward: np.ndarray, backward: np.ndarray
) -> list[np.ndarray]:
    """Return (item, neighbour, product) for the `forward` pairs, then reversed `backward` pairs."""
    if not forward.any() and not backward.any():
        return [np.arange(0), np.arange(0), np.zeros(0)]
    column_pairs = [
        ("item_id", "partner_id"),
        ("partner_id", "item_id"),
        ("weight", "weight"),
    ]
    return [
        np.r_[_column_to_numpy(tile, a)[forward], _column_to_numpy(tile, b)[backward]]
        for a, b in column_pairs
    ]


def tile_neighbors(tile: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield each item's neighbours from the opposite ``side`` of the tile, excluding self-pairs.

    A row with a ``user_id`` is an entry in that user's history. A row with a ``partner_id`` is an
    item pair from a short history, whose ``weight`` is a precomputed product. Any row may include
    its item's ``vector`` of heavy-user weights.

    A ``slice`` of a tile holds a subset of the users, so its sums are partial and are returned
    unpruned. Unsliced tiles drop sums below the item's weight times a user's ``assured`` weight.
    The output has one row per item, with its neighbours and their sums in array columns.
    """
    is_entry, has_weight = (
        tile[name].is_valid().to_numpy() for name in ("user_id", "weight")
    )
    entries, is_pair = np.flatnonzero(is_entry), has_weight & ~is_entry
    entries = entries[
        np.lexsort(
            [_column_to_numpy(tile, name)[entries] for name in ("item_id", "user_id")]
        )
    ]
    sides = _column_to_numpy(tile, "side")
    is_candidate = _column_to_numpy(tile, "offered")
    is_unsliced = not tile["slice"][0].is_valid
    for side in (-1, 0, 1):
        same_side = sides == side
        opposite_side = sides == -side
        candidate_entries = entries[(opposite_side & is_candidate)[entries]]
        *endpoints, pair_products = _get_directed_pairs(
            tile, is_pair & same_side, is_pair & opposite_side
        )
        if not len(pair_products) and not (
            len(candidate_entries) and same_side[entries].any()
        ):
            continue
        candidates = _ItemBlock(tile, candidate_entries, endpoints.pop())
        items = _ItemBlock(tile, entries[same_side[entries]], endpoints.pop())
        for row, column, sums in _sparse_matmul(items, candidates, pair_products):
            heavy_sums = np.einsum(
                "cg,cg->c", items.by_giants[row], candidates.by_giants[column]
            )
            if is_unsliced:
                keys = millionths(sums + heavy_sums)
                top_idx = np.flatnonzero(keys >= items.floor[row])
                top_idx = top_idx[
                    _approx_top_k_mask(row[top_idx], keys[top_idx], k + 1)
                ]
                row, column, sums, heavy_sums = (
                    row[top_idx],
                    column[top_idx],
                    sums[top_idx],
                    heavy_sums[top_idx],
                )
            item_ids, neighbor_ids = items.ids[row], candidates.ids[column]
            not_self = item_ids != neighbor_ids
            starts = find_run_starts(item_ids[not_self])
            to_list_array = partial(
                pa.ListArray.from_arrays, np.append(starts, np.count_nonzero(not_self))
            )
            arrays = [
                item_ids[not_self][starts],
                *(to_list_array(v[not_self]) for v in (neighbor_ids, sums, heavy_sums)),
            ]
            yield pa.table(
                arrays, ["item_id", "neighbor_id", "similarity", "by_giants"]
            )


def _sparse_matmul(
    items: _ItemBlock, candidates: _ItemBlock, pair_products: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sum weight products over shared users, yielding batches sorted by row and column.

    The precomputed `pair_products` are added in a deterministic order, regardless of shuffle order.
    """
    match_starts = np.searchsorted(candidates.user, items.user, "left")
    match_counts = np.searchsorted(candidates.user, items.user, "right") - match_starts

    def compute_row_offsets(
        rows: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        return np.r_[0, np.bincount(rows, counts, len(items.ids)).cumsum()]

    entry_order = np.argsort(items.item, kind="stable")
    pair_order = np.lexsort((pair_products, items.end))
    entry_offsets = compute_row_offsets(items.item)
    pair_offsets = compute_row_offsets(items.end)
    product_offsets = (compute_row_offsets(items.item, match_counts) + pair_offsets)[
        :-1
    ]
    for low, high in pairwise(
        [*find_run_starts(product_offsets // _PRODUCTS_PER_BATCH), len(items.ids)]
    ):
        entry_idx = entry_order[entry_offsets[low] : entry_offsets[high]]
        pair_idx = pair_order[pair_offsets[low] : pair_offsets[high]]
        counts = match_counts[entry_idx]
        match_idx = concatenated_ranges(match_starts[entry_idx], counts)
        cell_keys = (
            np.repeat(items.item[entry_idx] << 32, counts) | candidates.item[match_idx]
        )
        products = (
            np.repeat(items.weight[entry_idx], counts) * candidates.weight[match_idx]
        )
        cell_keys = np.append(
            cell_keys, items.end[pair_idx] << 32 | candidates.end[pair_idx]
        )
        products = np.append(products, pair_products[pair_idx])
        order = np.argsort(cell_keys, kind="stable")
        starts = find_run_starts(cell_keys[order])
        cell_keys = cell_keys[order[starts]]
        yield cell_keys >> 32, cell_keys & 0xFFFFFFFF, np.add.reduceat(
            products[order], starts
        )


def _approx_top_k_mask(row: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting at least each row's `k` highest values, with ties to the earlier cell.

    Rows with only slightly more than `k` cells are kept whole, as pruning them isn't worth the cost.
    """
    mask = np.ones(len(values), dtype=bool)
    offsets = np.r_[find_run_starts(row), len(values)]
    for row_idx in np.flatnonzero(np.diff(offsets) > 1.25 * k):
        cells = slice(offsets[row_idx], offsets[row_idx + 1])
        threshold = np.partition(values[cells], -k)[-k]
        row_mask = values[cells] > threshold
        row_mask[
            np.flatnonzero(values[cells] == threshold)[: k - np.count_nonzero(row_mask)]
        ] = True
        mask[cells] = row_mask
    return mask


def giants_similarity(items: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
    """Score vectors of heavy-user weights (a `Scorer`). A negative entry means "not seen"."""
    shares_heavy_user = np.float32(items >= 0) @ np.float32(neighbors >= 0).T > 0
    return np.where(
        shares_heavy_user, np.dot(items.clip(min=0), neighbors.clip(min=0).T), -np.inf
    )


def undominated(block: pa.Table, k: int) -> Iterator[pa.Table]:
    """Drop items dominated by `k` others with a smaller id and an elementwise >= vector."""
    items = sort_table(block.select(["item_id", "vector"]), "item_id")
    dimensions = to_matrix(items["vector"]).T
    kept_idx = np.arange(0)
    for batch in split_into_batches(np.arange(len(items)), 64):
        candidate_idx = kept_idx[-_MAX_CANDIDATES_COMPARED:]
        dominates = np.all(
            [values[candidate_idx] >= values[batch, None] for values in dimensions],
            axis=0,
        )
        kept_idx = np.append(kept_idx, batch[dominates.sum(axis=1) < k])
    yield items.take(kept_idx)
