"""Per-shard solver and cross-shard aggregation for one half-iteration of implicit ALS.

Rows are replicas. Besides the user and item vectors, there are three kinds: ``gram`` rows form one
side's Gram matrix (the sum of ``v @ v.T``), ``equations`` are one shard's partial normal equations
for an id that spans shards, and ``hot`` is their solution, which is replicated to every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    columns,
    from_bytes,
    split_into_batches,
    find_run_starts,
    sort_table,
    to_bytes,
)
from shelfrank.kernels.replicas import Shard, initialize_vectors

_CELLS_PER_BATCH = 1 << 20


class ALSConfig(NamedTuple):
    """ALS hyperparameters passed to each shard."""

    factors: int
    regularization: float
    alpha: float
    seed: int


def _build_replica_table(
    shards, kind: str, ids, vectors: np.ndarray, is_first=False
) -> pa.Table:
    return pa.table(
        {
            "shard": np.asarray(shards, np.int32),
            "kind": pa.repeat(kind, len(ids)),
            "id": np.asarray(ids, np.int64),
            "is_first": np.full(len(ids), is_first),
            "vector": to_bytes(vectors),
        }
    )


def _get_received_vectors(
    rows: pa.Table, kinds: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of the given kinds, sorted to be independent of shuffle order."""
    replicas = rows.select(["id", "vector"]).filter(
        pc.is_in(rows["kind"], pa.array(kinds))
    )
    replicas = sort_table(replicas, "id", "vector")
    vectors = (
        from_bytes(replicas["vector"])
        if len(replicas)
        else np.zeros((0, width), np.float32)
    )
    return replicas["id"].to_numpy(), vectors


def _sum_vectors_by_id(
    rows: pa.Table, kind: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = _get_received_vectors(rows, [kind], width)
    starts = find_run_starts(ids)
    return ids[starts], np.add.reduceat(vectors, starts, dtype=np.float64)


def _replicate_to_shards(
    shards: int, kind: str, ids: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    row, shard = np.divmod(np.arange(len(ids) * shards), shards)
    return _build_replica_table(shard, kind, ids[row], vectors[row])


def _solve_equal_size_batch(
    y: np.ndarray, weights: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``(diag(diagonal) + Y.T W Y) x = Y.T (1 + weights)`` for ids with equal row counts.

    Here ``W = diag(weights)``. With fewer rows than factors, the Woodbury identity reduces the
    size of the system to the row count.
    """
    count, width = y.shape[1:]
    weights = weights[:, :, None]
    if count >= width:
        matrices = np.diag(diagonal) + y.mT @ (weights * y)
        return np.linalg.solve(matrices, y.mT @ (1 + weights))[:, :, 0]
    scaled = (y / diagonal).mT
    matrices = np.eye(count) + weights * (y @ scaled)
    return (scaled @ np.linalg.solve(matrices, 1 + weights))[:, :, 0]


def solve_side(
    rows: pa.Table,
    side: str,
    other: str | None,
    objective: ALSConfig,
    shards: int,
    direct: bool,
) -> Iterator[pa.Table]:
    """Solve for a shard's vectors with the `other` side fixed, or initialize randomly if it's None.

    With `direct`, this shard's ``gram`` rows go to every shard and `add_across_shards` is skipped.
    """
    width = objective.factors
    examples = Shard(rows, objective.seed).examples
    key, partner, score, total_rows, target_shard = columns(
        examples, "id", "partner", "score", "rows", "wanted_by"
    )
    starts = find_run_starts(key)
    ids = key[starts]
    counts = np.diff(starts, append=len(key))
    totals = total_rows[starts]
    is_complete = counts == totals
    split_idx = np.flatnonzero(counts < totals)

    if other is None:
        vectors = initialize_vectors(ids, width, width**-0.5, objective.seed)
        equations = [
            np.column_stack([np.eye(width), vectors[idx]]) for idx in split_idx
        ]
    else:
        hot = _get_received_vectors(rows, ["hot"], width)[1].astype(np.float64)
        eigvals, eigvecs = np.linalg.eigh(
            _sum_vectors_by_id(rows, "gram", width)[1] + hot.T @ hot
        )
        eigvals = eigvals.clip(min=1e-9)
        fixed_ids, fixed_vectors = _get_received_vectors(rows, [other, "hot"], width)
        fixed_vectors = fixed_vectors @ eigvecs
        fixed_idx = np.searchsorted(fixed_ids, partner)
        weights = objective.alpha * score

        vectors, equations = np.zeros((len(ids), width), np.float32), []
        for count in np.unique(counts[is_complete]):
            group = np.flatnonzero(is_complete & (counts == count))
            diagonal = eigvals + objective.regularization * count
            for batch in split_into_batches(
                group, max(1, _CELLS_PER_BATCH // (count * width))
            ):
                span = starts[batch, None] + np.arange(count)
                vectors[batch] = (
                    _solve_equal_size_batch(
                        fixed_vectors[fixed_idx[span]], weights[span], diagonal
                    )
                    @ eigvecs.T
                )
        for idx in split_idx:
            span = slice(starts[idx], starts[idx] + counts[idx])
            y = fixed_vectors[fixed_idx[span]] @ eigvecs.T
            weight = weights[span, None]
            # Prorate the Gram and regularization terms so that they count once across all splits.
            prorated = (eigvals / totals[idx] + objective.regularization) * counts[idx]
            matrix = eigvecs * prorated @ eigvecs.T + y.T @ (weight * y)
            equations.append(np.hstack([matrix, y.T @ (1 + weight)]))

    id_idx = np.repeat(np.arange(len(ids)), counts)
    row, shard = np.divmod(
        np.unique((id_idx * shards + target_shard)[is_complete[id_idx]]), shards
    )
    yield _build_replica_table(
        shard, side, ids[row], vectors[row], np.diff(row, prepend=-1) > 0
    )
    solved = vectors[is_complete].astype(np.float64)
    gram_ids = np.arange(width)
    if direct:
        yield _replicate_to_shards(shards, "gram", gram_ids, solved.T @ solved)
    else:
        yield _build_replica_table(
            gram_ids % shards, "gram", gram_ids, solved.T @ solved
        )
    flat_equations = np.reshape(equations, (len(split_idx), width * (width + 1)))
    yield _build_replica_table(
        ids[split_idx] % shards, "equations", ids[split_idx], flat_equations
    )


def add_across_shards(
    rows: pa.Table, side: str, width: int, shards: int
) -> Iterator[pa.Table]:
    """Sum the ``gram`` rows, solve the summed ``equations`` and send both results to all shards."""
    ids, systems = _sum_vectors_by_id(rows, "equations", width * (width + 1))
    systems = systems.reshape(-1, width, width + 1)
    vectors = np.linalg.solve(systems[:, :, :-1], systems[:, :, -1:])[:, :, 0]
    yield _replicate_to_shards(shards, "gram", *_sum_vectors_by_id(rows, "gram", width))
    yield _replicate_to_shards(shards, "hot", ids, vectors)
    yield _build_replica_table(ids % shards, side, ids, vectors, is_first=True)
