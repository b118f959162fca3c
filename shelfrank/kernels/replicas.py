"""Shard-local replicas of a model's vectors, and the logic for merging their updates.

A sequence of gradient steps moves a vector about ``1 - exp(-effort)`` of the way to its optimum.
This fraction is its ``progress``, and ``effort`` is the sum of step size times loss curvature over
the steps. When several replicas are trained in parallel, their updates are summed and scaled to
match the progress of one sequential run with the total effort. For a rare item this is the plain
sum, so it learns as fast as on a single machine. For a hot item it is the mean, which can't
overshoot.

All replicas of a vector start a step with the same value, so only the primary replica, marked
``is_first``, sends that initial value along with its delta. A vector with a single replica omits
the initial value and sends its delta from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    columns,
    from_bytes,
    find_run_starts,
    serialized,
    sort_table,
    to_bytes,
    to_vectors,
)

EXAMPLES_SCHEMA = "shard int, examples binary"
REPLICA_SCHEMA = "shard int, kind string, id bigint, is_first boolean, vector binary"
UPDATE_SCHEMA = (
    "shard int, kind string, id bigint, effort double, vector binary, change binary"
)
PARTIAL_AGGREGATE_SCHEMA = f"{UPDATE_SCHEMA}, progress double, senders array<int>"
SHARED_REPLICA_SCHEMA = f"{REPLICA_SCHEMA}, senders array<int>"


def _compute_progress(effort: np.ndarray) -> np.ndarray:
    return -np.expm1(-effort)


class _GroupedUpdates:
    """Parallel updates, grouped by vector key, then summed and damped.

    For updates that are already partial aggregates, pass their summed `progress`.
    """

    def __init__(
        self,
        keys: np.ndarray,
        changes: np.ndarray,
        effort: np.ndarray,
        progress: np.ndarray | None = None,
    ) -> None:
        self.keys, self.first, self.owner = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.is_first = self.first[self.owner] == np.arange(len(keys))
        self.effort = np.bincount(self.owner, effort)

        self.change = changes[self.first]
        width = changes.shape[1]
        is_duplicate = ~self.is_first
        flat_idx = self.owner[is_duplicate, None] * width + np.arange(width)
        np.add.at(
            self.change.reshape(-1), flat_idx.ravel(), changes[is_duplicate].ravel()
        )
        summed_progress = np.bincount(
            self.owner, _compute_progress(effort) if progress is None else progress
        )
        target_progress = _compute_progress(self.effort)
        damped = np.flatnonzero(target_progress < summed_progress)
        self.change[damped] *= np.float32(
            target_progress[damped] / summed_progress[damped]
        )[:, None]


def initialize_vectors(
    ids: np.ndarray, width: int, std: float, salt: int
) -> np.ndarray:
    """Return uniform random vectors hashed from id and salt (SplitMix64), so all shards agree."""
    offsets = np.random.default_rng(salt).integers(0, 2**64, width, dtype=np.uint64)
    bits = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + offsets
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits >> 40) / 2**24 - 0.5) * np.sqrt(12) * std).astype(np.float32)


class LocalReplicas:
    """A shard's replicas of all its vectors of one kind, sorted by id."""

    def __init__(
        self, shard: int, kind: str, ids: np.ndarray, start: np.ndarray
    ) -> None:
        self.shard = shard
        self.kind = kind
        self.ids = ids
        self.start = start
        self.vectors = start.copy()
        self.effort = np.zeros(len(ids))
        self.is_first = np.ones(len(ids), bool)
        self.is_only = np.zeros(len(ids), bool)

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the row indices of the given ids."""
        return np.searchsorted(self.ids, ids)

    def move(self, rows: np.ndarray, steps: np.ndarray, effort: np.ndarray) -> None:
        """Apply a mini-batch of updates. Duplicate rows are damped like merged replicas."""
        grouped = _GroupedUpdates(rows, steps, effort.astype(np.float64))
        self.vectors[grouped.keys] += grouped.change
        self.effort[grouped.keys] += grouped.effort

    def changes(self) -> pa.Table:
        """Return this shard's updates as input for `merge_changes`."""
        delta = self.vectors - self.start
        delta[self.is_only] += self.start[self.is_only]
        primary_idx = pa.array(
            np.arange(len(self.ids)), mask=self.is_only | ~self.is_first
        )
        return pa.table(
            {
                "shard": np.full(len(self.ids), self.shard, dtype=np.int32),
                "kind": pa.repeat(self.kind, len(self.ids)),
                "id": self.ids,
                "effort": self.effort,
                "vector": to_bytes(self.start).take(primary_idx),
                "change": to_bytes(delta),
            }
        )


def pack_examples(rows: pa.Table, names: list[str]) -> Iterator[pa.Table]:
    """Sort a shard's examples by the named columns and serialize them for cheap repeated reads."""
    examples = serialized(sort_table(rows.select(names), *names))
    yield pa.table({"shard": rows["shard"][:1], "examples": [examples]})


def if_examples(
    rows: pa.Table, kernel: Callable[[pa.Table], Iterable[pa.Table]]
) -> Iterable[pa.Table]:
    """Run `kernel`, skipping shards that received replicas but have no examples."""
    return kernel(rows) if rows["examples"].null_count < len(rows) else ()


class Shard:
    """The input to one task: its packed examples and, after the first step, its replicas."""

    def __init__(self, rows: pa.Table, seed: int) -> None:
        self.number = rows["shard"][0].as_py()
        self.examples = pa.ipc.open_stream(
            rows["examples"].drop_null()[0].as_py()
        ).read_all()
        self._rows, self._seed = rows, seed

    def generator(self, epoch: int) -> np.random.Generator:
        """Return a random generator seeded deterministically for this shard and epoch."""
        return np.random.default_rng([self._seed, self.number, epoch])

    def addressed(self, *kinds: str) -> pa.Table:
        """Return this shard's replicas of the given kinds, sorted by id."""
        return sort_table(
            self._rows.filter(pc.is_in(self._rows["kind"], pa.array(kinds))), "id"
        )

    def received(self, ids: np.ndarray, *kinds: str) -> np.ndarray | None:
        """Return the previous step's merged vectors for these ids, or None in the first step."""
        if "vector" not in self._rows.column_names:
            return None
        replicas = self.addressed(*kinds)
        return from_bytes(replicas["vector"])[
            np.searchsorted(replicas["id"].to_numpy(), ids)
        ]

    def embeddings(
        self,
        kind: str,
        width: int,
        init_std: float,
        biases: int = 0,
        guests: str | None = None,
    ) -> LocalReplicas:
        """Build local replicas for the examples' users or items, plus any ids of kind `guests`.

        Bias columns come last and are initialized to zero.
        """
        ids = example_ids = np.sort(pc.unique(self.examples[f"{kind}_id"]).to_numpy())
        if guests:
            ids = np.union1d(ids, self.addressed(guests)["id"].to_numpy())
        initial = self.received(ids, kind, guests or kind)
        if initial is None:
            primary_ids = example_ids
            factors = initialize_vectors(
                ids, width, init_std, 2 * self._seed + (kind == "item")
            )
            initial = np.pad(factors, ((0, 0), (0, biases)))
        else:
            is_primary = pc.and_(
                pc.equal(self._rows["kind"], kind), self._rows["is_first"]
            )
            primary_ids = self._rows["id"].filter(is_primary).to_numpy()
        replicas = LocalReplicas(self.number, kind, ids, initial)
        # A replica held only via `guests` is never primary: the shard may lack it in the next step.
        replicas.is_first = np.isin(ids, primary_ids)
        if kind == "user":
            user_ids, num_splits = columns(self.examples, "user_id", "pieces")
            replicas.is_only[replicas.rows_of(user_ids[num_splits == 1])] = True
        return replicas


def _group_by_kind(changes: pa.Table) -> Iterator[pa.Table]:
    for kind in pc.unique(changes["kind"]):
        yield sort_table(changes.filter(pc.equal(changes["kind"], kind)), "id", "shard")


def _find_primary_replicas(copies: pa.Table) -> np.ndarray:
    """Return, per sorted id, the index of its first row with a vector, or else of its first row."""
    ids = copies["id"].to_numpy()
    return np.lexsort((pc.is_null(copies["vector"]).to_numpy(), ids))[
        find_run_starts(ids)
    ]


def _merged(copies: pa.Table, progress: np.ndarray | None = None) -> pa.Table:
    ids, effort = columns(copies, "id", "effort")
    grouped = _GroupedUpdates(ids, from_bytes(copies["change"]), effort, progress)
    primary_idx = _find_primary_replicas(copies)
    merged = grouped.change
    initial = copies["vector"].take(primary_idx)
    if initial.null_count < len(initial):
        merged[pc.is_valid(initial).to_numpy()] += from_bytes(initial.drop_null())
    key_cols = {name: copies[name] for name in ("shard", "kind", "id")}
    is_first = primary_idx[grouped.owner] == np.arange(len(ids))
    return pa.table(
        {**key_cols, "is_first": is_first, "vector": to_bytes(merged[grouped.owner])}
    )


def merge_changes(changes: pa.Table) -> Iterator[pa.Table]:
    """Merge each vector's updates and emit the result for every shard that sent one."""
    return map(_merged, _group_by_kind(changes))


def subtotal_changes(changes: pa.Table) -> Iterator[pa.Table]:
    """Pre-aggregate each vector's updates without damping, listing their shards as ``senders``."""
    for updates in _group_by_kind(changes):
        ids, shards, effort = columns(updates, "id", "shard", "effort")
        starts = find_run_starts(ids)
        yield pa.table(
            {
                **{
                    name: updates[name].take(starts) for name in ("shard", "kind", "id")
                },
                "effort": np.add.reduceat(effort, starts),
                "vector": updates["vector"].take(_find_primary_replicas(updates)),
                "change": to_bytes(
                    np.add.reduceat(from_bytes(updates["change"]), starts)
                ),
                "progress": np.add.reduceat(_compute_progress(effort), starts),
                "senders": pa.ListArray.from_arrays(
                    np.append(starts, len(ids)), shards
                ),
            }
        )


def merge_subtotals(subtotals: pa.Table) -> Iterator[pa.Table]:
    """Merge partial aggregates like `merge_changes`, emitting one row per ``senders`` list."""
    for partials in _group_by_kind(subtotals):
        merged = _merged(partials, partials["progress"].to_numpy())
        yield merged.append_column("senders", partials["senders"])


def merge_for_senders(subtotals: pa.Table) -> Iterator[pa.Table]:
    """Run `merge_subtotals` and explode ``senders`` into one replica per shard."""
    for merged in merge_subtotals(subtotals):
        senders = merged["senders"].combine_chunks()
        parent_idx = pc.list_parent_indices(senders).to_numpy()
        is_first = np.zeros(len(parent_idx), bool)
        is_first[find_run_starts(parent_idx)] = merged["is_first"].to_numpy()
        exploded = {
            name: merged[name].take(parent_idx) for name in ("kind", "id", "vector")
        }
        yield pa.table({"shard": senders.flatten(), "is_first": is_first, **exploded})


def unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode replicas to ``(id, vector)`` rows, with each vector as a list of floats."""
    for table in map(pa.table, filter(len, batches)):
        vectors = to_vectors(from_bytes(table["vector"]))
        yield pa.record_batch({"id": table["id"].to_numpy(), "vector": vectors})
