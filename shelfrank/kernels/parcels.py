"""Pack updates and replicas into blocks, because Spark's overhead is mostly per row, not per byte.

Ids are hashed into buckets. A block, stored in the ``parcel`` column, holds the rows of one kind
that are shuffled between one shard and one bucket. A single-row block also exposes its ``vector``
as a column, so that Spark can aggregate it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import columns, find_run_starts, serialized
from shelfrank.kernels.replicas import unpack_vectors

PACKED_BLOCK_SCHEMA = "shard int, kind string, bucket int, vector binary, parcel binary"


def _packed(rows: pa.Table, bucket: np.ndarray, shuffle_key: np.ndarray) -> pa.Table:
    """Pack rows of one kind into one block per `shuffle_key`, which is their shard or bucket."""
    order = np.argsort(shuffle_key, kind="stable")
    rows, starts = rows.take(order).combine_chunks(), find_run_starts(
        shuffle_key[order]
    )
    sizes = np.diff(starts, append=len(rows))
    return pa.table(
        {
            **{name: rows[name].take(starts) for name in ("shard", "kind")},
            "bucket": bucket[order[starts]].astype(np.int32),
            "vector": rows["vector"].take(pa.array(starts, mask=sizes > 1)),
            "parcel": pa.array(
                map(serialized, map(rows.slice, starts, sizes)), pa.binary()
            ),
        }
    )


def _unpack_blocks(rows: pa.Table | pa.RecordBatch) -> pa.Table:
    blocks = rows["parcel"].drop_null()
    tables = [pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks]
    return pa.concat_tables(tables).combine_chunks()


def learn_in_parcels(
    rows: pa.Table, learner: Callable[[pa.Table], Iterable[pa.Table]], buckets: int
) -> Iterator[pa.Table]:
    """Unpack a shard's replicas, run `learner` and pack its updates by bucket.

    `learner` must yield one table per kind.
    """
    if "parcel" in rows.column_names:
        examples = rows.select(["shard", "examples"]).drop_null()
        rows = pa.concat_tables(
            [examples, _unpack_blocks(rows)], promote_options="default"
        )
    for updates in learner(rows):
        (ids,) = columns(updates, "id")
        bucket = (
            ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
        ) * buckets >> 32
        yield _packed(updates, bucket, bucket)


def merge_in_parcels(
    rows: pa.Table, kernel: Callable[[pa.Table], Iterable[pa.Table]]
) -> Iterator[pa.Table]:
    """Unpack one bucket's blocks, run `kernel` and pack its output by shard.

    `kernel` must yield one table per kind.
    """
    bucket = rows["bucket"][0].as_py()
    for merged in kernel(_unpack_blocks(rows)):
        yield _packed(merged, np.full(len(merged), bucket), merged["shard"].to_numpy())


def unpack_first_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `unpack_vectors` to packed replicas, keeping only each vector's primary replica."""
    replicas = map(_unpack_blocks, filter(len, batches))
    return unpack_vectors(rows.filter(rows["is_first"]) for rows in replicas)
