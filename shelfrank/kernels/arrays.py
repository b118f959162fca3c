"""Conversions between Arrow columns and NumPy arrays, and index arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy() for name in names]


def sort_table(table: pa.Table, *names: str) -> pa.Table:
    """Sort ascending by the named columns, so that row order doesn't depend on the shuffle."""
    return table.sort_by([(name, "ascending") for name in names])


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array. This is the inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Encode each row as float32 bytes, which Spark copies in bulk rather than per element."""
    values = np.ascontiguousarray(matrix, dtype="<f4")
    row_type = pa.binary(values.itemsize * values.shape[1])
    return pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values)]
    ).cast(pa.binary())


def from_bytes(rows: pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty binary column to a matrix. This is the inverse of `to_bytes`."""
    row_size = len(rows[0].as_py())
    packed = pa.concat_arrays(rows.cast(pa.binary(row_size)).chunks)
    return np.frombuffer(packed.buffers()[1][: row_size * len(rows)], "<f4").reshape(
        len(rows), -1
    )


def serialized(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, which ``pa.ipc.open_stream`` can read cheaply."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def split_into_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    """Split an array into consecutive slices of at most `batch_size` rows."""
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def millionths(scores: np.ndarray) -> np.ndarray:
    """Return a sort key with six-decimal precision; see `functions.numbers.score_sort_key`."""
    return np.rint(scores * 1e6)
