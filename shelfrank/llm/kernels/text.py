"""Columnar text batches: one contiguous byte buffer, with texts and words as offset ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels use tens of bytes of memory per byte of text, so the batch size bounds task memory.
BATCH_BYTES = 2 << 20

WHITESPACE = b" \t\n\v\f\r"


def byte_flags(members: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NOT_WHITESPACE = byte_flags(set(range(256)) - set(WHITESPACE))
# ASCII letters and digits, plus all non-ASCII bytes.
LETTERS = byte_flags(byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def block_slices(size: int, block_size: int) -> list[slice]:
    """Split ``range(size)`` into consecutive slices of at most `block_size` elements."""
    return [
        slice(start, min(start + block_size, size))
        for start in range(0, size, block_size)
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer and its offsets as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_to_binary(rows: np.ndarray) -> pa.Array:
    """Serialise each row of a matrix as one Arrow binary value."""
    return to_binary_array(
        rows.tobytes(), np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def factorize_strings(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode strings, returning the codes and the distinct values in first-seen order."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about `target_bytes` of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // target_bytes)
        )
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


class WordBatch(NamedTuple):
    """A tokenised batch. The words of text i are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


class TextBatch(NamedTuple):
    """Concatenated UTF-8 texts. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    @property
    def bytes(self) -> np.ndarray:
        """A uint8 view of the data."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased. Other characters are unchanged."""
        return self._replace(data=self.data.lower())

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a `byte_flags` table."""
        return np.frombuffer(self.data.translate(table), bool)

    def tally(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_flags` table."""
        return np.diff(np.searchsorted(np.flatnonzero(self.flags(table)), self.offsets))

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded code points and each text's offset into them."""
        continuation_counts = self.tally(byte_flags(range(0x80, 0xC0)))
        code_points = np.frombuffer(self.data.decode().encode("utf-32-le"), "<u4")
        return code_points, self.offsets - lengths_to_offsets(continuation_counts)

    def words(self, word_table: bytes = NOT_WHITESPACE) -> WordBatch:
        """Tokenise each text into maximal runs of bytes that match `word_table`."""
        in_word = self.flags(word_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        packed = self.data.translate(
            None, bytes(b for b in range(256) if not word_table[b])
        )
        values = to_binary_array(packed, lengths_to_offsets(lengths))
        return WordBatch(values, starts, np.searchsorted(starts, self.offsets))


def combine_counts(
    batches: Iterable[pa.Table], buffer_rows: int = 400_000
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``count`` by key before a shuffle, buffering about `buffer_rows` rows."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        columns = tables[0].column_names
        grouped = pa.concat_tables(tables).group_by(columns[:-1], use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(columns)

    buffered: list[pa.Table] = []
    for counts in batches:
        buffered.append(counts)
        if sum(map(len, buffered)) > 2 * buffer_rows:
            buffered = [sum_by_key(buffered)]
            if len(buffered[0]) > buffer_rows:
                yield from buffered.pop().to_batches(1 << 16)
    if buffered:
        yield from sum_by_key(buffered).to_batches(1 << 16)
