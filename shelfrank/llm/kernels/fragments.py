"""Split texts into fragments so that identical byte windows are partitioned to the same shard.

A window's anchor is its minimizer: the smallest hash of its half-length substrings. Identical
windows therefore have the same anchor. A fragment is a run of consecutive windows that share one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.kernels.spill import SpillingQueue, spillable_zeros
from shelfrank.llm.kernels.suffixes import build_suffix_array
from shelfrank.llm.kernels.text import (
    TextBatch,
    to_binary_array,
    block_slices,
    hash_strings,
    to_list_array,
    mix64,
    factorize_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    rows_to_binary,
    run_start_mask,
)

ANCHOR_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("doc_id", "i8"),
        ("number", "u4"),
        ("shared", "?"),
        ("uses", "f4"),
    ]
)
FINDING_DTYPE = np.dtype([("doc_id", "i8"), ("digest", "i4"), ("value", "i8")])
_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("digest", "i4"),
    ("start", "u4"),
    ("windows", "u2"),
]
_STORED_FRAGMENT_DTYPE = np.dtype([*_LOCATION_FIELDS, ("at", "i8")])

_CHUNK_BYTES = 12 << 20
_BLOCK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_DOC_ID = np.iinfo(np.int64).max


class FragmentBatch(NamedTuple):
    """Per fragment: text index, ordinal in that text, batch byte offset, window count and anchor."""

    owner: np.ndarray
    number: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _anchors_per_window(window_size: int) -> int:
    """Return the number of candidate anchor substrings per window, each a multiple of 8 bytes."""
    return window_size - 8 * max(1, window_size // 16) + 1


def fragment_dtype(window_size: int) -> np.dtype:
    """Return the record dtype used to shuffle fragments.

    A ``settled`` fragment is a known duplicate, and its ``content`` is zeroed.
    """
    content_field = (
        "content",
        "u1",
        (window_size + _anchors_per_window(window_size) - 1,),
    )
    return np.dtype(
        [
            *_LOCATION_FIELDS,
            ("settled", "?"),
            ("hot", "?"),
            ("shard", "u4"),
            content_field,
        ]
    )


def _compute_anchors(data: bytes, window_size: int) -> np.ndarray:
    """Return the anchor of every complete window in `data`."""
    num_candidates = _anchors_per_window(window_size)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - window_size + num_candidates, np.uint64)
    for offset in range(0, window_size - num_candidates + 1, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes


def split_into_fragments(texts: TextBatch, window_size: int) -> FragmentBatch:
    """Split each text into fragments, independently of the other texts in the batch."""
    run_starts = [np.zeros(0, np.int64)]
    run_anchors = [np.zeros(0, np.uint64)]
    for block in block_slices(len(texts.data) - window_size + 1, _BLOCK_SIZE):
        anchors = _compute_anchors(
            texts.data[block.start : block.stop + window_size - 1], window_size
        )
        local_starts = np.flatnonzero(run_start_mask(anchors))
        run_starts.append(block.start + local_starts)
        run_anchors.append(anchors[local_starts])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)
    run_starts = run_starts[run_start_mask(run_anchors)]
    run_anchors = run_anchors[run_start_mask(run_anchors)]

    ends = texts.offsets[1:] - window_size + 1
    first_run = np.searchsorted(run_starts, texts.offsets[:-1], side="right") - 1
    run_counts = np.where(
        ends > texts.offsets[:-1], np.searchsorted(run_starts, ends) - first_run, 0
    )
    text_idx, run_idx = offsets_to_segment_ids(
        lengths_to_offsets(run_counts)
    ), expand_ranges(first_run, run_counts)
    start = np.maximum(run_starts[run_idx], texts.offsets[text_idx])
    end = np.minimum(
        np.append(run_starts, len(texts.data))[run_idx + 1], ends[text_idx]
    )

    # In periodic text, an anchor run can exceed the maximum fragment size and must be split.
    max_windows = _anchors_per_window(window_size)
    fragment_counts = -((start - end) // max_windows)
    text_idx, run_idx, start, end = (
        np.repeat(column, fragment_counts) for column in (text_idx, run_idx, start, end)
    )
    start += max_windows * expand_ranges(
        np.zeros_like(fragment_counts), fragment_counts
    )
    ordinals = (
        np.arange(len(text_idx))
        - np.searchsorted(text_idx, np.arange(texts.size))[text_idx]
    )
    return FragmentBatch(
        text_idx,
        ordinals,
        start,
        np.minimum(end - start, max_windows),
        run_anchors[run_idx],
    )


def get_fragment_bytes(
    texts: TextBatch, fragments: FragmentBatch, window_size: int
) -> np.ndarray:
    """Return the bytes of each fragment as a zero-padded row."""
    width = window_size + _anchors_per_window(window_size) - 1
    rows = sliding_window_view(np.pad(texts.bytes, (0, width)), width)[
        fragments.position
    ]
    sizes = (fragments.windows + window_size - 1).astype(np.int32)
    return rows * (np.arange(width, dtype=np.int32) < sizes[:, None])


def build_records(dtype: np.dtype, size: int, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from columns. Unspecified fields are zero."""
    records = np.zeros(size, dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def iter_record_chunks(
    payloads: Iterable[bytes], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Buffer serialised records and yield them as writable arrays of about `_CHUNK_BYTES`."""
    buffer = bytearray()
    for payload in payloads:
        buffer += payload
        if len(buffer) >= _CHUNK_BYTES:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def hash_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash each key to a partition ID, distributing the keys evenly."""
    return (mix64(keys) % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )


def pack_by_partition(records: np.ndarray, partition_ids: np.ndarray) -> dict[str, Any]:
    """Serialise and compress records into one row per target partition."""
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(group.tobytes()) for group in np.split(records.take(order), starts)[1:]
    ]
    return {"task": partition_ids[order[starts]], "records": payloads}


def unpack_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Decompress the serialised records in rows produced by `pack_by_partition`."""
    return (
        zstandard.decompress(payload.as_buffer())
        for batch in batches
        for payload in batch["records"]
    )


def per_document(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Group packed `FINDING_DTYPE` records into one row per document with a ``values`` list."""
    findings = np.frombuffer(b"".join(unpack_records(batches)), FINDING_DTYPE)
    findings = findings.take(np.lexsort((findings["digest"], findings["doc_id"])))
    starts = np.flatnonzero(
        run_start_mask(findings["doc_id"]) | run_start_mask(findings["digest"])
    )
    value_lists = to_list_array(
        findings["value"].copy(), np.append(starts, len(findings))
    )
    yield {
        "doc_id": findings["doc_id"][starts],
        "digest": findings["digest"][starts],
        "values": value_lists,
    }


def _min_doc_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), _NO_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return min_doc_ids[group_ids]


def mark_shared_anchors(anchors: np.ndarray) -> None:
    """Flag anchors found in multiple documents, and sum ``uses`` into each anchor's first record."""
    group_ids = factorize_strings(pa.array(anchors["anchor"].copy()))[0]
    is_shared = np.zeros(len(group_ids), bool)
    is_later_doc = (
        _min_doc_id_per_group(group_ids, anchors["doc_id"]) < anchors["doc_id"]
    )
    is_shared[group_ids[anchors["shared"] | is_later_doc]] = True
    anchors["shared"] = is_shared[group_ids]
    is_first = run_start_mask(np.maximum.accumulate(group_ids))
    anchors["uses"] = is_first * np.bincount(group_ids, anchors["uses"])[group_ids]


def _factorize_contents(fragments: np.ndarray) -> np.ndarray:
    keys = np.hstack(
        [fragments["content"], fragments["windows"].copy()[:, None].view(np.uint8)]
    )
    return factorize_strings(rows_to_binary(keys))[0]


def combine_duplicate_fragments(fragments: np.ndarray) -> None:
    """Mark duplicate fragments as ``settled`` and zero their content, as a map-side combine.

    Among identical fragments, only the content from the lowest document ID needs to be shuffled.
    """
    min_doc_ids = _min_doc_id_per_group(
        _factorize_contents(fragments), fragments["doc_id"]
    )
    fragments["settled"] = min_doc_ids < fragments["doc_id"]
    fragments["content"][fragments["settled"]] = 0


def split_hot_fragments(
    fragments: np.ndarray, window_size: int, shards: int
) -> Iterator[np.ndarray]:
    """Yield the fragments, splitting those with a ``hot`` anchor into individually sharded windows.

    This avoids skew: a common phrase in many different contexts would otherwise overload one shard.
    """
    is_hot = fragments["hot"] & ~fragments["settled"]
    yield fragments.compress(~is_hot)
    hot_fragments = fragments.compress(is_hot)
    for block in block_slices(
        len(hot_fragments),
        1 + _CHUNK_BYTES // hot_fragments.itemsize // _anchors_per_window(window_size),
    ):
        counts = hot_fragments["windows"][block].astype(np.int64)
        exploded = np.repeat(hot_fragments[block], counts)
        window_idx = expand_ranges(np.zeros_like(counts), counts)
        rows = sliding_window_view(exploded["content"], window_size, axis=1)[
            np.arange(len(window_idx)), window_idx
        ]
        exploded["content"] = np.pad(
            rows, [(0, 0), (0, _anchors_per_window(window_size) - 1)]
        )
        exploded["start"], exploded["windows"] = exploded["start"] + window_idx, 1
        exploded["shard"] = hash_partition(hash_strings(rows_to_binary(rows)), shards)
        combine_duplicate_fragments(exploded)
        yield exploded


def _spans(
    locations: np.ndarray,
    first_window: np.ndarray,
    last_window: np.ndarray,
    window_size: int,
) -> bytes:
    """Serialise each inclusive window range as a finding with value ``start << 32 | end``."""
    start = locations["start"].astype(np.int64)
    keys = {"doc_id": locations["doc_id"], "digest": locations["digest"]}
    spans = (start + first_window) << 32 | start + last_window + window_size
    return build_records(FINDING_DTYPE, len(locations), **keys, value=spans).tobytes()


def find_duplicate_spans(
    chunks: Iterable[np.ndarray], window_size: int, memory_budget: int
) -> Iterator[bytes]:
    """Yield the spans in a shard whose windows also occur in a document with a lower ID."""
    with SpillingQueue(np.uint8, memory_budget) as content_queue, SpillingQueue(
        _STORED_FRAGMENT_DTYPE, memory_budget
    ) as location_queue:
        size = 0
        for chunk in chunks:
            duplicates, chunk = chunk.compress(chunk["settled"]), chunk.compress(
                ~chunk["settled"]
            )
            yield _spans(duplicates, 0, duplicates["windows"] - 1, window_size)
            group_ids = _factorize_contents(chunk)
            _, unique_idx, inverse = np.unique(
                group_ids, return_index=True, return_inverse=True
            )
            rows = chunk["content"][unique_idx]
            sizes = chunk["windows"][unique_idx] + np.int64(window_size - 1)
            content_queue.push(0, rows[np.arange(rows.shape[1]) < sizes[:, None]])
            columns = {name: chunk[name] for name, _ in _LOCATION_FIELDS}
            location_queue.push(
                0,
                build_records(
                    _STORED_FRAGMENT_DTYPE,
                    len(chunk),
                    at=size + lengths_to_offsets(sizes)[inverse],
                    **columns,
                ),
            )
            size += int(sizes.sum())

        class_ids = _compute_window_classes(
            content_queue, size, window_size, memory_budget
        )
        min_doc_ids = spillable_zeros(size, np.int64, memory_budget)
        min_doc_ids.fill(_NO_DOC_ID)
        for batch, fragment_idx, positions in _iter_window_batches(
            location_queue.drain(0, 1)
        ):
            np.minimum.at(
                min_doc_ids, class_ids[positions], batch["doc_id"][fragment_idx]
            )
            location_queue.push(1, batch)
        for batch, fragment_idx, positions in _iter_window_batches(
            location_queue.drain(1, 1)
        ):
            is_duplicate = (
                min_doc_ids[class_ids[positions]] < batch["doc_id"][fragment_idx]
            )
            fragment_idx, window_idx = (
                fragment_idx[is_duplicate],
                (positions - batch["at"][fragment_idx])[is_duplicate],
            )
            is_span_start = run_start_mask(fragment_idx) | run_start_mask(
                window_idx - np.arange(len(window_idx))
            )
            yield _spans(
                batch.take(fragment_idx[is_span_start]),
                window_idx[is_span_start],
                window_idx[np.roll(is_span_start, -1)],
                window_size,
            )


def _iter_window_batches(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of stored fragments with each window's fragment index and shard position."""
    for chunk in chunks:
        for block in block_slices(len(chunk), _BLOCK_SIZE // 4):
            counts = chunk["windows"][block].astype(np.int64)
            yield chunk[block], offsets_to_segment_ids(
                lengths_to_offsets(counts)
            ), expand_ranges(chunk["at"][block], counts)


def _compute_window_classes(
    content_queue: SpillingQueue, size: int, window_size: int, memory_budget: int
) -> np.ndarray:
    """Return a class ID per shard position, equal wherever the next `window_size` bytes match."""
    text = spillable_zeros(size, np.uint8, memory_budget)
    offset = 0
    for chunk in content_queue.drain(0, 1):
        text[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    suffix_array, lcp = build_suffix_array(text, window_size, memory_budget)
    class_ids = spillable_zeros(size, suffix_array.dtype, memory_budget)
    last_id = -1
    for block in block_slices(size, _BLOCK_SIZE):
        block_class_ids = last_id + np.cumsum(lcp[block] < window_size)
        class_ids[suffix_array[block]], last_id = block_class_ids, block_class_ids[-1]
    return class_ids


def remove_spans(
    texts: TextBatch, spans: np.ndarray, offsets: np.ndarray
) -> dict[str, Any]:
    """Remove packed spans from each text, merging any that overlap or are adjacent."""
    text_idx = offsets_to_segment_ids(offsets)
    # Leave a one-byte gap between texts so that spans from different texts never merge.
    base = texts.offsets[text_idx] + text_idx
    starts = np.sort(base + (spans >> 32))
    ends = np.sort(base + (spans & 0xFFFFFFFF))
    is_span_start = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    text_idx = text_idx[is_span_start]
    starts = (starts - base)[is_span_start]
    ends = (ends - base)[np.roll(is_span_start, -1)]

    span_bounds = np.stack([starts, ends], axis=1) + texts.offsets[text_idx, None]
    segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(texts.data))
    kept_bytes = texts.bytes[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(text_idx, np.arange(texts.size + 1))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        "kept_bytes": to_binary_array(kept_bytes, texts.offsets - cumulative_removed),
    }
