"""SentencePiece BPE encoding with deterministic BPE-dropout based on a keyed hash."""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.llm.kernels.text import (
    TextBatch,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    expand_ranges,
)

SPACE_MARK = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_UNKNOWN, _MERGED = -1, -2
_POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum run length per bucket. Runs in a bucket are padded into a matrix and merged in lockstep.
_WIDTHS = (2, 4, 6, 8, 12, 16, 32, 64, 256)
_CELLS_PER_BATCH = 1 << 17


def _pack_pair(left, right):
    return (np.asarray(left, np.int64) << 32) + right


class Vocabulary:
    """Array-backed BPE vocabulary with the resulting piece and rank of each merge."""

    def __init__(
        self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], size: int
    ):
        """Build the lookup tables. `pieces` maps each normal piece's text to its ID and score."""
        ids = {
            text.replace(SPACE_MARK, " "): piece_id
            for text, (piece_id, _) in pieces.items()
        }
        scores = dict(pieces.values())
        merges = [
            (ids[text[:split]], ids[text[split:]], piece_id)
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        ]
        left, right, self._product = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = pd.Index(_pack_pair(left, right))
        _, ranks = np.unique(
            [-scores[piece_id] for *_, piece_id in merges], return_inverse=True
        )
        self._urgency = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)

        char_ids = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        self._letters = np.full(max(char_ids) + 2, _UNKNOWN, np.int32)
        self._letters[list(char_ids)] = list(char_ids.values())
        bigrams = {
            (ids[a], ids[b])
            for text in ids
            for a, b in pairwise(text)
            if {a, b} <= ids.keys()
        }
        self._neighbors = pd.Index(
            _pack_pair(*np.array(sorted(bigrams)).reshape(-1, 2).T)
        )

        piece_bytes = {piece_id: text.encode() for text, piece_id in ids.items()}
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self._surfaces = pa.array(
            [piece_bytes.get(i, b"") for i in range(size)], pa.large_binary()
        )
        self._byte_ids = np.array(byte_ids, np.int32)

    def encode(
        self, texts: TextBatch, seeds: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets. `seeds` holds one dropout seed per text."""
        code_points, offsets = texts.code_points()
        is_nonempty = np.diff(offsets) > 0
        code_points = np.insert(code_points, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        lengths = np.diff(offsets)
        positions = expand_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
        salts = (
            np.repeat(seeds.view(np.uint64), lengths)
            + positions * _POSITION_HASH_MULTIPLIER
        )
        symbols = self._letters.take(code_points, mode="clip")

        # A merge cannot span two characters that are never adjacent in any piece, so the runs
        # between such boundaries can be merged independently.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbors.get_indexer(_pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            runs = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            for batch in np.array_split(
                runs, 1 + len(runs) * width // _CELLS_PER_BATCH
            ):
                self._merge_in_step(
                    symbols, salts, starts[batch], sizes[batch], width, dropout
                )
        for run in np.flatnonzero(sizes > _WIDTHS[-1]):
            span = slice(*boundaries[run : run + 2])
            self._merge_by_heap(symbols[span], salts[span], dropout)
        return self._spell_out(symbols, code_points, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token IDs to each text's bytes, stripping the leading space added by `encode`."""
        pieces = TextBatch.of(self._surfaces.take(ids))
        offsets = pieces.offsets[offsets]
        has_prefix_space = np.diff(offsets) > 0
        has_prefix_space[has_prefix_space] = pieces.bytes[
            offsets[:-1][has_prefix_space]
        ] == ord(" ")
        data = np.delete(pieces.bytes, offsets[:-1][has_prefix_space])
        return to_binary_array(data, offsets - lengths_to_offsets(has_prefix_space))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge ID of each symbol pair, or -1 if the pair cannot be merged."""
        return self._merges.get_indexer(_pack_pair(left, right))

    def _merge_in_step(
        self, symbols, salts, starts, sizes, width: int, dropout: float
    ) -> None:
        """Merge runs in place, one per matrix row. Each step pops every row's best-ranked merge."""
        width += 1
        source_idx = expand_ranges(starts, sizes)
        padded_idx = expand_ranges(np.arange(len(starts)) * width, sizes)
        padded = np.full(len(starts) * width, _UNKNOWN, np.int32)
        padded[padded_idx] = symbols[source_idx]
        merge_ids = np.full(len(padded), -1)
        merge_ids[padded_idx] = self._find(padded[padded_idx], padded[padded_idx + 1])
        ranks = self._urgency[merge_ids]
        prev_idx = np.arange(-1, len(padded) - 1)
        next_idx = np.arange(1, len(padded) + 1)

        rows = np.arange(len(starts))
        while len(rows):
            columns = ranks.reshape(-1, width).take(rows, axis=0).argmin(axis=1)
            active = np.flatnonzero(ranks[rows * width + columns] != _NO_MERGE_RANK)
            rows, columns = rows[active], columns[active]
            left = rows * width + columns
            ranks[left] = _NO_MERGE_RANK
            left = left[
                ~skipped(salts[starts[rows] + columns], merge_ids[left], dropout)
            ]
            right = next_idx[left]
            padded[left], padded[right], ranks[right] = (
                self._product[merge_ids[left]],
                _MERGED,
                _NO_MERGE_RANK,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate([left, prev_idx[left]])
            merge_ids[changed] = self._find(
                padded[changed], padded.take(next_idx[changed], mode="clip")
            )
            ranks[changed] = self._urgency[merge_ids[changed]]
        symbols[source_idx] = padded[padded_idx]

    def _merge_by_heap(
        self, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ) -> None:
        """Merge a single long run in place using a priority queue, in O(n log n)."""
        size = len(symbols)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        merge_ids = [*self._find(symbols[:-1], symbols[1:]).tolist(), -1]
        heap = sorted(
            (int(self._urgency[m]), left, m)
            for left, m in enumerate(merge_ids)
            if m >= 0
        )
        while heap:
            _, left, candidate = heapq.heappop(heap)
            if (
                merge_ids[left] != candidate
                or skipped(salts[left : left + 1], candidate, dropout)[0]
            ):
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = self._product[candidate], _MERGED
            merge_ids[left] = merge_ids[right] = -1
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for changed in (prev_idx[left], left):
                if changed >= 0 and next_idx[changed] < size:
                    pair = (int(symbols[changed]) << 32) + int(
                        symbols[next_idx[changed]]
                    )
                    merge_id = (
                        self._merges.get_loc(pair) if pair in self._merges else -1
                    )
                    merge_ids[changed] = merge_id
                    if merge_id >= 0:
                        heapq.heappush(
                            heap, (int(self._urgency[merge_id]), changed, merge_id)
                        )

    def _spell_out(
        self, symbols, code_points, offsets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop merged positions and apply UTF-8 byte fallback to unknown characters."""
        token_idx = np.flatnonzero(symbols != _MERGED)
        ids = symbols[token_idx]
        unknown_idx = np.flatnonzero(ids == _UNKNOWN)
        unknown_chars = code_points[token_idx[unknown_idx]]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[unknown_idx] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(ids, token_counts)
        utf8_bytes = unknown_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return (
            ids,
            lengths_to_offsets(token_counts)[np.searchsorted(token_idx, offsets)],
        )


def skipped(
    salts: np.ndarray, merge_ids: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Return a mask of the merges skipped by dropout. `salts` encode the seed, text and position."""
    hashes = mix64(
        salts ^ (np.asarray(merge_ids, np.uint64) << np.uint64(32))
    ) >> np.uint64(32)
    return hashes < round(dropout * 2**32)
