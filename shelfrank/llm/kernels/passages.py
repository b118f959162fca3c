"""TF-IDF passage vectors, latent-space similarity search, and candidate verification."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfrank.llm.kernels.text import (
    TextBatch,
    block_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    run_start_mask,
)

# Number of term hash buckets used to count document frequencies.
NUM_BUCKETS = 1 << 20

_POSITION_MULTIPLIERS = mix64(np.arange(1, 65))
# Kana and ideographs are written without spaces, so each character is its own term.
_CJK_CODE_POINT_RANGE = (0x3040, 0x9FFF)
_ROWS_PER_BATCH = 1 << 9
# Large enough for a batch's halves to share most terms, small enough for their latent vectors
# to fit in the CPU cache.
_HALVES_PER_BATCH = 1 << 11


def terms_of(texts: TextBatch, folding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-zero, case-insensitive hash per alphanumeric token, and per-text offsets."""
    code_points, offsets = texts.code_points()
    folded = folding.take(code_points, mode="clip")
    is_joinable = (folded > 0) & (
        (folded < _CJK_CODE_POINT_RANGE[0]) | (folded > _CJK_CODE_POINT_RANGE[1])
    )
    is_continuation = np.append(is_joinable & np.roll(is_joinable, 1), False)
    is_continuation[offsets] = False
    starts = np.flatnonzero((folded > 0) & ~is_continuation[:-1])
    # Positions wrap at 64, so uint8 suffices. Separators fold to zero and don't affect the hash.
    positions = np.tile(np.arange(64, dtype=np.uint8), len(folded) // 64 + 1)[
        : len(folded)
    ]
    positions -= (
        np.append(0, starts)
        .astype(np.uint8)
        .repeat(np.diff(np.r_[0, starts, len(folded)]))
    )
    products = _POSITION_MULTIPLIERS[positions & 63]
    products *= folded
    hashes = mix64(np.add.reduceat(products, starts))
    return hashes.view(np.int64) | 1 << 62, np.searchsorted(starts, offsets)


class Passages(NamedTuple):
    """Sliding windows over texts, stored as `halves`: zero-padded rows of term hashes.

    Each text ends with an all-zero row. A passage is two adjacent halves, so passages overlap by
    50%. Passage i begins at row ``first[i]``, which is term offset ``start[i]`` of text
    ``owner[i]``. Terms are deduplicated within a half so that a repeated word can't dominate.
    """

    halves: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray, passage_size: int) -> Passages:
        """Split all texts into overlapping passages of `passage_size` terms."""
        stride = passage_size // 2
        lengths = np.diff(offsets)
        half_counts = -(-lengths // stride)
        row_offsets = lengths_to_offsets(half_counts + 1)
        halves = np.zeros((row_offsets[-1], stride), np.int64)
        halves.reshape(-1)[expand_ranges(row_offsets[:-1] * stride, lengths)] = terms
        halves.sort(axis=1)
        halves[:, 1:] *= halves[:, 1:] != halves[:, :-1]
        passage_counts = np.maximum(half_counts - 1, half_counts > 0)
        first_rows = expand_ranges(row_offsets[:-1], passage_counts)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(passage_counts))
        return cls(
            halves, first_rows, text_ids, (first_rows - row_offsets[text_ids]) * stride
        )

    def rows(self) -> np.ndarray:
        """Return one row of terms per passage, sorted so that duplicates are adjacent."""
        rows = self.halves.take(self.first[:, None] + np.arange(2), axis=0)
        rows = rows.reshape(len(self.first), 2 * self.halves.shape[1])
        rows.sort(axis=1)
        return rows


def _find_terms_in_both_halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each term that occurs in both halves of a sorted row."""
    terms = rows.ravel()
    is_duplicate = ~run_start_mask(rows.ravel())
    is_duplicate[:: rows.shape[1]] = False
    duplicate_idx = np.flatnonzero(is_duplicate & (terms != 0))
    return duplicate_idx // rows.shape[1], terms[duplicate_idx]


def update_passage_frequencies(rows: np.ndarray, counts: np.ndarray) -> None:
    """Update per-bucket document frequencies in place. The last entry is the passage count."""
    for batch in block_slices(len(rows), _ROWS_PER_BATCH):
        np.add.at(counts, rows[batch][rows[batch] != 0] & NUM_BUCKETS - 1, 1)
    np.subtract.at(counts, _find_terms_in_both_halves(rows)[1] & NUM_BUCKETS - 1, 1)
    counts[-1] += len(rows)


def compute_tfidf_norms(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    row_idx, terms = _find_terms_in_both_halves(rows)
    squared_norms = 2.0 * np.bincount(
        row_idx, idf.take(terms & NUM_BUCKETS - 1) ** 2, len(rows)
    )
    for batch in block_slices(len(rows), _ROWS_PER_BATCH):
        weights = idf.take(rows[batch] & NUM_BUCKETS - 1) * (rows[batch] != 0)
        squared_norms[batch] += np.float64(weights * weights) @ np.ones(rows.shape[1])
    return np.sqrt(squared_norms)


class LatentSpace(NamedTuple):
    """A `basis` with one row per term that can add to cosine similarity with the benchmark."""

    terms: pd.Index
    idf: np.ndarray
    basis: np.ndarray

    def table(self) -> np.ndarray:
        """Return IDF-weighted term embeddings, plus a zero row for out-of-vocabulary terms."""
        weighted = (
            self.basis * self.idf[self.terms.to_numpy() & NUM_BUCKETS - 1][:, None]
        )
        return np.pad(weighted, [(0, 1), (0, 0)]).astype(np.float32)

    def slots(self, rows: np.ndarray) -> np.ndarray:
        """Return each term's row index in `table`, or -1 if it is out of vocabulary."""
        return self.terms.get_indexer(rows.ravel()).reshape(rows.shape)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Return ``A @ basis``, where A's rows are the passages' L2-normalised TF-IDF vectors."""
        return (
            _sum_rows(self.table(), self.slots(rows))
            / compute_tfidf_norms(rows, self.idf)[:, None]
        )

    def gram_product(self, passages: Passages) -> np.ndarray:
        """Return ``A.T @ A @ basis``, with A as defined in `project`."""
        embeddings = self.table()
        term_ids = self.slots(passages.halves)
        product = np.zeros_like(embeddings)
        scale = np.zeros((len(term_ids), 1), np.float32)
        scale[passages.first, 0] = (
            compute_tfidf_norms(passages.rows(), self.idf) ** -2.0
        )
        for start in range(0, len(term_ids) - 1, _HALVES_PER_BATCH):
            batch = term_ids[start : start + _HALVES_PER_BATCH + 1]
            half_vectors = _sum_rows(embeddings, batch)
            projections = half_vectors[:-1] + half_vectors[1:]
            projections *= scale[start : start + len(projections)]
            # Apply A.T: each term in a half accumulates the projections of both passages
            # that contain the half.
            half_vectors[:-1], half_vectors[-1] = projections, 0
            half_vectors[1:] += projections
            in_vocab_idx = np.flatnonzero(batch >= 0)
            postings = np.sort(
                batch.take(in_vocab_idx) << 32 | in_vocab_idx // batch.shape[1]
            )
            _add_group_sums(
                product,
                half_vectors,
                postings & 0xFFFFFFFF,
                np.bincount(postings >> 32),
            )
        idf = self.idf[self.terms.to_numpy() & NUM_BUCKETS - 1]
        return product[:-1].astype(np.float64) * idf[:, None]

    def search(
        self, passages: Passages, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, query) index pairs whose cosine similarity meets the query's threshold.

        Queries must be L2-normalised.
        """
        embeddings = self.table()
        term_ids = self.slots(passages.halves)
        norms = np.full(len(term_ids), np.inf, np.float32)
        norms[passages.first] = compute_tfidf_norms(passages.rows(), self.idf)
        scaled_queries = (queries / thresholds[:, None]).T.astype(np.float32)
        for start in range(0, len(term_ids) - 1, _ROWS_PER_BATCH):
            half_vectors = _sum_rows(
                embeddings, term_ids[start : start + _ROWS_PER_BATCH + 1]
            )
            scores = (half_vectors[:-1] + half_vectors[1:]) @ scaled_queries
            hits = np.flatnonzero(scores >= norms[start : start + len(scores), None])
            row_idx, query_idx = np.divmod(hits, len(queries))
            yield from zip(
                np.searchsorted(passages.first, start + row_idx).tolist(),
                query_idx.tolist(),
            )


def _sum_rows(embeddings: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(term_ids), embeddings.shape[1]), np.float32)
    _add_group_sums(
        sums,
        embeddings,
        term_ids[term_ids >= 0],
        np.count_nonzero(term_ids >= 0, axis=1),
    )
    return sums


def _add_group_sums(
    out: np.ndarray, table: np.ndarray, row_idx: np.ndarray, sizes: np.ndarray
) -> None:
    """Add the sum of group i's `table` rows to ``out[i]``, batching groups of equal size.

    Group i consists of the next ``sizes[i]`` entries of `row_idx`.
    """
    starts = lengths_to_offsets(sizes)
    for size in np.flatnonzero(np.bincount(sizes)[1:]) + 1:
        group_ids = np.flatnonzero(sizes == size)
        members = row_idx[starts[group_ids] + np.arange(size)[:, None]]
        for batch in block_slices(len(group_ids), 1 + _ROWS_PER_BATCH // size):
            out[group_ids[batch]] += table.take(members[:, batch], axis=0).sum(axis=0)


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the length of the longest common subsequence.

    Uses a bit-parallel algorithm with one bit per term of `first` (Hyyro, 2004).
    """
    position_masks: dict[int, int] = {}
    for position, term in enumerate(first):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for term in second:
        matches = unmatched & position_masks.get(term, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def matched_weight_fraction(
    weights: dict[int, float], present_terms: set[int]
) -> float:
    """Return the fraction of total weight covered by `present_terms`, or 0 if there is none."""
    return sum(weights[term] for term in weights.keys() & present_terms) / (
        sum(weights.values()) or 1
    )
