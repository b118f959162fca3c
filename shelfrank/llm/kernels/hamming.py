"""SimHash fingerprints and a Hamming-distance self-join over them using binary tries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from shelfrank.llm.kernels.text import (
    TextBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

# Maximum number of node pairs expanded at once. The traversal is depth-first over these chunks.
_CHUNK_SIZE = 1 << 15


def fingerprints(texts: TextBatch, shingle_size: int, seed: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = texts.lower().words()
    word_batch = TextBatch.of(words.values)
    joined = np.insert(word_batch.bytes, word_batch.offsets[1:], ord(" ")).tobytes()
    word_starts = word_batch.offsets + np.arange(len(word_batch.offsets))

    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    first_word = expand_ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + widths[text_idx]] - 1).tolist(),
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(joined[start:end], seed) for start, end in spans),
        "<u8",
        len(first_word),
    )

    bit_counts = [
        np.bincount(text_idx * 256 + column, minlength=256 * texts.size).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS.astype(np.float64)
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


class _TrieForest(NamedTuple):
    """Path-compressed binary tries over n sorted values. Node i < n is the leaf for value i."""

    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    last: np.ndarray
    free_bits: np.ndarray


def _build_tries(values: np.ndarray, is_trie_start: np.ndarray) -> _TrieForest:
    """Build the tries bottom-up, merging adjacent subtries at their highest differing bit."""
    num_leaves = len(values)
    diff_bits = values[1:] ^ values[:-1]
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> np.uint64(shift)
    height = np.where(is_trie_start[1:], 0, np.bitwise_count(diff_bits)).astype(
        np.uint8
    )

    free_bits = np.concatenate([np.zeros(num_leaves, np.uint8), height])
    left, right, first, last = (
        np.arange(len(free_bits)) % num_leaves for _ in range(4)
    )
    root_by_first = np.arange(num_leaves)
    root_by_last = np.arange(num_leaves)
    for level in np.unique(height[height > 0]):
        splits = np.flatnonzero(height == level)
        nodes = num_leaves + splits
        left[nodes], right[nodes] = root_by_last[splits], root_by_first[splits + 1]
        first[nodes], last[nodes] = first[left[nodes]], last[right[nodes]]
        root_by_first[first[nodes]] = root_by_last[last[nodes]] = nodes
    return _TrieForest(left, right, first, last, free_bits)


def _union_pairs(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each pair, labelling every component with its smallest member."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def find_spanning_edges(
    trie_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges (value, smaller value) connecting each trie's values within `max_distance` bits.

    The traversal starts from all sibling pairs and descends into the node with the shorter prefix.
    A pair is pruned when its prefixes differ in too many bits, or when all values under both
    nodes are already connected, which avoids a quadratic cost on dense clusters.
    """
    order = np.lexsort((values.view(np.uint64), trie_ids))
    trie_ids, values = trie_ids[order], values[order]
    is_trie_start = np.concatenate([[True], trie_ids[1:] != trie_ids[:-1]])
    is_first = is_trie_start | np.concatenate([[True], values[1:] != values[:-1]])
    leaf_values = values[is_first].view(np.uint64)
    forest = _build_tries(leaf_values, is_trie_start[is_first])
    unique_values, leaf_to_value = np.unique(values[is_first], return_inverse=True)

    labels = np.arange(len(unique_values))
    subtree_labels = np.full(len(forest.first), -1)
    internal_nodes = np.flatnonzero(forest.free_bits)
    stack = [np.stack([forest.left[internal_nodes], forest.right[internal_nodes]])]
    pending_edges = []
    num_pending = 0
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _CHUNK_SIZE:
            stack.append(pairs[:, _CHUNK_SIZE:])
        a, b = pairs[:, :_CHUNK_SIZE]
        a, b = np.where(forest.free_bits[a] >= forest.free_bits[b], (a, b), (b, a))
        prefix_distances = np.bitwise_count(
            (leaf_values[forest.first[a]] ^ leaf_values[forest.first[b]])
            >> forest.free_bits[a]
        )
        is_candidate = (prefix_distances <= max_distance) & (
            (subtree_labels[a] < 0) | (subtree_labels[a] != subtree_labels[b])
        )
        a, b = a[is_candidate], b[is_candidate]
        is_leaf = forest.free_bits[a] == 0
        pending_edges.append(leaf_to_value[np.stack([a[is_leaf], b[is_leaf]])])
        num_pending += is_leaf.sum()
        if not is_leaf.all():
            a, b = a[~is_leaf], b[~is_leaf]
            stack.append(np.hstack([(forest.left[a], b), (forest.right[a], b)]))
        if not stack or 4 * num_pending > len(leaf_values):
            labels = _union_pairs(labels, *np.hstack(pending_edges))
            pending_edges, num_pending = [], 0
            leaf_labels = labels[leaf_to_value]
            run_ids = np.cumsum(np.diff(leaf_labels, prepend=0) != 0)
            subtree_labels = np.where(
                run_ids[forest.first] == run_ids[forest.last],
                leaf_labels[forest.first],
                -1,
            )
    is_non_root = labels != np.arange(len(labels))
    return unique_values[is_non_root], unique_values[labels[is_non_root]]
