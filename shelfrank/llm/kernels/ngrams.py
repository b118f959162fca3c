"""Hashed binary n-gram features and a linear SVM (hinge loss) trained on them."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.llm.kernels.text import (
    TextBatch,
    hash_strings,
    mix64,
    factorize_strings,
    offsets_to_segment_ids,
    run_start_mask,
)

# Word n-grams hash into the lower half of the feature space, shape n-grams into the upper half.
_BLOCK_BITS = 19
NUM_FEATURES = 2 << _BLOCK_BITS

_WORD_ORDER, _SHAPE_ORDER = 2, 3


def _encode_word_shapes(words: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Encode each word's set of character classes and its first and last character's class."""
    code_points, offsets = TextBatch.of(words).code_points()
    classes = class_table.take(code_points, mode="clip").astype(np.uint64)
    class_bitmask = np.bitwise_or.reduceat(np.uint64(1) << classes, offsets[:-1])
    return (
        class_bitmask << 9 | classes[offsets[:-1]] << 5 | classes[offsets[1:] - 1] << 1
    )


def extract_binary_features(
    texts: TextBatch, class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated feature indices and the per-text offsets.

    Features are word 1- and 2-grams and word-shape 1- to 3-grams. A shape also records whether
    the word repeats the previous one, and generalises to out-of-vocabulary words.
    """
    words = texts.words()
    word_ids, vocabulary = factorize_strings(words.values)
    text_ids = offsets_to_segment_ids(words.offsets)
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    shapes = _encode_word_shapes(vocabulary, class_table)[word_ids] | (
        ~run_start_mask(word_ids) & (positions > 0)
    )

    keys = []
    sequences = [
        (hash_strings(vocabulary)[word_ids], _WORD_ORDER),
        (shapes, _SHAPE_ORDER),
    ]
    for block, (tokens, order) in enumerate(sequences):
        ngram_hashes = np.ones(len(tokens), np.uint64)
        for lookback in range(order):
            ngram_hashes = mix64(np.roll(ngram_hashes, 1) + tokens)
            features = (ngram_hashes >> np.uint64(64 - _BLOCK_BITS)).view(np.int64) + (
                block << _BLOCK_BITS
            )
            keys.append((text_ids * NUM_FEATURES + features)[positions >= lookback])
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(texts.size + 1) * NUM_FEATURES)
    return (keys % NUM_FEATURES).astype(np.int32), offsets


def scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Weight features by `ratios` and L2-normalise each text's word and shape blocks separately."""
    values = ratios[features]
    group_ids = 2 * offsets_to_segment_ids(offsets) + (features >> _BLOCK_BITS)
    norms = np.sqrt(np.bincount(group_ids, values * values))
    return values / np.maximum(norms, 1e-9).astype(np.float32)[group_ids]


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    max_epochs: int,
    seed: int,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Fit a linear SVM on sparse (features, values) rows (Hsieh et al., 2008).

    Minimises ``|w|^2 / 2 + cost * sum(hinge loss)`` for labels of +1 or -1. Each step solves
    exactly for one row's dual variable. The last returned weight is the intercept.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(seed)
    for _ in range(max_epochs):
        max_violation = 0.0
        for row in rng.permutation(len(rows)).tolist():
            (features, values), label = rows[row], int(labels[row])
            gradient = label * (float(weights.take(features) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := label * (dual - duals[row]):
                weights[features] += step * values
                bias, duals[row], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < tolerance:
            break
    return np.append(weights, bias)


def to_sparse_rows(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> list:
    """Return a (features, scaled values) pair per text, dropping features with a zero ratio."""
    values = scale_features(features, offsets, ratios)
    nonzero_idx = np.flatnonzero(values)
    features, values = features[nonzero_idx], values[nonzero_idx]
    return [
        (features[start:end], values[start:end])
        for start, end in pairwise(np.searchsorted(nonzero_idx, offsets))
    ]
