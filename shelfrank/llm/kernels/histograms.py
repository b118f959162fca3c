"""Per-text statistics and histograms, and their distances from reference language profiles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels.characters import CHAR_CLASSES
from shelfrank.llm.kernels.text import (
    LETTERS,
    WHITESPACE,
    TextBatch,
    byte_flags,
    factorize_strings,
    offsets_to_segment_ids,
)

_SYMBOLS = byte_flags(b"#*$%&|<>")
_SPACES_AND_CONTINUATIONS = byte_flags([*WHITESPACE, *range(0x80, 0xC0)])
_WITHIN_LINES = byte_flags(set(range(256)) - {ord("\n")})


def compute_text_statistics(texts: TextBatch, ngram_size: int) -> dict[str, np.ndarray]:
    """Return exact word, symbol and repetition counts for each text."""
    words = texts.words()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(texts.offsets) - texts.tally(_SPACES_AND_CONTINUATIONS),
        "n_symbols": texts.tally(_SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts, words.starts),
        "n_repeat_words": _count_repeated_words(
            words.values, words.offsets, ngram_size
        ),
    }


def _count_duplicate_lines(texts: TextBatch, word_starts: np.ndarray) -> np.ndarray:
    lines = texts.words(_WITHIN_LINES)
    has_word = (
        np.diff(np.searchsorted(word_starts, lines.starts), append=len(word_starts)) > 0
    )
    text_idx = offsets_to_segment_ids(lines.offsets)
    is_duplicate = pd.Index(
        text_idx << 32 | factorize_strings(lines.values)[0]
    ).duplicated()
    return np.bincount(text_idx[is_duplicate & has_word], minlength=texts.size)


def _count_repeated_words(
    words: pa.Array, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text.

    Candidate n-grams are extended one word at a time and pruned once they become unique.
    """
    word_ids = factorize_strings(words)[0]
    text_idx = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + ngram_size <= offsets[1:][text_idx]
    )
    group_ids = text_idx[starts]
    for step in range(ngram_size):
        group_ids = pd.factorize(group_ids << 32 | word_ids[starts + step])[0]
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(text_idx[is_covered], minlength=len(offsets) - 1)


def class_counts(texts: TextBatch, class_table: np.ndarray) -> np.ndarray:
    """Return character counts with one row per text and one column per character class."""
    code_points, offsets = texts.code_points()
    flat_idx = offsets_to_segment_ids(offsets) * len(CHAR_CLASSES) + class_table.take(
        code_points, mode="clip"
    )
    return np.bincount(flat_idx, minlength=texts.size * len(CHAR_CLASSES)).reshape(
        texts.size, -1
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_counts: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each row from the reference distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference_counts / reference_counts.sum(), p.shape)

    def kl_to_mixture(probs: np.ndarray) -> np.ndarray:
        ratio = np.divide(2 * probs, p + q, out=np.ones(p.shape), where=probs > 0)
        return (probs * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((kl_to_mixture(p) + kl_to_mixture(q)) / 2, 0, 1))


class LanguageProfile(NamedTuple):
    """Reference histograms for a language. The last word count is the out-of-vocabulary total."""

    language: str | None
    class_counts: np.ndarray
    words: list[bytes]
    word_counts: np.ndarray


def compute_word_distances(
    texts: TextBatch, profiles: list[LanguageProfile]
) -> tuple[np.ndarray, np.ndarray]:
    """Return common-word distribution distances, one row per profile, and per-text word counts."""
    words = texts.lower().words(LETTERS)
    vocabulary = {word: None for profile in profiles for word in profile.words}
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    matched_ids = (
        pc.index_in(words.values, pa.array(word_to_id, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    pairs, pair_counts = np.unique(
        (offsets_to_segment_ids(words.offsets) << 32 | matched_ids)[matched_ids >= 0],
        return_counts=True,
    )
    text_idx = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    total_words = np.diff(words.offsets)

    def compute_distance(profile: LanguageProfile) -> np.ndarray:
        id_to_column = np.full(len(word_to_id), -1)
        id_to_column[[word_to_id[word] for word in profile.words]] = np.arange(
            len(profile.words)
        )
        counts = np.zeros((texts.size, len(profile.word_counts)))
        counts[text_idx, id_to_column[word_ids]] = pair_counts
        counts[:, -1] = total_words - counts[:, :-1].sum(axis=1)
        return jensen_shannon_distance(counts, profile.word_counts)

    return np.array([compute_distance(profile) for profile in profiles]), total_words
