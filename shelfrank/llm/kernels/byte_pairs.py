"""Encode text batches with a `tokenizers` tokenizer, caching the token IDs of distinct words."""

from __future__ import annotations

import json
import os
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.kernels.text import (
    WHITESPACE,
    TextBatch,
    to_binary_array,
    byte_flags,
    to_list_array,
    unpack_list_array,
    factorize_strings,
    lengths_to_offsets,
)

_SPACES, _MARKS, _LETTERS = map(
    byte_flags, (WHITESPACE, b".,:;!?#$%&*", ascii_letters.encode())
)
_REMEMBERED_WORDS = 1 << 19
_WORDS_PER_CALL = 128


def _splits_at_spaces(tokenizer_json: str) -> bool:
    """Check whether encoding word by word, with leading whitespace, equals encoding whole texts."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(
            not (token["lstrip"] or token["rstrip"] or token["single_word"])
            and not any(
                _SPACES[byte] or _MARKS[byte] for byte in token["content"].encode()
            )
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets of text boundaries, whitespace runs and punctuation after a letter."""
    data = texts.bytes
    is_boundary = np.append(texts.flags(_SPACES), True)
    is_boundary[1:] &= data > 0x20
    # In UTF-8, all non-ASCII whitespace starts with 0xC2, or with 0xE1 to 0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= texts.flags(_LETTERS)[:-1] & texts.flags(_MARKS)[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._by_word = _splits_at_spaces(tokenizer_json)
        self._words = pa.array([], pa.large_binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the list of token IDs for each text, without adding special tokens."""
        if not self._by_word:
            return self._ask(column)
        texts = TextBatch.of(column)
        boundaries = _find_word_boundaries(texts)
        codes, unique_words = factorize_strings(to_binary_array(texts.data, boundaries))
        cache_indices = self._remember(unique_words)
        word_tokens = self._tokens.take(cache_indices[codes])
        token_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return to_list_array(word_tokens.values, token_offsets)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode any uncached words and return the cache index of every word.

        Eviction keeps the earliest entries, which are mostly common words.
        """
        cached_words = self._words[:_REMEMBERED_WORDS]
        cached_tokens = self._tokens[:_REMEMBERED_WORDS]
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(cached_words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(cached_words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        self._words = pa.concat_arrays([cached_words, words.take(misses)])
        self._tokens = pa.concat_arrays(
            [cached_tokens, self._ask_in_runs(words.take(misses))]
        )
        return cache_indices[:-1]

    def _ask_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode concatenated runs of words, which halves the cost, and split IDs by byte offset."""
        word_batch = TextBatch.of(words)
        concatenated = word_batch._replace(offsets=word_batch.offsets[[0, -1]])
        is_split = ~np.isin(word_batch.offsets, _find_word_boundaries(concatenated))
        is_split[::_WORDS_PER_CALL] = is_split[-1] = True
        ids, _ = unpack_list_array(
            self._ask(to_binary_array(word_batch.data, word_batch.offsets[is_split]))
        )
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), word_batch.offsets
            ),
        )

    def _ask(self, strings: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        texts = strings.cast(pa.large_string()).to_pylist()
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return pa.array(ids, self._tokens.type)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length in bytes of each token, indexed by token ID.

        Byte-level tokens have one character per byte, while added tokens are plain text.
        """
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        sizes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        return sizes

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The internal cache outlives the model, so a reused worker would leak memory on every task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer
