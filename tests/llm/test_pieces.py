"""Test BPE-dropout against SentencePiece, against heap-based merging, and with round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelfrank.llm import queries
from shelfrank.llm.kernels import merges
from shelfrank.llm.kernels.text import TextBatch, to_list_array
from shelfrank.llm.pieces import SentencePieceCodec
from shelfrank.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    keeps_extras,
    generate_prose,
    load_sample_rows,
)
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [*"   \naaet-=é中😀①1\0", "the", "tion", "<s>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)
    ]
    return [*random_texts, generate_prose(300, 1), "ab" * 400, " " * 700, "=" * 257]


def encode(codec, texts, dropout):
    batch = TextBatch.of(pa.array(texts))
    keys = np.arange(len(texts)) * 7919
    return to_list_array(*codec._vocabulary.encode(batch, keys, dropout)).to_pylist()


def test_token_ids_match_sentencepiece_without_dropout(codec, library, texts):
    assert encode(codec, texts, 0) == library.encode(texts)


def test_vectorized_merging_matches_heap_based_merging(codec, texts, monkeypatch):
    vectorized_ids = encode(codec, texts, 0.3)
    monkeypatch.setattr(merges, "_WIDTHS", (1,))
    assert encode(codec, texts, 0.3) == vectorized_ids


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_token_count_approximates_unseeded_sentencepiece_dropout(
    codec, library, dropout
):
    text = generate_prose(20_000, 2)
    reference_ids = library.encode(text, enable_sampling=True, alpha=dropout)
    assert len(encode(codec, [text], dropout)[0]) == pytest.approx(
        len(reference_ids), rel=0.01
    )


def test_seeded_encoding_is_deterministic_and_round_trips(spark, codec, texts):
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (2000, generate_prose(50_000, 3)),
        (2001, generate_prose(50_000, 3)),
    ]

    def encode_and_verify(num_partitions, seed):
        encoded = codec.encode(documents(spark, rows, num_partitions), 0.2, seed)
        decoded = codec.decode(encoded.withColumnRenamed("text", "original")).collect()
        assert len(decoded) == len(rows) and all(map(keeps_extras, decoded))
        assert all(row.lossless and row.text == (row.original or "") for row in decoded)
        return {(row.doc_id, row.original): row.token_ids for row in decoded}

    baseline_ids = encode_and_verify(1, seed=1)
    assert baseline_ids == encode_and_verify(3, seed=1) != encode_and_verify(1, seed=2)
    assert (
        baseline_ids[rows[-1]] != baseline_ids[rows[-2]]
        and baseline_ids[-5, None] == []
    )


def test_decode_handles_nulls_special_tokens_and_invalid_utf8(spark, codec, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, None, word_id, library.eos_id()],
        [word_id, invalid_byte_id],
    ]
    decoded = codec.decode(
        create_local_df(spark, zip(id_lists), "token_ids array<int>")
    )
    assert [row.text for row in decoded.collect()] == ["", "", "the the", "the�"]


def test_empty_input(spark, codec):
    assert codec.encode(documents(spark, [])).collect() == []


def test_sentencepiece_decodes_query_output_to_sample_corpus(spark, library):
    encoded = queries.sampled_pieces(spark, get_data_dir("sf0.001")).collect()
    decoded = {row.doc_id: library.decode(row.token_ids) for row in encoded}
    assert decoded == dict(load_sample_rows("documents", "doc_id", "text"))
