"""Tests for benchmark decontamination. The items and their paraphrases are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.kernels.passages import (
    NUM_BUCKETS,
    Passages,
    LatentSpace,
    lcs_length,
)
from shelfrank.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    keeps_extras,
    generate_prose,
    load_sample_rows,
)
from tests.support import get_data_dir

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for column, b in enumerate(second):
            row.append(
                prev_row[column] + 1 if a == b else max(prev_row[column + 1], row[-1])
            )
    assert lcs_length(first, second) == row[-1]


def replace_every_nth_word(text: str, interval: int) -> str:
    return " ".join(
        "else" if n % interval == 1 else word for n, word in enumerate(text.split())
    )


def get_contaminated_pairs(flagged) -> set[tuple]:
    return {(row.doc_id, item_id) for row in flagged for item_id in row.item_ids}


def test_flags_copies_and_paraphrases_that_include_the_answer(spark):
    answer = "quartz falcon"
    items = [generate_prose(30, 100 + n) for n in range(4)] + [
        "这是一个为测试而编造的很长的问题"
    ]
    benchmark = [(n, item, answer) for n, item in enumerate(items)]
    benchmark += [
        benchmark[0],
        (7, None, None),
        (8, "", ""),
        (9, "the of", None),
        (None, generate_prose(20, 9), None),
    ]
    injected_texts = [
        items[0],
        items[1].upper().replace(" ", ", "),
        f"{replace_every_nth_word(items[2], 3)} so {answer}",
        replace_every_nth_word(items[2], 3),
        " ".join(reversed(items[3].split())),
        f"前面{items[4]}后面",
        generate_prose(20, 9),
    ]
    rows = [
        (n, f"{generate_prose(70, n)} {text} {generate_prose(9, 50 + n)}")
        for n, text in enumerate(injected_texts)
    ]
    rows += [
        (20, f"{generate_prose(30_000, 20)} {items[3]}"),
        (None, items[0]),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    benchmark = create_local_df(spark, benchmark, BENCHMARK_SCHEMA)

    flagged = Decontaminator().flag(docs, benchmark).collect()
    assert get_contaminated_pairs(flagged) == {
        (0, 0),
        (1, 1),
        (2, 2),
        (5, 4),
        (20, 3),
        (None, 0),
    }
    assert sum(row.contaminated for row in flagged) == 7 and all(
        map(keeps_extras, flagged)
    )
    clean_df = Decontaminator(block_bytes=600).drop_contaminated(docs, benchmark)
    expected = [row[: len(docs.columns)] for row in flagged if not row.contaminated]
    assert sorted(map(tuple, clean_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_searches_multiple_blocks_per_corpus_scan(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_search", Mock(wraps=decontamination._search))
    items = [generate_prose(25, 700 + n) for n in range(15)]
    docs = documents(
        spark, [(n, f"{generate_prose(40, n)} {item}") for n, item in enumerate(items)]
    )
    benchmark = create_local_df(spark, enumerate(items), "item_id bigint, text string")
    block_bytes = len("".join(items)) // 3 + 1

    flagged = Decontaminator(block_bytes=block_bytes, blocks_per_pass=2).flag(
        docs, benchmark
    )
    assert get_contaminated_pairs(flagged.collect()) == {(n, n) for n in range(15)}
    assert [len(call.args[1]) for call in decontamination._search.call_args_list] == [
        2,
        1,
    ]


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_search", Mock(wraps=decontamination._search))
    texts = [generate_prose(900, n) for n in range(450)]
    items = [generate_prose(8, 800 + n) for n in range(2)]
    benchmark = create_local_df(spark, enumerate(items), "item_id bigint, text string")
    Decontaminator(rank=4).flag(documents(spark, list(enumerate(texts))), benchmark)
    _, (index,), chunker, _ = decontamination._search.call_args.args

    term_space = index.space._replace(basis=np.eye(len(index.space.terms)))
    item_vectors, corpus_vectors = (
        term_space.project(passages.rows())
        for passages in (index.wanted, chunker.passages(pa.array(texts)))
    )
    gram = (
        item_vectors.T @ item_vectors
        + 0.25
        * len(item_vectors)
        / len(corpus_vectors)
        * corpus_vectors.T
        @ corpus_vectors
    )
    eigenvectors = np.linalg.eigh(gram)[1][:, -4:]
    basis = index.space.basis
    assert len(corpus_vectors) > 24_000 and basis @ basis.T == pytest.approx(
        eigenvectors @ eigenvectors.T, abs=1e-3
    )


def test_recall_with_low_rank_latent_space(spark):
    rng = random.Random(2)
    items = [generate_prose(rng.randint(15, 60), 5000 + n) for n in range(500)]
    rows = [
        (
            n,
            f"{generate_prose(rng.randint(0, 60), n)} {replace_every_nth_word(items[n], 6)} {generate_prose(40, 900 + n)}",
        )
        for n in range(150)
    ]
    docs = documents(spark, rows)
    benchmark = create_local_df(spark, enumerate(items), "item_id bigint, text string")
    # At full rank with a near-zero cosine threshold, every pair that shares a word is checked.
    exhaustive = replace(
        Decontaminator(), rank=1000, corpus_weight=0, cosine_share=0.02
    )

    expected = get_contaminated_pairs(exhaustive.flag(docs, benchmark).collect())
    actual = get_contaminated_pairs(Decontaminator().flag(docs, benchmark).collect())
    assert expected == {(n, n) for n in range(150)}
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    docs = documents(spark, [(1, generate_prose(20, 1))] * n_docs)
    benchmark = create_local_df(
        spark, [(1, generate_prose(20, 1), None)] * n_items, BENCHMARK_SCHEMA
    )
    assert Decontaminator().drop_contaminated(docs, benchmark).count() == n_docs


def test_query_matches_substring_search_on_sample_corpus(spark):
    docs = load_sample_rows("documents", "doc_id", "text", size="sf0.01")
    items = load_sample_rows("benchmark", "item_id", "text", size="sf0.01")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    flagged = queries.benchmark_leaks(spark, get_data_dir("sf0.01")).collect()
    assert (
        expected
        and get_contaminated_pairs(flagged) == expected
        and len(flagged) == len(docs)
    )


def test_batched_tokenization_matches_unbatched(monkeypatch):
    texts = pa.array([None, "", "Ein Wort, 漢字 " + "x" * 300, " two words "] * 1000)
    chunker = decontamination._PassageChunker(
        decontamination.get_case_folding_table(), 32
    )
    expected = decontamination.terms_of(
        decontamination.TextBatch.of(texts), chunker.folding
    )
    terms_of_spy = Mock(wraps=decontamination.terms_of)
    monkeypatch.setattr(decontamination, "terms_of", terms_of_spy)

    terms, offsets = chunker.terms(texts)
    assert np.array_equal(terms, expected[0]) and np.array_equal(offsets, expected[1])
    assert len(terms) == 7000 and len(set(terms)) == 7
    assert max(len(call.args[0].data) for call in terms_of_spy.call_args_list) < 70_000
    assert [array.tolist() for array in chunker.terms(texts[:0])] == [[], [0]]


def test_sparse_gram_product_matches_dense():
    rng = np.random.default_rng(3)
    passages = Passages.of(
        rng.integers(1, 60, 40_000), np.array([0, 0, 5, 900, 40_000]), 32
    )
    idf = np.float32(1 + rng.random(NUM_BUCKETS))
    basis = rng.random((30, 4))
    tfidf = (
        np.array([np.bincount(row, minlength=60)[1:] for row in passages.rows()])
        * idf[1:60]
    )
    in_vocab_tfidf = (tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True))[:, :30]
    product = LatentSpace(pd.Index(range(1, 31)), idf, basis).gram_product(passages)
    assert product == pytest.approx(in_vocab_tfidf.T @ in_vocab_tfidf @ basis, rel=1e-4)
