"""Tests for the quality classifier and quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import frames, queries
from shelfrank.llm.kernels.histograms import jensen_shannon_distance
from shelfrank.llm.kernels.ngrams import dual_coordinate_descent
from shelfrank.llm.quality_classifier import QualityClassifier
from shelfrank.llm.quality_rules import build_language_references, with_quality_verdict
from shelfrank.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    keeps_extras,
    generate_prose,
    load_sample_rows,
    split_words,
)
from tests.support import get_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(num_words: int, seed: int) -> str:
    text = generate_prose(num_words, seed).replace(
        " ", ["!! ", " | ", "### "][seed % 3]
    )
    return text if seed % 3 else text.upper()


def test_dual_coordinate_descent_converges_to_minimum():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3)).astype(np.float32)
    labels = np.where(points[:, 0] + rng.normal(size=60) > 0.3, 1, -1)
    rows = [(np.arange(3), point) for point in points]
    solution = dual_coordinate_descent(rows, labels, 0.5, 3000, 1, tolerance=1e-5)[
        [0, 1, 2, -1]
    ]

    def objective(weights: np.ndarray) -> float:
        margins = labels * (points @ weights[:3] + weights[3])
        return weights @ weights / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    assert all(
        objective(solution) < objective(solution + step) + 1e-4
        for step in rng.normal(0, 0.01, (300, 4))
    )


def test_fit_on_capped_sample_generalises_and_is_partition_independent(
    spark, monkeypatch
):
    rows = [
        (n, generate_low_quality_text(60, n) if n % 4 == 0 else generate_prose(60, n))
        for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (500, generate_low_quality_text(30_000, 1)),
        (501, generate_prose(30_000, 1)),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] * 2 + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
    ]
    labels = create_local_df(spark, labels, LABELS_SCHEMA)
    classifier = QualityClassifier(max_fit_rows=120)
    model = classifier.fit(documents(spark, rows), labels)

    scored = model.score(
        documents(spark, rows).withColumn("score", F.lit("stale"))
    ).collect()
    assert len(scored) == len(rows) and all(
        keeps_extras(r) and 0 <= r.score <= 1 for r in scored
    )
    unseen = [row for row in scored if row.doc_id in range(200, 600)]
    assert all((row.score >= 0.5) == (row.doc_id % 4 > 0) for row in unseen)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    assert (
        classifier.fit(documents(spark, rows, 1), labels).weights == model.weights
    ).all()


def test_all_labelled_documents_contribute_to_weights(spark):
    rows = [(n, f"topic{n // 3}") for n in range(120)]
    labels = create_local_df(
        spark, [(n, n // 3 % 2) for n in range(120)], LABELS_SCHEMA
    )
    model = QualityClassifier(max_fit_rows=30).fit(documents(spark, rows), labels)
    informative_features = np.flatnonzero(np.abs(model.ratios) > 1)
    assert (
        len(informative_features) == 40
        and (model.weights[informative_features] > 0).all()
    )


@pytest.mark.parametrize(("labels", "sign"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_no_labels_or_single_class(spark, labels, sign):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = QualityClassifier().fit(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert {np.sign(row.score - 0.5) for row in model.score(docs).collect()} == {sign}
    assert model.score(documents(spark, [])).collect() == []


def test_classifier_query_recall_on_held_out_labels(spark):
    labels = dict(load_sample_rows("labels", "doc_id", "quality", size="sf0.01"))
    scored = queries.quality_scores(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in scored if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 0


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def extract_counts(row) -> tuple:
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    return tuple(row[column] for column in columns)


def test_jensen_shannon_distances():
    distances = jensen_shannon_distance(
        np.array([[3, 0], [0, 5], [1, 1]]), np.array([2, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_rules_compute_exact_counts_and_reject_language_outliers(spark):
    clean_texts = (
        [generate_prose(12 + 9 * n, n) for n in range(40)]
        + [generate_prose(30_000, 1)]
        + [generate_prose(150, 99)] * 20
    )
    no_stopwords_text = " ".join(
        word for word in generate_prose(900, 5).split() if len(word) > 4
    )
    rejected_texts = [
        generate_low_quality_text(80, 0),
        generate_low_quality_text(80, 1),
        generate_low_quality_text(80, 2),
        no_stopwords_text,
        "a b\n \n \na b\na b\r\n" * 3,
        "<>",
    ]
    too_short_to_score = "A! B! C! D! E! F! G! H! I! J!"
    rows = [
        *enumerate([*clean_texts, *rejected_texts, too_short_to_score]),
        *EDGE_CASE_ROWS,
        (900, generate_low_quality_text(50, 0)),
    ]
    language = F.when(F.col("doc_id") == 900, "rare").when(
        F.col("doc_id") % 7 > 0, "main"
    )

    result = with_quality_verdict(
        documents(spark, rows).withColumn("lang", language)
    ).collect()
    assert len(result) == len(rows) and all(map(keeps_extras, result))
    assert all(extract_counts(row) == brute_force_counts(row.text) for row in result)
    row_by_text = {row.text: row for row in result}
    assert all(row_by_text[text].kept for text in clean_texts)
    assert not any(row_by_text[text].kept for text in [*rejected_texts, None, ""])
    for text in (too_short_to_score, generate_low_quality_text(50, 0)):
        assert row_by_text[text][-4:] == (True, None, None, None)


def test_rules_without_references(spark):
    assert build_language_references(documents(spark, [])) == []
    assert with_quality_verdict(documents(spark, []), references=[]).collect() == []
    assert (
        with_quality_verdict(documents(spark, [(1, generate_low_quality_text(50, 1))]))
        .first()
        .kept
    )


def test_rules_query_on_sample_corpus(spark):
    texts = dict(load_sample_rows("documents", "doc_id", "text", size="sf0.01"))
    labels = dict(load_sample_rows("labels", "doc_id", "quality", size="sf0.01"))
    result = queries.quality_verdicts(spark, get_data_dir("sf0.01")).collect()
    assert {row.doc_id: extract_counts(row) for row in result} == {
        doc_id: brute_force_counts(text) for doc_id, text in texts.items()
    }
    for label in (0, 1):
        verdicts = [
            r.kept
            for r in result
            if not r.base_failed and labels.get(r.doc_id) == label
        ]
        assert verdicts.count(label) >= 0.9 * len(verdicts) > 0
