"""Test the unigram baseline against reference counts and the network on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.kernels.bilinear import LogBilinearNetwork
from shelfrank.llm.language_model import LogBilinearTrainer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_prose,
    load_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), ""]


def compute_unigram_baseline(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = LogBilinearNetwork(units=5, context=2, dimensions=3)
    params = rng.normal(0, 0.5, network.size)
    noise_probs = rng.dirichlet(np.ones(5))
    windows = rng.integers(5, size=(6, 3))
    noise_samples = rng.integers(5, size=(2, 4))

    def nce_loss(weights: np.ndarray) -> float:
        input_embeddings, output_embeddings, bias, context_weights = network.parts(
            weights
        )
        predicted = np.einsum(
            "njd,jde->ne", input_embeddings[windows[:, 1:]], context_weights
        )
        logits = predicted @ output_embeddings.T + bias - np.log(4 * noise_probs)
        target_logits, noise_logits = (
            np.take_along_axis(logits, ids, 1)
            for ids in (windows[:, :1], noise_samples.repeat(3, 0))
        )
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        ) / len(windows)

    numerical_gradient = [
        (nce_loss(params + step) - nce_loss(params)) / 1e-6
        for step in 1e-6 * np.eye(network.size)
    ]
    assert network.gradient(
        params, windows, noise_samples, noise_probs
    ) == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("spread", [0.5, 8])
def test_probabilities_sum_to_one_even_with_large_logits(spread):
    network = LogBilinearNetwork(units=5, context=2, dimensions=3)
    params = np.random.default_rng(2).normal(0, spread, network.size).astype(np.float32)
    all_windows = np.array(list(np.ndindex(5, 5, 5)))
    probs = np.exp(network.log_probabilities(params, all_windows)).reshape(5, 25)
    assert probs.sum(axis=0) == pytest.approx(1, abs=1e-3)


def test_scores_are_exact_and_normalised_regardless_of_listed_words(spark):
    train_rows = [(n, generate_prose(80, n)) for n in range(40)] + EDGE_CASE_ROWS
    rows = [*train_rows, (50, "Never SEEN the"), (51, generate_prose(30_000, 51))]
    scores = []
    for listed_words in (10, 10_000):
        model = LogBilinearTrainer(8, 4, listed_words=listed_words).fit(
            documents(spark, train_rows)
        )
        scores.append(model.score(documents(spark, rows)).collect())
        assert_same_rows(
            [row[:-1] for row in scores[-1]], compute_unigram_baseline(train_rows, rows)
        )
    assert_same_rows(*scores)

    vocabulary = pa.array(
        {token for _, text in train_rows for token in tokenize(text)}, pa.large_binary()
    )
    units, counts = model.lexicon.look_up(vocabulary)
    fixed_context_windows = np.array(
        [(unit, 3, 2, 1) for unit in range(model.network.units)]
    )
    unit_probs = np.exp(
        model.network.log_probabilities(model.parameters, fixed_context_windows)
    )
    prob_per_count = unit_probs / model.unit_mass
    assert prob_per_count[units] @ (counts + 0.1) + 0.1 * prob_per_count[
        1:5
    ].sum() == pytest.approx(1, abs=1e-5)


def test_network_learns_word_order(spark):
    sentence = "one two three four five six seven eight "
    model = LogBilinearTrainer(epochs=2).fit(
        documents(spark, [(n, sentence * (200 + n)) for n in range(100)])
    )
    scrambled = " ".join(sorted(sentence.split()))
    ordered_row, scrambled_row = sorted(
        model.score(documents(spark, [(1, sentence), (2, scrambled)])).collect()
    )
    assert ordered_row.base_score == pytest.approx(scrambled_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score + 4
        and scrambled_row.score < scrambled_row.base_score
    )


def test_empty_tables(spark):
    model = LogBilinearTrainer().fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert row[1:5] == pytest.approx((3, 0, 0, 0)) and math.isfinite(row.score)


def test_query_outperforms_baseline_on_held_out_documents(spark):
    rows = load_sample_rows("documents", "doc_id", "text", size="sf0.01")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scored = queries.language_model_scores(spark, get_data_dir("sf0.01")).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:-1]) for row in scored],
        compute_unigram_baseline(train_rows, rows),
    )

    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    gain_per_token = sum(row.score - row.base_score for row in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain_per_token > 0.25
