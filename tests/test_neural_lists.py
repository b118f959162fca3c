"""Tests for pruned neural top-k search against brute-force scoring of every user-item pair."""

from __future__ import annotations

from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from shelfrank.kernels.ceilings import ItemBand, LogitPruner
from shelfrank.kernels.network import forward, pair_logits
from shelfrank.kernels.scoring import RankingConfig, search
from shelfrank.models import NeuralScorer, embeddings, neural
from shelfrank.operators.frames import create_local_df
from tests.support import collect_ranked_lists

EMBEDDING_DIM = 8
HIDDEN_DIMS_CASES = [(12,), (16, 8), (24, 12, 6)]


@pytest.fixture
def rng():
    return np.random.default_rng(5)


@pytest.fixture(autouse=True)
def sieve_small_catalogues_too(monkeypatch):
    monkeypatch.setattr("shelfrank.kernels.scoring._ITEMS_PER_STEP", 1)


def make_synthetic_model(rng, hidden_dims, noise, user_count=300, item_count=1500):
    """Return a network, its tower weights, and user and item embeddings with a few popular items."""
    network = NeuralScorer(EMBEDDING_DIM, hidden_dims).network
    tower = network.initial_tower()
    tower += rng.normal(0, noise, tower.shape)
    users = rng.normal(0.3, 0.2, (user_count, EMBEDDING_DIM))
    items = rng.normal(0, 0.1, (item_count, EMBEDDING_DIM)) + rng.exponential(
        0.1, (item_count, 1)
    )
    return network, tower, np.float32(users), np.float32(items)


def compute_all_logits(network, tower, users, items):
    pairs = (
        np.hstack([np.tile(user, (len(items), 1)), items], dtype=float)
        for user in users
    )
    return np.array(
        [forward(network.layers(tower), inputs)[-1][:, 0] for inputs in pairs]
    )


def brute_force_top_k(logits, seen, k):
    scores = np.where(seen, -np.inf, np.float32(logits))
    return [
        (row, rank, column, scores[row, column])
        for row, order in enumerate(np.argsort(-scores, axis=1, kind="stable")[:, :k])
        for rank, column in enumerate(order, start=1)
        if scores[row, column] > -np.inf
    ]


def pruned_top_k(network, tower, users, items, seen, k, pruner_cls=LogitPruner):
    model_kwargs = {"network": network, "tower": tower}
    config = RankingConfig(
        k,
        partial(pair_logits, **model_kwargs),
        sieve=partial(pruner_cls, **model_kwargs),
    )
    batches = search(users, items, *np.nonzero(seen), None, config)
    return [entry for batch in batches for entry in zip(*batch, strict=True)]


@pytest.mark.parametrize("hidden_dims", HIDDEN_DIMS_CASES)
@pytest.mark.parametrize("spread", [0, 1e-5, 1, 1e4])
def test_logits_do_not_exceed_upper_bounds(rng, hidden_dims, spread):
    network, tower, users, items = make_synthetic_model(
        rng, hidden_dims, noise=1, user_count=60
    )
    items = 1 + items * np.float32(spread)
    logits = compute_all_logits(network, tower, users, items)
    band = ItemBand(items, network.layers(tower))
    intercepts, weights = band.weigh(users)
    assert sum(len(step.columns) for step in band.steps) == len(items)
    for step in band.steps:
        assert (
            intercepts[:, None] + weights @ step.vectors.T >= logits[:, step.columns]
        ).all()


@pytest.mark.parametrize("hidden_dims", HIDDEN_DIMS_CASES)
@pytest.mark.parametrize(("noise", "k"), [(0.02, 1), (0.02, 10), (0.02, 100), (1, 10)])
def test_top_k_is_exact_with_duplicate_embeddings_and_dense_histories(
    rng, hidden_dims, noise, k
):
    *_, users, items = model = make_synthetic_model(rng, hidden_dims, noise)
    items[500:1000] = items[1000:] = items[:500]
    seen = rng.random((len(users), len(items))) < 0.05
    users[0], users[1], seen[2], seen[3, 3:] = 0, -5, True, True
    assert pruned_top_k(*model, seen, k) == brute_force_top_k(
        compute_all_logits(*model), seen, k
    )


@pytest.mark.parametrize("item_count", [1, 64, 65, 700])
def test_constant_logits_return_first_unseen_items(rng, item_count):
    _, tower, users, items = model = make_synthetic_model(
        rng, (16, 8), 0, 20, item_count
    )
    tower[:] = 0
    seen = rng.random((len(users), len(items))) < 0.5
    assert pruned_top_k(*model, seen, 40) == brute_force_top_k(
        np.zeros(seen.shape), seen, 40
    )


def test_nan_embedding_does_not_exclude_other_items(rng):
    *_, users, items = model = make_synthetic_model(
        rng, (16, 8), 1, user_count=40, item_count=128
    )
    items[7] = np.nan
    seen = rng.random((len(users), len(items))) < 0.9
    assert pruned_top_k(*model, seen, 10) == brute_force_top_k(
        compute_all_logits(*model), seen, 10
    )


def test_pruning_skips_most_pairs_and_improves_with_catalog_size(rng):
    def compute_scored_fraction(item_count):
        scored_counts = []

        class CountingPruner(LogitPruner):
            def __call__(self, users, floor):
                for rows, columns, logits in super().__call__(users, floor):
                    scored_counts.append(np.isfinite(logits).sum())
                    yield rows, columns, logits

        model = make_synthetic_model(rng, (16, 8), 0.02, 50, item_count)
        seen = np.zeros((50, item_count), bool)
        assert pruned_top_k(*model, seen, 10, CountingPruner) == brute_force_top_k(
            compute_all_logits(*model), seen, 10
        )
        return sum(scored_counts) / seen.size

    assert compute_scored_fraction(20_000) < compute_scored_fraction(2_000) < 0.25


def test_fitted_model_uses_pruner_and_matches_brute_force(spark, rng, monkeypatch):
    seen = rng.random((40, 300)) < 0.1
    seen[0] = True
    rows = [(user, item, 1, 0) for user, item in np.argwhere(seen).tolist()]
    train_df = create_local_df(
        spark, rows, "user_id long, item_id long, score long, timestamp long"
    )
    model = NeuralScorer(EMBEDDING_DIM, (16, 8), epochs=1, learning_rate=0.05).fit(
        train_df
    )
    vectors = (
        np.float32(
            [row.factors for row in sorted(model.table(f"{side}_vectors").collect())]
        )
        for side in embeddings.SIDES
    )
    logits = compute_all_logits(
        model.recommender.network, neural._load_tower_weights(model), *vectors
    )
    expected = {}
    for user, _, item, _ in brute_force_top_k(logits, seen, 10):
        expected.setdefault(user, []).append(item)

    monkeypatch.setattr(embeddings, "top_unseen", Mock(wraps=embeddings.top_unseen))
    assert collect_ranked_lists(model.recommend()) == expected
    assert embeddings.top_unseen.call_args.args[-1].sieve.func is LogitPruner
