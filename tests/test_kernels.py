"""Tests for the numerical kernels that run inside tasks. No Spark session is required."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels.arrays import from_bytes, millionths, to_bytes, to_vectors
from shelfrank.kernels.factors import SGDConfig, fit_preferences
from shelfrank.kernels.network import (
    NetworkConfig,
    backward,
    forward,
    mean_losses,
    pair_logits,
)
from shelfrank.kernels.replicas import (
    LocalReplicas,
    if_examples,
    initialize_vectors,
    merge_changes,
    pack_examples,
)
from shelfrank.kernels.similarity import giants_similarity, undominated
from shelfrank.models.neural import EarlyStopping

NETWORK = NetworkConfig(
    3, (5, 4), learning_rate=0.001, batch_size=8, negatives=4, seed=1
)


@pytest.fixture
def rng():
    return np.random.default_rng(11)


def test_vector_serialization_round_trips_with_sliced_chunks(rng):
    matrix = rng.normal(size=(9, 3)).astype(np.float32)
    serialized = to_bytes(matrix)
    chunks = pa.chunked_array([serialized[2:5], serialized[5:5], serialized[5:]])
    assert (from_bytes(chunks) == matrix[2:]).all()


def test_initial_vector_depends_only_on_id():
    batch, single = (
        initialize_vectors(np.array(ids), 50, 0.1, salt=1)
        for ids in (range(-99, 99), [5])
    )
    assert (batch[104] == single[0]).all()
    assert (batch.mean(), batch.std()) == pytest.approx((0, 0.1), abs=0.005)


@pytest.mark.parametrize(("effort", "expected"), [(1e-9, 7 + 6), (1e3, 7 + 2)])
def test_merge_sums_small_updates_and_averages_converged_updates(effort, expected):
    updates = []
    for shard in (1, 2, 3):
        replicas = LocalReplicas(shard, "item", np.array([5]), np.float32([[7]]))
        replicas.move(np.array([0]), np.float32([[shard]]), np.array([effort]))
        updates.append(replicas.changes())

    (merged,) = merge_changes(pa.concat_tables(updates))
    assert from_bytes(merged["vector"]).ravel() == pytest.approx([expected] * 3)
    assert merged["is_first"].to_pylist() == [True, False, False]


def test_shard_with_negative_pool_but_no_users_emits_no_updates():
    negative_pool = pa.table(
        {"kind": ["pool"] * 2, "id": [7, 8], "examples": pa.nulls(2, pa.binary())}
    )
    assert not list(if_examples(negative_pool, fit_preferences))


def test_history_chunk_trains_without_pool_items_in_its_range():
    history_chunk = {"user_id": [1], "item_id": [5], "spot": [0.9], "pieces": [2]}
    (examples,) = pack_examples(
        pa.table({"shard": np.zeros(1, np.int32), **history_chunk}), list(history_chunk)
    )
    negative_pool = pa.table({"kind": ["pool"], "id": [7], "spot": [0.2]})
    shard = pa.concat_tables([examples, negative_pool], promote_options="default")
    _, item_updates = fit_preferences(shard, range(2), SGDConfig(3, 0.1, 0.1, 0.1, 1))
    positive_bias, negative_bias = from_bytes(item_updates["change"])[:, -1]
    assert (
        item_updates["id"].to_pylist() == [5, 7] and positive_bias > 0 > negative_bias
    )


def test_mean_losses_is_numerically_stable_over_a_million_shards():
    totals = np.float32([100_001, 225_000, 11_003, 25_000])
    losses = mean_losses([totals.tobytes()] * 1_000_000)
    assert losses == pytest.approx((100_001 / 225_000, 11_003 / 25_000), abs=1e-12)


def test_undominated_set_is_small_and_contains_all_top_k_items(rng):
    vectors = rng.integers(-1, 30, size=(20_000, 2)).astype(float)
    items = pa.table({"item_id": np.arange(20_000), "vector": to_vectors(vectors)})
    (undominated_items,) = undominated(items.take(rng.permutation(20_000)), k=5)

    assert len(undominated_items) < 400
    for scale in (1, 1e-4, 1e-9):
        scores = millionths(giants_similarity(scale * vectors[:200], scale * vectors))
        top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
        assert np.isin(top_k_ids, undominated_items["item_id"]).all()


def test_gradients_match_finite_differences(rng):
    tower_weights = rng.normal(size=NETWORK.initial_tower().shape)
    inputs = rng.normal(size=(6, 6))
    labels = rng.integers(2, size=(6, 1))
    layers = NETWORK.layers(tower_weights)
    tower_grad = np.zeros_like(tower_weights)

    def compute_loss():
        logits = forward(layers, inputs)[-1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    *activations, logits = forward(layers, inputs)
    errors = 1 / (1 + np.exp(-logits)) - labels
    input_grads = backward(layers, activations, errors, into=NETWORK.layers(tower_grad))
    for array, analytic_grad in [
        (tower_weights, tower_grad),
        (inputs, input_grads * errors / len(errors)),
    ]:
        for index in np.ndindex(array.shape):
            base_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                analytic_grad[index], abs=1e-4
            )
            array[index] -= 1e-7


def test_ranking_logits_match_training_logits(rng):
    tower_weights = rng.normal(size=NETWORK.initial_tower().shape)
    user_vectors = rng.normal(size=(3, 3))
    item_vectors = rng.normal(size=(700, 3))
    pairs = np.hstack([user_vectors.repeat(700, axis=0), np.tile(item_vectors, (3, 1))])
    expected = forward(NETWORK.layers(tower_weights), pairs)[-1].reshape(3, 700)
    assert pair_logits(
        user_vectors, item_vectors, NETWORK, tower_weights
    ) == pytest.approx(expected, abs=1e-4)


def test_early_stopping_patience_counts_from_last_significant_improvement():
    early_stopping = EarlyStopping(patience=2, max_epochs=50)
    improved = []
    for holdout_loss in [0.5, 0.49994, 0.49988, 0.6, 0.49980]:
        assert not early_stopping.is_done
        improved.append(early_stopping.record(0.4, holdout_loss))
    assert improved == [True, False, True, False, False]
    assert (early_stopping.is_done, early_stopping.best_epoch) == (True, 3)
