"""Tests for parameter exchange between tasks and early stopping in neural scorer training."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest

from shelfrank.models import NeuralScorer, neural
from shelfrank.models.neural import EarlyStopping
from shelfrank.operators import local_sgd
from shelfrank.operators.frames import create_local_df
from shelfrank.operators.local_sgd import ShardedExamples, get_model_vectors
from tests.support import rows_of

SETTINGS = NeuralScorer(embedding_dim=4, hidden_dims=(8,), epochs=2, learning_rate=0.02)
NUM_SHARDS = 4


@pytest.fixture(scope="module")
def examples(spark):
    """Sharded training examples with large and negative IDs and an empty last shard."""
    rows = [
        ((user - 150) << 55, (user + n * n) % 97, n % 2, user % 3, n == 0, 1)
        for user in range(300)
        for n in range(5)
    ]
    schema = "user_id long, item_id long, label int, shard int, held_out boolean, pieces long"
    return ShardedExamples(create_local_df(spark, rows, schema), NUM_SHARDS)


def run_training(examples, settings=SETTINGS):
    """Train a model and return its best vectors, loss curve and replica row count."""
    early_stopping = EarlyStopping(settings.early_stopping_patience, settings.epochs)
    best_replicas_df = settings._train(examples, early_stopping)
    vectors = [
        rows_of(get_model_vectors(best_replicas_df, kind))
        for kind in ("user", "item", "tower")
    ]
    return vectors, early_stopping.curve, best_replicas_df.count()


@pytest.mark.parametrize("team", [NUM_SHARDS, 2])
def test_packed_parameters_give_same_model_with_fewer_rows(examples, monkeypatch, team):
    monkeypatch.setattr(local_sgd, "TEAM_SHARDS", team)
    *packed_result, packed_row_count = run_training(examples)
    monkeypatch.setattr(local_sgd, "PARCEL_SHARDS", 0)
    *unpacked_result, unpacked_row_count = run_training(examples)
    assert packed_result == unpacked_result
    assert 10 * packed_row_count < unpacked_row_count


def test_training_is_skipped_only_after_final_epoch(examples, monkeypatch):
    def train_with_losses(holdout_losses, **overrides):
        mock_losses = Mock(side_effect=[(0.5, loss) for loss in holdout_losses])
        monkeypatch.setattr(neural, "mean_losses", mock_losses)
        return run_training(examples, replace(SETTINGS, **overrides))[0]

    def spy_stored_step(*args, **kwargs):
        step = ShardedExamples.stored_step(examples, *args, **kwargs)
        row_counts.append(step.count)
        return step

    expected = train_with_losses([0.5, 0.4], epochs=2)
    row_counts = []
    monkeypatch.setattr(examples, "stored_step", spy_stored_step)
    assert (
        train_with_losses([0.5, 0.4, 0.6], epochs=9, early_stopping_patience=1)
        == expected
    )
    assert row_counts[-1] == NUM_SHARDS - 1
