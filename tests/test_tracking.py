"""Tests for model selection, run tracking and the model registry."""

from __future__ import annotations

import pytest
from shelfrank.jobs.release import get_best_logged_recommender
from shelfrank.models import NeuralScorer
from shelfrank.operators.frames import create_local_df
from shelfrank.plans.inputs import QueryInputs
from shelfrank.tracking.ledger import PRODUCTION_SOURCE, RUNS_SCHEMA, RunTracker, Run
from shelfrank.tracking.registry import (
    ALIAS_HISTORY_SCHEMA,
    ModelRegistry,
    get_current_aliases,
)
from tests.support import day_timestamp, rows_of, stopping_at


@pytest.fixture(scope="module")
def splits(spark, odd_shop):
    return QueryInputs(spark, odd_shop.folder).splits


def get_best_metrics(rows):
    return max((round(row.ndcg, 9), round(row.hit_rate, 9)) for row in rows)


def test_recommender_is_restored_from_logged_params(spark, tmp_path):
    recommender = NeuralScorer(hidden_dims=(256, 64), learning_rate=1e-5)
    params = {"model": "mlp", **vars(recommender), "epochs_trained": 3}
    tracker = RunTracker(spark, tmp_path)
    tracker.record(
        [Run("mlp", "final", "experiment", "x", params, {"ndcg": 0.1, "hit_rate": 0.2})]
    )
    assert get_best_logged_recommender(tracker) == recommender


def test_resumed_or_repeated_promotion_is_idempotent(spark, tmp_path):
    tags = ("itemknn", "final", PRODUCTION_SOURCE)
    run_specs = [
        ("old", 1, day_timestamp(0), tags),
        ("new", 1, day_timestamp(1), tags),
        ("folder", 2, day_timestamp(0), None),
    ]
    rows = [
        (run_id, experiment_id, None, None, "FINISHED", start_time, tags, [])
        for run_id, experiment_id, start_time, tags in run_specs
    ]
    runs_df = create_local_df(spark, rows, RUNS_SCHEMA)
    alias_history = [
        (7, 1, "staging", 4, "old", day_timestamp(99_999)),
        (8, 3, "production", 1, "other", day_timestamp(0)),
    ]
    ModelRegistry(
        spark, tmp_path, create_local_df(spark, alias_history, ALIAS_HISTORY_SCHEMA)
    )

    with stopping_at(tmp_path):
        ModelRegistry(spark, tmp_path).promote_to_staging(runs_df, "itemknn", "monday")
    for _ in range(2):
        registry = ModelRegistry(spark, tmp_path)
        assert rows_of(registry.promote_to_staging(runs_df, "itemknn", "monday")) == [
            (1, "new", 5, 4)
        ]
    assert rows_of(registry.store.read("skipped")) == [(2,), (3,)]

    for outcome in ("inserted", "unchanged"):
        assert (1, "production", 5, "new", outcome) in rows_of(
            registry.promote_to_production()
        )
    assert rows_of(registry.store.read("skipped")) == [(3,)]
    alias_history_df = registry.store.read("moves")
    assert [row[0] for row in rows_of(alias_history_df)] == [7, 8, 9, 10]
    assert rows_of(get_current_aliases(alias_history_df)) == rows_of(
        registry.store.read("aliases")
    )


def test_promotions_are_scoped_to_experiment_and_not_reapplied(spark, tmp_path):
    tags = {
        model_type: (model_type, "final", PRODUCTION_SOURCE)
        for model_type in ("itemknn", "als")
    }
    rows = [
        (
            f"{model_type}{experiment_id}",
            experiment_id,
            None,
            None,
            "FINISHED",
            day_timestamp(0),
            tags[model_type],
            [],
        )
        for model_type in tags
        for experiment_id in (1, 2)
    ]
    runs_df = create_local_df(spark, rows, RUNS_SCHEMA)
    registry = ModelRegistry(spark, tmp_path)
    first_result = rows_of(registry.promote_to_staging(runs_df, "itemknn", "monday"))
    assert rows_of(registry.promote_to_staging(runs_df, "als", "monday", 1)) == [
        (1, "als1", 2, 1)
    ]
    assert (
        rows_of(registry.promote_to_staging(runs_df, "itemknn", "monday"))
        == first_result
    )
    assert rows_of(registry.promote_to_production(1)) == [
        (1, "production", 2, "als1", "inserted"),
        (1, "staging", 2, "als1", "unchanged"),
        (2, "staging", 1, "itemknn2", "unchanged"),
    ]
