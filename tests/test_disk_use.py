"""Tests for shuffle volume and peak disk usage during training and ranking."""

from __future__ import annotations

import re
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.evaluation.metrics import build_ground_truth, evaluate_recommendations
from shelfrank.kernels.network import forward
from shelfrank.models import (
    BiasedSvd,
    ItemKnn,
    NeuralScorer,
    BayesianPersonalizedRanking,
    als,
    embeddings,
    neural,
    svd,
)
from shelfrank.models.svd import train_rmse
from shelfrank.operators import local_sgd
from shelfrank.sources.scratch import releasing_shuffles, stage
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_interactions,
    collect_ranked_lists,
    rows_of,
    session_settings,
)

SMALL_NEURAL_SCORER = NeuralScorer(embedding_dim=4, hidden_dims=(8,), epochs=1)


@pytest.fixture(scope="module")
def train(spark):
    rows = [(user, (user + n * n) % 23, 1 + n) for user in range(50) for n in range(4)]
    return stage(make_interactions(spark, rows)).rows


def spy(monkeypatch, module, name: str) -> Mock:
    monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    return getattr(module, name)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def find_leftover_shuffle_files(spark, action) -> set[Path]:
    existing_files = list_shuffle_files(spark)
    action()
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    return list_shuffle_files(spark) - existing_files


def test_staging_cleans_up_shuffle_files(spark):
    assert not find_leftover_shuffle_files(
        spark, lambda: stage(spark.range(1000).repartition(3))
    )


def test_overlapping_writers_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    writers = [releasing_shuffles(spark), releasing_shuffles(spark)]
    config_values = []
    for writer in writers:
        writer.__enter__()
    for writer in writers:
        writer.__exit__(None, None, None)
        config_values.append(spark.conf.get(config_key))
    assert config_values == ["true", "false"]


def test_large_fit_stages_every_step_and_shuffles_each_base_vector_once(
    train, monkeypatch
):
    recommender = BiasedSvd(n_factors=4, n_epochs=7)
    expected = rows_of(recommender.learn(train).tables["user_vectors"])
    monkeypatch.setattr(local_sgd, "SMALL_BYTES", 0)
    stage_spy, merge_spy = (
        spy(monkeypatch, local_sgd, name) for name in ("stage", "merge_copies")
    )
    monkeypatch.setattr(local_sgd.StagedTable, "discard", Mock())

    assert rows_of(recommender.learn(train).tables["user_vectors"]) == expected
    assert (
        sum("is_first" in call.args[0].columns for call in stage_spy.call_args_list)
        == 3
    )
    base_vectors_df = (
        merge_spy.call_args.args[0].filter("vector IS NOT NULL").select("kind", "id")
    )
    assert rows_of(base_vectors_df) == [("item", item) for item in range(23)]


def test_batched_shards_train_same_network(train, monkeypatch):
    def fit_and_flatten() -> np.ndarray:
        tables = (
            replace(SMALL_NEURAL_SCORER, epochs=2, learning_rate=0.02)
            .learn(train)
            .tables
        )
        vectors = [
            row[1]
            for name in ("user_vectors", "tower")
            for row in rows_of(tables[name])
        ]
        return np.concatenate(
            [*vectors, *(row[1:3] for row in rows_of(tables["loss_curve"]))]
        )

    monkeypatch.setattr(local_sgd, "SHARD_EXAMPLES", 150)
    unbatched = fit_and_flatten()
    monkeypatch.setattr(local_sgd, "TEAM_SHARDS", 3)
    aggregate_spy = spy(monkeypatch, local_sgd, "_add_within_teams")
    assert fit_and_flatten() == pytest.approx(unbatched, abs=1e-4)
    assert [call.args[1] for call in aggregate_spy.call_args_list] == [6, 1] * 3


def test_reranks_candidates_in_batches_without_per_pair_vectors(train, monkeypatch):
    retriever = ItemKnn(10).fit(train)
    scorer = SMALL_NEURAL_SCORER.fit(train.filter("item_id != 3"))
    user_vectors, item_vectors = (
        dict(rows_of(scorer.table(f"{side}_vectors"))) for side in ("user", "item")
    )
    layers = SMALL_NEURAL_SCORER.network.layers(neural._load_tower_weights(scorer))
    expected = []
    for user, candidates in collect_ranked_lists(retriever.recommend(k=12)).items():
        known_items = [item for item in candidates if item in item_vectors]
        logits = forward(
            layers,
            np.array([user_vectors[user] + item_vectors[item] for item in known_items]),
        )[-1][:, 0]
        for rank, (neg_logit, item) in enumerate(
            sorted(zip(-logits, known_items, strict=True))[:3], 1
        ):
            expected.append(
                (
                    user,
                    rank,
                    item,
                    -neg_logit,
                    candidates.index(item) + 1,
                    len(candidates),
                )
            )

    monkeypatch.setattr(neural, "WAVE_PAIRS", 300)
    monkeypatch.setattr(neural, "BLOCK_VECTORS", 15)
    map_blocks_spy = spy(monkeypatch, neural, "map_blocks")
    assert_same_rows(neural.rerank(retriever, scorer, 12, 3).collect(), expected)
    assert map_blocks_spy.call_count == 2


def test_large_fits_that_saturate_cluster_run_sequentially(train, monkeypatch):
    examples = local_sgd.assign_shards(train.select("user_id", "item_id"), 200, 6)
    assert local_sgd.ShardedExamples(examples, 6).fits_at_once(4) == 4
    monkeypatch.setattr(local_sgd, "SMALL_BYTES", 0)
    assert local_sgd.ShardedExamples(examples, 6).fits_at_once(4) == 1


def test_train_rmse_cleans_up_shuffle_files(spark, train):
    model = BiasedSvd(n_factors=2, n_epochs=1).fit(train)
    assert not find_leftover_shuffle_files(spark, lambda: train_rmse(model, train))


def fit_factors(recommender, train) -> np.ndarray:
    tables = recommender.learn(train).tables
    return np.array(
        [
            row[-1]
            for side in ("user", "item")
            for row in rows_of(tables[f"{side}_vectors"])
        ]
    )


def test_large_als_fit_shuffles_one_shard_batch_at_a_time(train, monkeypatch):
    recommender = als.ImplicitAls(factors=4, iterations=2)
    unbatched = fit_factors(recommender, train)
    monkeypatch.setattr(als, "BLOCK_ROWS", 40)
    monkeypatch.setattr(local_sgd, "SMALL_BYTES", 0)
    map_blocks_spy = spy(monkeypatch, local_sgd, "map_blocks")
    assert fit_factors(recommender, train) == pytest.approx(unbatched, abs=1e-4)
    assert [call.args[2] for call in map_blocks_spy.call_args_list] == [5, 5] + [
        3,
        2,
    ] * 5


def test_bpr_ranks_with_float32_vectors_without_precision_loss(train, monkeypatch):
    model = BayesianPersonalizedRanking(factors=4, iterations=2).fit(train)
    float64_vectors = embeddings.augment_factors(1.0), embeddings.augment_factors(
        F.col("bias")
    )
    expected = rows_of(embeddings.rank_by_vectors(model, None, 3, *float64_vectors))
    top_unseen_spy = spy(monkeypatch, embeddings, "top_unseen")
    assert rows_of(model.recommend(k=3)) == expected
    for vectors in top_unseen_spy.call_args.args[:2]:
        assert dict(vectors.rows.dtypes)["vector"] == "array<float>"


@pytest.mark.parametrize(
    "settings",
    [BayesianPersonalizedRanking(4, iterations=12), BiasedSvd(4, n_epochs=4)],
)
def test_large_sgd_fit_shuffles_one_shard_batch_at_a_time(train, monkeypatch, settings):
    monkeypatch.setattr(local_sgd, "SHARD_EXAMPLES", 40)
    unbatched = fit_factors(settings, train)
    monkeypatch.setattr(local_sgd, "SMALL_BYTES", 0)
    monkeypatch.setattr(local_sgd, "SMALL_TEAM_SHARDS", 3)
    aggregate_spy = spy(monkeypatch, local_sgd, "_add_within_teams")
    assert fit_factors(settings, train) == pytest.approx(unbatched, abs=1e-5)
    assert [call.args[1] for call in aggregate_spy.call_args_list] == [3, 2] * 2


def test_train_rmse_aggregates_large_input_in_batches(train, monkeypatch):
    model = BiasedSvd(n_factors=2, n_epochs=1).fit(train)
    unbatched = train_rmse(model, train)
    monkeypatch.setattr(svd, "TURN_RATINGS", 80)
    stage_spy = spy(monkeypatch, svd, "stage_in_turns")
    assert train_rmse(model, train) == pytest.approx(unbatched, rel=1e-12)
    assert len(stage_spy.call_args.args[0]) == 3


def test_recommendations_are_not_shuffled_per_ground_truth(spark, train):
    ground_truth = build_ground_truth(
        train, {"all": F.col("score") > 0, "strong": F.col("score") > 2}
    )
    recommendations_df = train.selectExpr("user_id", "int(score) AS rank", "item_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics_df = evaluate_recommendations(recommendations_df, ground_truth, 3)
        assert not re.search(
            r"Exchange hashpartitioning\([^)]*truth", get_final_plan(metrics_df)
        )
    actual = rows_of(metrics_df.select("truth", "list_length", "hits", "first_hit"))
    assert actual == [("all", 3, 3, 1)] * 50 + [("strong", 3, 1, 3)] * 50
