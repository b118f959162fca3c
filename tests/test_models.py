"""Tests for the shared recommender contract and each model's fit on users with known preferences."""

from __future__ import annotations

from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.models import RECOMMENDERS, als, bpr, create, load_model
from shelfrank.models.svd import train_rmse
from shelfrank.operators import local_sgd
from shelfrank.operators.frames import create_local_df
from shelfrank.sources.scratch import stage
from shelfrank.sources.store import MissingOutputError
from tests.support import make_interactions, collect_ranked_lists, rows_of

SMALL_SETTINGS = {
    "popularity": {},
    "itemknn": {"n_neighbors": 15},
    "als": {"factors": 8, "iterations": 6, "alpha": 5.0},
    "svd": {"n_factors": 8},
    "bpr": {"factors": 16, "learning_rate": 0.05, "iterations": 40},
    "mlp": {
        "embedding_dim": 16,
        "hidden_dims": (32,),
        "learning_rate": 0.01,
        "batch_size": 64,
        "early_stopping_patience": 2,
    },
}
PERSONALISED_MODEL_TYPES = [name for name in SMALL_SETTINGS if name != "popularity"]
FIRST_ID = 2**40
TASTES = 6
CRAWLER = -1
STRANGER = 999


def generate_train_and_holdout() -> tuple[list[tuple], dict[int, int]]:
    """Generate training rows and one holdout item per user, sampled from the user's ten-item cluster.

    In addition, every user has interacted with item 0, and a crawler with all but two items.
    """
    rng = np.random.default_rng(10)
    rows = []
    holdout_items = {}
    for user in range(FIRST_ID, FIRST_ID + 360):
        preferred_items = FIRST_ID + 10 * (user % TASTES) + rng.permutation(10)[:7]
        holdout_items[user], *train_items = preferred_items.tolist()
        rows += [(user, 0, 1), *((user, item, 1 + item % 3) for item in train_items)]
    return (
        rows + [(CRAWLER, item, 1) for item in (0, *range(FIRST_ID, FIRST_ID + 58))],
        holdout_items,
    )


ROWS, HELD_OUT = generate_train_and_holdout()


@pytest.fixture(scope="module")
def train(spark):
    return stage(make_interactions(spark, ROWS).coalesce(2)).rows


@pytest.fixture(scope="module")
def models(spark, train):
    def fit_and_reload(name):
        location = create(name, SMALL_SETTINGS[name]).fit(train).store.location
        return name, load_model(spark, location)

    return dict(map_concurrently(spark, fit_and_reload, RECOMMENDERS))


def users(spark, *user_ids):
    return create_local_df(spark, zip(user_ids), "user_id bigint")


def vectors(model, side):
    return {
        row[0]: np.array(row[-1]) for row in rows_of(model.table(f"{side}_vectors"))
    }


@pytest.mark.parametrize(
    ("name", "config", "message"),
    [
        ("forest", {}, "Unknown model type 'forest'"),
        ("itemknn", {"neighbours": 5}, "Unknown settings"),
        ("als", {"factors": 0}, "factors can't be 0"),
        ("als", {"factors": 2.5}, "factors can't be 2.5"),
        ("bpr", {"learning_rate": "fast"}, "learning_rate can't be 'fast'"),
        ("mlp", {"hidden_dims": []}, "at least one layer"),
    ],
)
def test_invalid_config_is_rejected(name, config, message):
    with pytest.raises(ValueError, match=message):
        create(name, config)


def test_load_model_raises_before_fit(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="No fitted model"):
        load_model(spark, tmp_path)


@pytest.mark.parametrize("name", RECOMMENDERS)
def test_reloaded_model_preserves_params(models, name):
    assert (
        models[name].params.items() >= {"model": name, **SMALL_SETTINGS[name]}.items()
    )


@pytest.mark.parametrize("name", PERSONALISED_MODEL_TYPES)
def test_recommendations_are_unseen_sorted_and_include_holdout_items(models, name):
    recommendations_df = stage(models[name].recommend(k=5)).rows
    items_by_user = collect_ranked_lists(recommendations_df)
    seen_pairs = {row[:2] for row in ROWS}
    assert len(items_by_user.pop(CRAWLER)) == 2
    assert {
        user: len(set(items)) for user, items in items_by_user.items()
    } == dict.fromkeys(HELD_OUT, 5)
    assert not any(
        (user, item) in seen_pairs
        for user in items_by_user
        for item in items_by_user[user]
    )
    assert all(
        prev[0] != curr[0] or prev[3] >= curr[3] - 1e-6
        for prev, curr in pairwise(rows_of(recommendations_df))
    )

    # The random baseline hit rate is 1/11. Skip SVD: explicit ratings carry no cluster signal here.
    if name != "svd":
        assert (
            np.mean([HELD_OUT[user] in items_by_user[user] for user in items_by_user])
            > 0.6
        )


@pytest.mark.parametrize("name", RECOMMENDERS)
def test_only_popularity_and_svd_serve_cold_start_users(spark, models, name):
    items_by_user = collect_ranked_lists(
        models[name].recommend(users(spark, FIRST_ID, FIRST_ID, STRANGER, None), k=2)
    )
    expected_users = (
        [STRANGER, FIRST_ID] if name in ("popularity", "svd") else [FIRST_ID]
    )
    assert {user: len(items) for user, items in items_by_user.items()} == dict.fromkeys(
        expected_users, 2
    )


def test_popularity_sums_raw_scores_and_keeps_seen_items(spark):
    train = make_interactions(
        spark, [(0, 10, 1), (1, 10, 1), (2, 10, 1), (1, 20, 5), (2, 5, 3)]
    )
    recommendations_df = (
        create("popularity").fit(train).recommend(users(spark, 1, STRANGER))
    )
    assert collect_ranked_lists(recommendations_df) == {
        1: [20, 5, 10],
        STRANGER: [20, 5, 10],
    }


@pytest.mark.parametrize("name", ["svd", "bpr", "mlp"])
def test_seeded_fit_is_independent_of_partitioning_and_row_order(models, train, name):
    refitted_model = models[name].recommender.fit(
        train.repartition(5).sortWithinPartitions(F.rand(1))
    )
    assert rows_of(refitted_model.table("item_vectors")) == rows_of(
        models[name].table("item_vectors")
    )


@pytest.mark.parametrize("name", ["als", "svd", "bpr"])
def test_scores_match_saved_factors_and_biases(models, name):
    model = models[name]
    user_rows, item_rows = (
        {row[0]: row.asDict() for row in model.table(f"{side}_vectors").collect()}
        for side in ("user", "item")
    )
    for user, _, item, score in rows_of(model.recommend(k=2)):
        user_row = user_rows[user]
        item_row = item_rows[item]
        biases = (
            model.params.get("global_mean", 0)
            + user_row.get("bias", 0)
            + item_row.get("bias", 0)
        )
        assert score == pytest.approx(
            biases + np.dot(user_row["factors"], item_row["factors"]), abs=1e-12
        )


def test_svd_beats_global_mean_baseline(models, train):
    ratings = np.log1p([row[2] for row in ROWS])
    assert models["svd"].params["global_mean"] == pytest.approx(ratings.mean())
    assert train_rmse(models["svd"], train) < 0.5 * ratings.std()


def test_svd_beats_global_mean_baseline_with_near_constant_scores(spark):
    scores = [2] + [1] * (len(ROWS) - 1)
    train = make_interactions(
        spark, [(*row[:2], score) for row, score in zip(ROWS, scores, strict=True)]
    )
    assert train_rmse(create("svd").fit(train), train) < np.log1p(scores).std()


def test_als_solves_hot_key_over_all_its_rows(models, train, monkeypatch):
    monkeypatch.setattr(als, "BLOCK_ROWS", 55)
    model = create("als", SMALL_SETTINGS["als"]).fit(train)
    user_vectors = vectors(model, "user")
    item_vectors = vectors(model, "item")
    assert (len(user_vectors), len(item_vectors)) == (361, 61)

    crawled_items = {item for user, item, _ in ROWS if user == CRAWLER}
    preferences = np.array([item in crawled_items for item in item_vectors])
    item_factors = [*item_vectors.values()]
    weighted_factors = np.transpose(item_factors) * (1 + 5.0 * np.log(2) * preferences)
    expected = np.linalg.solve(
        weighted_factors @ item_factors + 0.01 * len(crawled_items) * np.eye(8),
        weighted_factors @ preferences,
    )
    assert user_vectors[CRAWLER] == pytest.approx(expected, abs=1e-4)
    assert np.mean([vector @ item_vectors[0] for vector in user_vectors.values()]) > 0.8

    unsplit_vectors = vectors(models["als"], "item")
    assert np.array(item_factors) == pytest.approx(
        np.array([*unsplit_vectors.values()]), abs=1e-3
    )


def test_multi_shard_als_matches_single_shard(train, monkeypatch):
    recommender = create("als", {"factors": 4, "iterations": 2})
    single_shard_vectors = [*vectors(recommender.fit(train), "user").values()]
    monkeypatch.setattr(als, "_MIN_SHARD_ROWS", 100)
    multi_shard_vectors = [*vectors(recommender.fit(train), "user").values()]
    assert np.array(multi_shard_vectors) == pytest.approx(
        np.array(single_shard_vectors), abs=1e-4
    )


def test_large_als_fit_is_staged_after_every_iteration(train, monkeypatch):
    recommender = create("als", {"factors": 4, "iterations": 3})
    expected = rows_of(recommender.learn(train).tables["user_vectors"])
    monkeypatch.setattr(local_sgd, "SMALL_BYTES", 0)
    monkeypatch.setattr(als, "restage", Mock(wraps=als.restage))
    assert rows_of(recommender.learn(train).tables["user_vectors"]) == expected
    assert als.restage.call_count == 3


def hit_rate(model) -> float:
    items_by_user = collect_ranked_lists(model.recommend(k=5))
    return np.mean([item in items_by_user[user] for user, item in HELD_OUT.items()])


def test_small_negative_pools_cover_every_item_in_every_shard(
    models, train, monkeypatch
):
    monkeypatch.setattr(bpr, "POOL_ITEMS", 15)
    catalog = stage(train.select("item_id").distinct())
    pools = [
        set(rows_of(bpr.deal_pools(None, step, catalog, 2, 1).select("shard", "id")))
        for step in range(16)
    ]
    assert {len(pool) for pool in pools} == {61} and len(set.union(*pools)) == 2 * 61
    assert hit_rate(models["bpr"].recommender.fit(train)) >= 0.95 * hit_rate(
        models["bpr"]
    )


def test_accuracy_with_64_shards_is_comparable_to_two_shards(
    models, train, monkeypatch
):
    monkeypatch.setattr(local_sgd, "SHARD_EXAMPLES", len(ROWS) / 64)
    assert hit_rate(models["bpr"].recommender.fit(train)) >= 0.95 * hit_rate(
        models["bpr"]
    )
    rmse = train_rmse(models["svd"].recommender.fit(train), train)
    assert rmse <= 1.05 * train_rmse(models["svd"], train)


def test_neural_model_restores_best_epoch_weights(models, train):
    model = models["mlp"]
    loss_curve = models["mlp"].loss_curve.orderBy("epoch").collect()
    (best_row,) = [row for row in loss_curve if row.kept]
    assert (
        best_row == [row for row in loss_curve if row.improved][-1]
        and best_row.holdout_loss < 0.4
    )
    assert (
        model.params["epochs_trained"]
        == len(loss_curve)
        == best_row.epoch + 2
        < model.params["epochs"]
    )

    best_epoch_model = create(
        "mlp", SMALL_SETTINGS["mlp"] | {"epochs": best_row.epoch}
    ).fit(train)
    assert rows_of(best_epoch_model.table("tower")) == rows_of(model.table("tower"))
