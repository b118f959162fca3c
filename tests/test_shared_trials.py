"""Tests that item-kNN models in a parameter grid compute their shared data only once."""

from __future__ import annotations

import random

import pytest
from shelfrank.models import ItemKnn, itemknn
from shelfrank.operators.frames import create_local_df
from shelfrank.preparation.splits import Splits
from shelfrank.quality.contracts import INTERACTIONS_CONTRACT
from tests.support import assert_same_rows, day_timestamp, make_interactions

MODEL_VARIANTS = [ItemKnn(2), ItemKnn(8)]


@pytest.fixture(scope="module")
def splits(spark):
    rng = random.Random(5)
    # Synthetic data with tied scores, duplicate pairs, a crawler and null IDs.
    random_rows = [
        (rng.randrange(30), rng.randrange(25), rng.choice([1, 2, 3]))
        for _ in range(200)
    ]
    crawler_rows = [(99, item, 1 if item < 20 else 3) for item in range(22)]
    null_id_rows = [
        (None, 1, 1, 1.0, day_timestamp(0)),
        (1, None, 1, None, day_timestamp(0)),
    ]
    df = make_interactions(spark, random_rows + crawler_rows)
    df = df.union(create_local_df(spark, null_id_rows, INTERACTIONS_CONTRACT.schema))
    return Splits(df.selectExpr("*", "if(score = 3, 'val', 'train') AS split"), 25)


@pytest.fixture(scope="module")
def models(splits):
    return ItemKnn.fit_each(MODEL_VARIANTS, splits.train)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(itemknn, "BLOCK_VOTES", 200)
    monkeypatch.setattr(itemknn, "SHORT_HISTORY", 15)


def test_grid_models_share_stored_user_histories(models):
    assert [model.recommender for model in models] == MODEL_VARIANTS
    for table in ("users", "seen"):
        assert (
            len({frozenset(model.table(table).inputFiles()) for model in models}) == 1
        )


@pytest.mark.parametrize(
    "ids", [[1, 1, 2, 3, 99, None, -7], []], ids=["odd users", "no users"]
)
def test_shared_histories_give_same_recommendations(spark, models, small_blocks, ids):
    users_df = create_local_df(spark, zip(ids), "user_id bigint")
    shared_kwargs = ItemKnn.prepare_ranking(models, users_df)
    for model in models:
        recommendations = model.recommend(users_df, **shared_kwargs).collect()
        assert bool(recommendations) == bool(ids)
        assert_same_rows(recommendations, model.recommend(users_df).collect())
