"""Tests for when a model can be derived from a saved model and when it must be refitted."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfrank.jobs import train as training
from shelfrank.jobs.stages import Workspace, reproduce
from shelfrank.models import ItemKnn, PopularityRecommender, itemknn, load_model
from shelfrank.models.itemknn import get_item_neighbors
from shelfrank.operators.frames import create_local_df
from shelfrank.quality.contracts import INTERACTIONS_CONTRACT
from shelfrank.settings import PipelineParameters, SplitSettings
from shelfrank.sources.shop import EVENTS_SCHEMA
from shelfrank.tracking.ledger import RunTracker
from tests.shops import write_simple_shop
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    day_timestamp,
    make_interactions,
    day_epoch_ms,
    rows_of,
    stopping_at,
)


@pytest.fixture
def shop(spark, tmp_path):
    return write_simple_shop(spark, tmp_path / "sources")


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "work"))


@pytest.fixture
def fits(monkeypatch):
    monkeypatch.setattr(itemknn, "most_similar", Mock(wraps=itemknn.most_similar))
    return itemknn.most_similar


def train_and_load_model(shop, workspace, n_neighbors, **overrides):
    parameters = replace(
        PipelineParameters("itemknn", {"n_neighbors": n_neighbors}), **overrides
    )
    assert (
        reproduce(shop, workspace, parameters, ["preprocess", "train"])["train"]
        == "ran"
    )
    return load_model(shop.spark, workspace.model)


def assert_same_model(actual, expected):
    assert actual.params == expected.params
    assert_same_rows(
        get_item_neighbors(actual).collect(), get_item_neighbors(expected).collect()
    )
    for table_name in ("users", "seen"):
        assert rows_of(actual.table(table_name)) == rows_of(expected.table(table_name))


def test_reducing_neighbors_does_not_rescan_training_data(
    shop, workspace, fits, monkeypatch
):
    monkeypatch.setattr(
        training, "describe_dataset", Mock(wraps=training.describe_dataset)
    )
    base_model = train_and_load_model(shop, workspace, 6)
    derived_model = train_and_load_model(shop, workspace, 2)
    assert (fits.call_count, training.describe_dataset.call_count) == (1, 1)
    assert rows_of(get_item_neighbors(derived_model)) == rows_of(
        get_item_neighbors(base_model).filter("rank <= 2")
    )

    datasets_df = RunTracker(shop.spark, workspace.ledger).datasets()
    first, second = datasets_df.select("dataset", "data_version", "row_count").collect()
    assert first == second
    expired_dirs = derived_model.store.expired_folders()
    assert not any(
        directory in path
        for directory in expired_dirs
        for path in derived_model.table("seen").inputFiles()
    )


def test_changed_training_data_triggers_refit(shop, workspace, fits):
    split = SplitSettings(min_item_rows=2)
    train_and_load_model(shop, workspace, 6)
    train_and_load_model(shop, workspace, 5, split=split)
    append_parquet_file(
        Path(shop.folder),
        "shop_events",
        [(day_epoch_ms(0), 99, "view", 1, None)],
        EVENTS_SCHEMA,
    )
    train_and_load_model(shop, workspace, 4, split=split)
    assert fits.call_count == 3
    assert (
        RunTracker(shop.spark, workspace.ledger)
        .datasets()
        .filter("row_count = 181")
        .count()
        == 1
    )


def test_interrupted_derivation_is_not_reused_as_base_model(shop, workspace):
    base_model = train_and_load_model(shop, workspace, 6)
    with stopping_at(workspace.model, after_commit=True):
        train_and_load_model(shop, workspace, 2)
    assert_same_model(train_and_load_model(shop, workspace, 6), base_model)


@pytest.mark.parametrize("kept", ["true", "false"], ids=["odd rows", "no rows"])
def test_derived_model_matches_fitted_model(spark, kept):
    rng = random.Random(3)
    # Synthetic edge cases: tied scores, duplicate user-item pairs and null IDs.
    triples = [
        (rng.randrange(25), rng.randrange(12), rng.choice([1, 3])) for _ in range(120)
    ]
    null_id_rows = [
        (None, 1, 1, 1.0, day_timestamp(0)),
        (1, None, 1, None, day_timestamp(0)),
    ]
    interactions_df = make_interactions(spark, triples).union(
        create_local_df(spark, null_id_rows, INTERACTIONS_CONTRACT.schema)
    )
    train_df = interactions_df.filter(kept)

    base_model = ItemKnn(8).fit(train_df)
    assert_same_model(ItemKnn(3).derive_from(base_model), ItemKnn(3).fit(train_df))
    for incompatible in (ItemKnn(9), ItemKnn(3, recall=0.9), PopularityRecommender()):
        assert incompatible.derive_from(base_model) is None
    assert (
        ItemKnn(3).derive_from(replace(base_model, recommender=ItemKnn(8, recall=0.9)))
        is None
    )
