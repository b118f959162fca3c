"""Six recommenders with a common interface: ``create(name).fit(train).recommend(users, k)``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from shelfrank.models.als import ImplicitAls
from shelfrank.models.base import Model, Recommender
from shelfrank.models.bpr import BayesianPersonalizedRanking
from shelfrank.models.itemknn import ItemKnn
from shelfrank.models.neural import NeuralScorer
from shelfrank.models.popularity import PopularityRecommender
from shelfrank.models.svd import BiasedSvd
from shelfrank.sources.store import MissingOutputError, TableStore

RECOMMENDERS: dict[str, type[Recommender]] = {
    recommender_cls.model_type: recommender_cls
    for recommender_cls in (
        PopularityRecommender,
        BiasedSvd,
        ImplicitAls,
        BayesianPersonalizedRanking,
        ItemKnn,
        NeuralScorer,
    )
}


def create(model_type: str, config: Mapping[str, Any] | None = None) -> Recommender:
    """Create a recommender of the given type, with `config` overriding its default settings."""
    if model_type not in RECOMMENDERS:
        raise ValueError(
            f"Unknown model type '{model_type}'; choose from {list(RECOMMENDERS)}"
        )
    valid_keys = [field.name for field in fields(RECOMMENDERS[model_type])]
    unknown_keys = sorted(set(config or {}) - set(valid_keys))
    if unknown_keys:
        raise ValueError(
            f"Unknown settings {unknown_keys} for {model_type}; choose from {valid_keys}"
        )
    return RECOMMENDERS[model_type](**(config or {}))


def load_model(spark: SparkSession, location: str, version: str | None = None) -> Model:
    """Load the latest model at `location`, or the given `version`. Raise if there is none."""
    store = TableStore(spark, location, version)
    if "model_type" not in store.notes:
        raise MissingOutputError(f"No fitted model at {location}")
    return Model(create(store.notes["model_type"], store.notes["config"]), store)
