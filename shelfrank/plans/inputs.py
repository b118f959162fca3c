"""Upstream pipeline stages that the named queries depend on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.jobs.preprocess import preprocess
from shelfrank.jobs.stages import Workspace
from shelfrank.jobs.train import get_or_create_splits
from shelfrank.models import Model, Recommender, create, load_model
from shelfrank.preparation.splits import Splits
from shelfrank.settings import PRODUCTION_PARAMETERS
from shelfrank.sources.scratch import new_scratch_dir
from shelfrank.sources.shop import ShopSource
from shelfrank.sources.store import TableStore
from shelfrank.tracking.ledger import RunTracker


class QueryInputs:
    """Source tables and lazily built upstream outputs for a query, in a new scratch workspace."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.shop = ShopSource(spark, source_dir)
        self.workspace = Workspace(new_scratch_dir(spark, "query").path)

    def location(self, name: str) -> str:
        """Return the workspace path for the query output called `name`."""
        return f"{self.workspace.folder}/{name}"

    @cached_property
    def interactions_store(self) -> TableStore:
        """The preprocess stage output. Later runs never reuse it, so no sources are recorded."""
        return preprocess(self.shop, self.workspace.interactions, sources={})

    @cached_property
    def interactions(self) -> DataFrame:
        """The stored interactions table."""
        return self.interactions_store.read("interactions")

    @cached_property
    def splits(self) -> Splits:
        """The stored k-core splits."""
        return get_or_create_splits(self.interactions_store)

    @cached_property
    def ledger(self) -> RunTracker:
        """The run tracker scoped to this query's workspace."""
        return RunTracker(self.shop.spark, self.workspace.ledger)

    def fit(self, recommender: Recommender) -> Model:
        """Fit a model on the train split, save it to the workspace and return it reloaded."""
        model_path = self.location(recommender.model_type)
        recommender.fit(self.splits.train, model_path)
        return load_model(self.shop.spark, model_path)

    @cached_property
    def production_model(self) -> Model:
        """The item-KNN model fitted with the production parameters."""
        return self.fit(
            create(PRODUCTION_PARAMETERS.model_type, PRODUCTION_PARAMETERS.model_config)
        )

    def production_and(self, other: Recommender) -> list[Model]:
        """Fit the production model and `other` concurrently and return both models."""
        train_df = self.splits.train
        return run_concurrently(
            self.shop.spark, lambda: self.production_model, lambda: other.fit(train_df)
        )
