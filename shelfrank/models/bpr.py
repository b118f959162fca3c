"""Bayesian personalised ranking (Rendle et al., 2009)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.factors import SGDConfig, fit_preferences
from shelfrank.models.base import FitResult, Model, Recommender
from shelfrank.models.embeddings import build_biased_model_tables, rank_by_vectors
from shelfrank.operators.blocks import hash_to_block
from shelfrank.operators.local_sgd import (
    ShardedExamples,
    assign_shards,
    compute_num_shards,
    hash_item_position,
)
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.settings import SEED
from shelfrank.sources.scratch import StagedTable, stage

# In each step, a shard samples negatives from a new random pool of about this many items (or all
# items, if there are fewer). This keeps negative sampling uniform over the catalogue.
POOL_ITEMS = 20_000
# Shards must sync item factors frequently: merging half as often can reduce hits by 20%.
_EPOCHS_PER_STEP = 10


@dataclass(frozen=True)
class BayesianPersonalizedRanking(Recommender):
    """Learn factors and item biases that score a user's seen items above sampled negatives."""

    model_type: ClassVar[str] = "bpr"
    factors: int = 100
    learning_rate: float = 0.01
    regularization: float = 0.01
    iterations: int = 100
    random_state: int = SEED

    def learn(self, train: DataFrame) -> FitResult:
        sgd_config = SGDConfig(
            self.factors,
            self.learning_rate,
            self.regularization,
            initial_spread=0.1,
            seed=self.random_state,
        )
        train_fn = partial(fit_preferences, descent=sgd_config)
        catalog = stage(
            train.groupBy("item_id").count(), pairs=F.zeroifnull(F.sum("count"))
        )
        num_shards = compute_num_shards(catalog.measured["pairs"])
        pairs = assign_shards(
            train.select(*USER_ITEM_KEY), catalog.measured["pairs"], num_shards
        )
        add_pools = partial(
            deal_pools, catalog=catalog, shards=num_shards, seed=self.random_state
        )
        merge_epochs = count(step=_EPOCHS_PER_STEP)
        snapshots = ShardedExamples(pairs, num_shards).train(
            train_fn, [self.iterations], merge_epochs, add_pools
        )
        return FitResult(
            build_biased_model_tables(
                dict(snapshots)[self.iterations], train, self.factors
            )
        )

    def rank(self, model: Model, users: DataFrame | None, k: int) -> DataFrame:
        # Biases are trained as float32, so the vectors can be shuffled as float32 losslessly.
        bias_terms = F.lit(1).cast("float"), F.col("bias").cast("float")
        user_vector, item_vector = (
            F.concat("factors", F.array(term)) for term in bias_terms
        )
        return rank_by_vectors(model, users, k, user_vector, item_vector)


def deal_pools(
    replicas: DataFrame | None, step: int, catalog: StagedTable, shards: int, seed: int
) -> DataFrame:
    """Add the negative sampling pools for one step.

    Every item is copied to the same number of shards, as replicas of kind ``pool``.
    """
    pools_per_item = min(shards, math.ceil(POOL_ITEMS * shards / max(1, catalog.count)))
    copy_ids = F.sequence(F.lit(0), F.lit(pools_per_item))
    if replicas is None:
        replicas = catalog.rows.selectExpr(
            "item_id AS id", "0 AS shard", "'item' AS kind"
        )
        copy_ids = F.array_remove(copy_ids, 0)
    else:
        copy_ids = F.when(
            F.col("is_first") & (F.col("kind") == "item"), copy_ids
        ).otherwise(F.lit([0]))
    in_pool = F.col("copy") > 0
    pool_shard = (
        hash_to_block(F.struct("id", F.lit(seed), F.lit(step)), shards) + F.col("copy")
    ) % shards
    routing_cols = {
        "shard": F.when(in_pool, pool_shard).otherwise(F.col("shard")),
        "kind": F.when(in_pool, "pool").otherwise(F.col("kind")),
        "spot": hash_item_position("id"),
    }
    return (
        replicas.withColumn("copy", F.explode(copy_ids))
        .withColumns(routing_cols)
        .drop("copy")
    )
