"""Biased matrix factorisation, which treats log-scaled scores as explicit ratings."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.kernels.factors import SGDConfig, fit_ratings
from shelfrank.models.base import CONCURRENT_FITS, FitResult, Model, Recommender
from shelfrank.models.embeddings import (
    build_biased_model_tables,
    augment_factors,
    rank_by_vectors,
)
from shelfrank.models.popularity import cross_join_ranking
from shelfrank.operators.blocks import MAX_TURNS, hash_to_block
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.local_sgd import (
    ShardedExamples,
    assign_shards,
    compute_num_shards,
)
from shelfrank.operators.ordering import with_row_number
from shelfrank.operators.ranking import global_top_k
from shelfrank.preparation.interactions import USER_ITEM_KEY, log_scale_scores
from shelfrank.settings import SEED
from shelfrank.sources.scratch import stage_in_turns

# Up to this k, the top items are collected in a single task. A larger k uses a distributed sort.
_SHORT_LIST_THRESHOLD = 1_000
# Above this many ratings, the squared error is aggregated in batches of users.
TURN_RATINGS = 2_000_000


def _merges() -> Iterator[int]:
    """Yield the epochs after which shards are merged: 2, 4, 7, 11, 17, 26, ...

    Merges are more frequent early in training, while the vectors are changing quickly.
    """
    epoch = 1
    while True:
        epoch += 1 + epoch // 2
        yield epoch


@dataclass(frozen=True)
class BiasedSvd(Recommender):
    """Predict a score as global mean + user bias + item bias + the dot product of the factors.

    Cold-start users are scored with only the global mean and item biases.
    Without `log_scores`, outliers in the raw scores can make SGD diverge.
    """

    model_type: ClassVar[str] = "svd"
    n_factors: int = 50
    n_epochs: int = 20
    lr_all: float = 0.005
    reg_all: float = 0.02
    log_scores: bool = True
    random_state: int = SEED

    def ratings(self, train: DataFrame) -> DataFrame:
        """Return the training rows with the regression target in ``score``."""
        return log_scale_scores(train) if self.log_scores else train

    def _descent(self, rating_stddev: float) -> SGDConfig:
        """Build the SGD config for ratings with the given standard deviation.

        Random initialisation adds noise of 10% of that value, so it doesn't mask small differences.
        """
        init_stddev = math.sqrt(0.1 * rating_stddev / math.sqrt(self.n_factors))
        return SGDConfig(
            self.n_factors, self.lr_all, self.reg_all, init_stddev, self.random_state
        )

    def learn(self, train: DataFrame) -> FitResult:
        return self.learn_each([self], train)[0]

    @classmethod
    def learn_each(cls, variants: Sequence[Self], train: DataFrame) -> list[FitResult]:
        """Train all variants. Those that differ only in `n_epochs` are snapshots of one SGD run."""
        fit_results = {}
        for log_scores in {variant.log_scores for variant in variants}:
            group = [
                variant for variant in variants if variant.log_scores == log_scores
            ]
            fit_results.update(
                zip(group, cls._learn_same_ratings(group, train), strict=True)
            )
        return [fit_results[variant] for variant in variants]

    @classmethod
    def _learn_same_ratings(
        cls, variants: Sequence[Self], train: DataFrame
    ) -> list[FitResult]:
        ratings = variants[0].ratings(train)
        rating_stats = ratings.agg(
            F.count("*"), F.avg("score"), F.round(F.stddev_pop("score"), 6)
        )
        row_count, mean, stddev = rating_stats.first()
        num_shards = compute_num_shards(row_count)
        residuals = assign_shards(ratings, row_count, num_shards).select(
            "shard",
            *USER_ITEM_KEY,
            (F.col("score") - F.lit(mean)).alias("residual"),
            "pieces",
        )
        examples = ShardedExamples(residuals, num_shards)
        sgd_configs = {variant: variant._descent(stddev or 0) for variant in variants}

        def run_sgd(config: SGDConfig) -> tuple[SGDConfig, dict[int, DataFrame]]:
            snapshot_epochs = [
                variant.n_epochs
                for variant in variants
                if sgd_configs[variant] == config
            ]
            train_fn = partial(fit_ratings, descent=config)
            return config, dict(examples.train(train_fn, snapshot_epochs, _merges()))

        # Train the configs with the most factors first, while few finished models occupy disk.
        distinct_configs = sorted(set(sgd_configs.values()), reverse=True)
        num_threads = examples.fits_at_once(CONCURRENT_FITS)
        snapshots = dict(
            map_concurrently(train.sparkSession, run_sgd, distinct_configs, num_threads)
        )
        return [
            FitResult(
                build_biased_model_tables(
                    snapshots[sgd_configs[v]][v.n_epochs], train, v.n_factors
                ),
                {"global_mean": mean},
            )
            for v in variants
        ]

    def rank(self, model: Model, users: DataFrame | None, k: int) -> DataFrame:
        baseline = F.lit(model.params["global_mean"]) + F.col("bias")
        # Appending 1 + bias makes an item's norm track its maximum score, so most items are pruned
        # without scoring. Per-user terms don't affect the ranking and are added afterwards.
        top_items = rank_by_vectors(
            model, users, k, augment_factors(1.0), augment_factors(1 + F.col("bias"))
        )
        user_biases = model.table("user_vectors").select("user_id", "bias")
        prediction = F.col("score") - 1 + baseline
        recommendations = (
            lookup_join(top_items, user_biases, "user_id")
            .withColumn("score", prediction)
            .drop("bias")
        )
        if users is None:
            return recommendations
        cold_start_users = users.join(model.table("users"), "user_id", "left_anti")
        baseline_scores = model.table("item_vectors").select(
            (-baseline).alias("negated"), "item_id", baseline.alias("score")
        )
        if k <= _SHORT_LIST_THRESHOLD:
            fallback_items = global_top_k(baseline_scores, k)
        else:
            ranked = with_row_number(baseline_scores, ["negated", "item_id"], "rank")
            fallback_items = ranked.filter(F.col("rank") <= k)
        return recommendations.unionByName(
            cross_join_ranking(cold_start_users, fallback_items)
        )


def train_rmse(model: Model, train: DataFrame) -> float | None:
    """Compute the root mean squared error of a `BiasedSvd` model on its training ratings."""
    users = model.table("user_vectors").toDF("user_id", "user_bias", "p")
    items = model.table("item_vectors").toDF("item_id", "item_bias", "q")
    products = F.zip_with("p", "q", lambda p, q: p.cast("double") * q)
    baseline = (
        F.lit(model.params["global_mean"]) + F.col("user_bias") + F.col("item_bias")
    )
    error = F.col("score") - F.aggregate(products, baseline, lambda acc, x: acc + x)
    num_batches = min(MAX_TURNS, max(1, math.ceil(model.size("seen") / TURN_RATINGS)))

    def sum_squared_errors(batch_id: int) -> DataFrame:
        in_batch = hash_to_block("user_id", num_batches) == batch_id
        ratings = model.recommender.ratings(train).filter(in_batch)
        joined = lookup_join(
            lookup_join(ratings, items, "item_id"), users.filter(in_batch), "user_id"
        )
        return joined.select(F.pow(error, 2).alias("square")).agg(
            F.sum("square").alias("total"), F.count("square").alias("ratings")
        )

    # Staging each batch's one-row result frees its join shuffle files, which hold a vector per rating.
    batch_sums = stage_in_turns(
        [sum_squared_errors(batch_id) for batch_id in range(num_batches)]
    )
    rmse = (
        batch_sums.rows.coalesce(1)
        .agg(F.sqrt(F.try_divide(F.sum("total"), F.sum("ratings"))))
        .first()
    )
    batch_sums.discard()
    return rmse[0]
