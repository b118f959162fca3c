"""Matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008).

The training rows are stored twice, sharded by user and by item. In each half-iteration, one side's
shards solve for their factor vectors and replicate each to the opposite side's shards that need it.
A hot id with more rows than fit in a shard is salted across shards. Its partial normal equations
are summed and solved in the same half-iteration, so the model does not depend on the sharding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.kernels.least_squares import ALSConfig, add_across_shards, solve_side
from shelfrank.kernels.replicas import REPLICA_SCHEMA
from shelfrank.models.base import CONCURRENT_FITS, FitResult, Model, Recommender
from shelfrank.models.embeddings import SIDES, rank_by_vectors
from shelfrank.operators.blocks import hash_to_block, map_blocks
from shelfrank.operators.cell_index import CellIndex
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.local_sgd import ShardedExamples, get_model_vectors
from shelfrank.operators.retrieval import VectorTable
from shelfrank.preparation.interactions import USER_ITEM_KEY, log_scale_scores
from shelfrank.settings import DEFAULT_TOP_K, SEED
from shelfrank.sources.scratch import restage, stage, stage_in_turns

# Approximate maximum rows per shard, and per salt bucket of a hot user or item.
BLOCK_ROWS = 500_000
# Shards smaller than this aren't worth the overhead of a separate task.
_MIN_SHARD_ROWS = 25_000
# Up to this many shards, each can aggregate all partial sums, saving a shuffle if no id is hot.
_DIRECT_SHARDS = 32
_ITERATIONS_PER_CHECKPOINT = 3


class _ShardedMatrix:
    """The training interactions, sharded both by user and by item."""

    def __init__(self, train: DataFrame) -> None:
        spark = train.sparkSession
        ratings = log_scale_scores(train).select(*USER_ITEM_KEY, "score")
        num_rows = ratings.count()
        num_cores = spark.sparkContext.defaultParallelism
        self.shards = max(
            1,
            min(num_cores, num_rows // _MIN_SHARD_ROWS),
            math.ceil(num_rows / BLOCK_ROWS),
        )
        self.seen = ratings.select(*USER_ITEM_KEY)
        self._other = dict([SIDES, SIDES[::-1]])

        for side, other_side in self._other.items():
            counts = train.groupBy(f"{side}_id").agg(F.count("*").alias(f"{side}_rows"))
            salt = hash_to_block(
                f"{other_side}_id", F.ceil(F.col(f"{side}_rows") / BLOCK_ROWS)
            )
            shard = (hash_to_block(f"{side}_id", self.shards) + salt) % self.shards
            ratings = lookup_join(ratings, counts, f"{side}_id").withColumn(
                f"{side}_shard", shard
            )
        staged_ratings = stage(
            ratings, hot=F.bool_or(F.greatest("user_rows", "item_rows") > BLOCK_ROWS)
        )

        def build_shards(side: str) -> tuple[str, ShardedExamples]:
            other_side = self._other[side]
            entries = staged_ratings.rows.selectExpr(
                f"{side}_shard AS shard",
                f"{side}_id AS id",
                f"{other_side}_id AS partner",
                "score",
                f"{side}_rows AS rows",
                f"{other_side}_shard AS wanted_by",
            )
            return side, ShardedExamples(entries, self.shards)

        self._sides = dict(map_concurrently(spark, build_shards, SIDES))
        self.fits_at_once = self._sides["user"].fits_at_once(CONCURRENT_FITS)
        self._turns = self._sides["user"].turns()
        is_small_single_batch = len(self._turns) == 1 and self.shards <= _DIRECT_SHARDS
        self._direct = is_small_single_batch and not staged_ratings.measured["hot"]
        staged_ratings.discard()

    def solve(
        self, side: str, fixed_factors: DataFrame | None, objective: ALSConfig
    ) -> list[DataFrame]:
        """Solve one side given the other side's replicated factors, or initialise randomly if None.

        Returns one DataFrame per batch of shards. The caller must checkpoint them if
        `needs_storing` is true, and then pass the result to `replicas`.
        """
        other_side = None if fixed_factors is None else self._other[side]
        solve_fn = partial(
            solve_side,
            side=side,
            other=other_side,
            objective=objective,
            shards=self.shards,
        )
        solve_fn = partial(solve_fn, direct=self._direct)
        solve_batch = partial(
            self._sides[side].visit, fixed_factors, solve_fn, REPLICA_SCHEMA
        )
        return list(map(solve_batch, self._turns))

    def needs_storing(self, side: str, iteration: int) -> bool:
        """Return whether to checkpoint: `replicas` reads the result twice, or shuffle cleanup is due."""
        is_checkpoint_due = (
            self._sides[side].is_large or iteration % _ITERATIONS_PER_CHECKPOINT == 0
        )
        return not self._direct or (side == "item" and is_checkpoint_due)

    def replicas(self, side: str, solved: DataFrame, objective: ALSConfig) -> DataFrame:
        """Aggregate partial sums across shards. Vectors that are already solved skip the shuffle."""
        if self._direct:
            return solved
        aggregate_fn = partial(
            add_across_shards, side=side, width=objective.factors, shards=self.shards
        )
        is_vector = F.col("kind") == side
        shard = F.col("shard")
        aggregated = map_blocks(
            solved.filter(~is_vector), shard, self.shards, aggregate_fn, REPLICA_SCHEMA
        )
        return solved.filter(is_vector).unionByName(aggregated)


@dataclass(frozen=True)
class ImplicitAls(Recommender):
    """Implicit-feedback ALS. Fits dot products to 1 for training pairs, with confidence
    ``1 + alpha * ln(1 + score)``, and to 0 for all other pairs, with confidence 1.

    The L2 penalty on each vector is `regularization` times its number of interactions.
    """

    model_type: ClassVar[str] = "als"
    factors: int = 100
    regularization: float = 0.01
    alpha: float = 1.0
    iterations: int = 15
    random_state: int = SEED

    def learn(self, train: DataFrame) -> FitResult:
        return self._factorize(_ShardedMatrix(train))

    @classmethod
    def learn_each(cls, variants: Sequence[Self], train: DataFrame) -> list[FitResult]:
        """Fit every hyperparameter variant, reusing a single sharded matrix."""
        matrix = _ShardedMatrix(train)
        factorize = partial(cls._factorize, matrix=matrix)
        return map_concurrently(
            train.sparkSession, factorize, variants, matrix.fits_at_once
        )

    def rank(self, model: Model, users: DataFrame | None, k: int) -> DataFrame:
        return rank_by_vectors(model, users, k, F.col("factors"), F.col("factors"))

    def _factorize(self, matrix: _ShardedMatrix) -> FitResult:
        objective = ALSConfig(
            self.factors, self.regularization, self.alpha, self.random_state
        )
        item_factors, checkpoint = None, None

        def update_factors(
            side: str, fixed_factors: DataFrame | None, iteration: int
        ) -> DataFrame:
            nonlocal checkpoint
            solved, *remaining = matrix.solve(side, fixed_factors, objective)
            is_final = (side, iteration) == ("item", self.iterations)
            if is_final or matrix.needs_storing(side, iteration):
                staged = (
                    stage_in_turns([solved, *remaining])
                    if remaining
                    else restage(checkpoint, solved)
                )
                if remaining and checkpoint:
                    checkpoint.discard()
                solved, checkpoint = staged.rows, None if is_final else staged
            return matrix.replicas(side, solved, objective)

        user_factors = update_factors("user", None, 0)
        for iteration in range(1, self.iterations + 1):
            item_factors = update_factors("item", user_factors, iteration)
            user_factors = update_factors("user", item_factors, iteration)
        replicas = {"user": user_factors, "item": item_factors}
        vectors = {
            f"{side}_vectors": get_model_vectors(df, side).toDF(f"{side}_id", "factors")
            for side, df in replicas.items()
        }
        return FitResult({**vectors, "seen": matrix.seen})


def recommend_approx(
    model: Model, k: int = DEFAULT_TOP_K, recall: float = 0.95
) -> DataFrame:
    """Return approximate top-k lists for all known users, targeting `recall` against exact search."""

    def load_vectors(side: str) -> VectorTable:
        table_name = f"{side}_vectors"
        return VectorTable(
            model.table(table_name).withColumnRenamed("factors", "vector"),
            model.size(table_name),
        )

    if not model.size("item_vectors"):
        return model.recommend(k=k)
    return (
        CellIndex(load_vectors("item"))
        .search(load_vectors("user"), model.table("seen"), k, recall)
        .lists
    )
