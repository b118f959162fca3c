"""A neural scorer that feeds learned user and item embeddings through an MLP tower."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.ceilings import LogitPruner
from shelfrank.kernels.network import (
    NetworkConfig,
    mean_losses,
    pair_logits,
    tile_best_candidates,
    train_epoch,
)
from shelfrank.models.base import FitResult, Model, Recommender
from shelfrank.models.embeddings import SIDES, rank_by_vectors
from shelfrank.operators.blocks import hash_to_block, map_blocks
from shelfrank.operators.frames import create_local_df, union_all
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.local_sgd import (
    ShardedExamples,
    assign_shards,
    compute_num_shards,
    get_model_vectors,
)
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.retrieval import BLOCK_VECTORS
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.preparation.sampling import add_negative_samples, with_holdout_role
from shelfrank.settings import DEFAULT_TOP_K, SEED
from shelfrank.sources.scratch import StagedTable, stage

# An epoch counts as an improvement only if it lowers the holdout loss by more than this.
MIN_IMPROVEMENT = 1e-4
NUM_CANDIDATES = 100
# Reranking runs in batches of about WAVE_PAIRS pairs, split into tiles of up to about PAIRS_PER_TILE.
WAVE_PAIRS = 50_000_000
PAIRS_PER_TILE = 1_500_000
_MAX_WAVES = 16
_LOSS_CURVE_SCHEMA = (
    "epoch int, train_loss double, holdout_loss double, improved boolean, kept boolean"
)


@dataclass
class EarlyStopping:
    """Track per-epoch losses and the best epoch, and decide when to stop training."""

    patience: int
    max_epochs: int
    best_epoch: int = 0
    best_loss: float = float("inf")
    curve: list[tuple[int, float, float, bool]] = field(default_factory=list)

    def record(self, train_loss: float, holdout_loss: float) -> bool:
        """Record the next epoch's losses and return whether it improved on the best epoch."""
        epoch = len(self.curve) + 1
        improved = epoch == 1 or holdout_loss < self.best_loss - MIN_IMPROVEMENT
        if improved:
            self.best_epoch, self.best_loss = epoch, holdout_loss
        self.curve.append((epoch, train_loss, holdout_loss, improved))
        return improved

    @property
    def epochs_left(self) -> int:
        """The number of epochs remaining if there is no further improvement."""
        return min(self.max_epochs, self.best_epoch + self.patience) - len(self.curve)

    @property
    def is_done(self) -> bool:
        """Whether `max_epochs` is reached or `patience` is exhausted."""
        return self.epochs_left <= 0


@dataclass(frozen=True)
class NeuralScorer(Recommender):
    """Classify training pairs against sampled negatives, with early stopping on holdout loss."""

    model_type: ClassVar[str] = "mlp"
    embedding_dim: int = 64
    hidden_dims: tuple[int, ...] = (128, 64)
    epochs: int = 50
    learning_rate: float = 0.001
    batch_size: int = 256
    negative_samples: int = 4
    early_stopping_patience: int = 5
    random_state: int = SEED

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden_dims", tuple(self.hidden_dims))
        if not self.hidden_dims:
            raise ValueError("mlp: hidden_dims must name at least one layer")
        super().__post_init__()

    @property
    def network(self) -> NetworkConfig:
        """The network configuration that is serialized to the executors."""
        return NetworkConfig(
            self.embedding_dim,
            self.hidden_dims,
            self.learning_rate,
            self.batch_size,
            self.negative_samples,
            self.random_state,
        )

    def learn(self, train: DataFrame) -> FitResult:
        early_stopping = EarlyStopping(self.early_stopping_patience, self.epochs)
        best_replicas = self._train(
            self._examples(train.select(*USER_ITEM_KEY)), early_stopping
        )
        loss_curve = [
            (*point, point[0] == early_stopping.best_epoch)
            for point in early_stopping.curve
        ]
        tables = {
            **{
                f"{s}_vectors": get_model_vectors(best_replicas, s).toDF(
                    f"{s}_id", "factors"
                )
                for s in SIDES
            },
            "tower": get_model_vectors(best_replicas, "tower"),
            "seen": train.select(*USER_ITEM_KEY),
            "loss_curve": create_local_df(
                train.sparkSession, loss_curve, _LOSS_CURVE_SCHEMA
            ),
        }
        return FitResult(tables, {"epochs_trained": len(loss_curve)})

    def _examples(self, pairs: DataFrame) -> ShardedExamples:
        """Build labelled examples. Negatives inherit their positive pair's shard and holdout flag."""
        pair_count = pairs.count()
        num_shards = compute_num_shards(pair_count * (1 + self.negative_samples))
        split_pairs = with_holdout_role(pairs, seed=self.random_state)
        sharded_pairs = assign_shards(split_pairs, pair_count, num_shards).withColumn(
            "held_out", F.col("role") == "holdout"
        )
        passthrough_cols = ["shard", "held_out", "pieces"]
        examples = add_negative_samples(
            sharded_pairs, self.negative_samples, self.random_state, passthrough_cols
        )
        return ShardedExamples(
            examples.select(*USER_ITEM_KEY, "label", *passthrough_cols), num_shards
        )

    def _train(
        self, examples: ShardedExamples, early_stopping: EarlyStopping
    ) -> DataFrame:
        """Train with early stopping and return the replicas from the best epoch.

        An epoch's losses are evaluated on its merged model at the start of the next epoch, when
        every shard has already loaded that model. If those losses could trigger a stop, they are
        evaluated first, and the next epoch is trained only if the run continues.
        """
        loss_totals = F.collect_list(F.when(F.col("kind") == "loss", F.col("vector")))
        train_shard = partial(train_epoch, network=self.network, shards=examples.shards)

        def run_epoch(
            epoch: int, previous: StagedTable | None, measure_only: bool = False
        ) -> StagedTable:
            replicas = previous.rows.filter("kind != 'loss'") if previous else None
            train_fn = partial(train_shard, epoch=epoch, measure_only=measure_only)
            return examples.stored_step(replicas, train_fn, totals=loss_totals)

        best_state = current_state = run_epoch(1, None)
        while current_state.count and not early_stopping.is_done:
            epoch, may_stop = (
                len(early_stopping.curve) + 2,
                early_stopping.epochs_left == 1,
            )
            next_state = run_epoch(epoch, current_state, measure_only=may_stop)
            improved = early_stopping.record(
                *mean_losses(next_state.measured["totals"])
            )
            if may_stop and not early_stopping.is_done:
                next_state.discard()
                next_state = run_epoch(epoch, current_state)
            if best_state is not current_state:
                (best_state if improved else current_state).discard()
            best_state = current_state if improved else best_state
            current_state = next_state
        if best_state is not current_state:
            current_state.discard()
        return best_state.rows

    def rank(self, model: Model, users: DataFrame | None, k: int) -> DataFrame:
        network_kwargs = {"network": self.network, "tower": _load_tower_weights(model)}
        scorer = partial(pair_logits, **network_kwargs)
        pruner_factory = partial(LogitPruner, **network_kwargs)
        return rank_by_vectors(
            model, users, k, F.col("factors"), F.col("factors"), scorer, pruner_factory
        )


def _load_tower_weights(model: Model) -> np.ndarray:
    """Collect the tower weights to the driver.

    Their size depends only on the hyperparameters, so they are safe to ship in task closures.
    """
    return np.float32([row.vector for row in sorted(model.table("tower").collect())])


def rerank(
    retriever: Model,
    scorer: Model,
    candidates: int = NUM_CANDIDATES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rerank each user's top `candidates` items from `retriever` with the neural `scorer`.

    Cost scales with the number of users, not the catalogue size. In addition to the standard
    recommendation columns, each row has the item's ``candidate_rank`` and the user's number of
    ``candidates``. Users and items missing from the scorer's training data are dropped.
    """
    if not isinstance(scorer.recommender, NeuralScorer):
        raise ValueError(f"The model at {scorer.store.location} is not a neural scorer")
    users = retriever.table("users")
    num_batches = min(
        _MAX_WAVES, max(1, math.ceil(retriever.size("users") * candidates / WAVE_PAIRS))
    )
    batch_col = hash_to_block(F.struct("user_id", F.lit("wave")), num_batches)
    reranked_dfs = []
    for batch_id in range(num_batches):
        batch_users = users.filter(batch_col == batch_id) if num_batches > 1 else None
        retrieved = retriever.recommend(batch_users, candidates)
        pairs = stage(
            retrieved.select(*USER_ITEM_KEY, F.col("rank").alias("candidate_rank"))
        )
        reranked_dfs.append(stage(_rerank_candidates(pairs, scorer, k)).rows)
        pairs.discard()
    return union_all(reranked_dfs)


def _rerank_candidates(pairs: StagedTable, scorer: Model, k: int) -> DataFrame:
    """Score the pairs in tiles, so that each vector is shuffled once per tile, not once per pair."""
    candidate_counts = stage(
        pairs.rows.groupBy("user_id").agg(F.count("*").cast("int").alias("candidates"))
    )
    parallelism = pairs.rows.sparkSession.sparkContext.defaultParallelism
    num_item_blocks = max(1, math.ceil(scorer.size("item_vectors") / BLOCK_VECTORS))
    min_tiles = max(parallelism, pairs.count / PAIRS_PER_TILE)
    num_user_blocks = math.ceil(
        max(min_tiles / num_item_blocks, candidate_counts.count / BLOCK_VECTORS)
    )
    tile_offset = (
        hash_to_block("user_id", num_user_blocks).cast("long") * num_item_blocks
    )
    tile_inputs = tiled_pairs = pairs.rows.withColumn(
        "tile", tile_offset + hash_to_block("item_id", num_item_blocks)
    )
    for side in SIDES:
        vector_keys = tiled_pairs.select("tile", f"{side}_id").distinct()
        vectors = lookup_join(
            vector_keys, scorer.table(f"{side}_vectors"), f"{side}_id"
        )
        tile_inputs = tile_inputs.unionByName(vectors, allowMissingColumns=True)

    network = scorer.recommender.network
    kernel = partial(
        tile_best_candidates, network=network, tower=_load_tower_weights(scorer), k=k
    )
    schema = "user_id bigint, item_id bigint, candidate_rank int, score double"
    scored = map_blocks(
        tile_inputs, F.col("tile"), num_user_blocks * num_item_blocks, kernel, schema
    )
    top_items = top_k_per_group(scored, ["user_id"], [F.desc("score"), "item_id"], k)
    reranked = top_items.join(candidate_counts.rows, "user_id")
    return reranked.select(
        "user_id", "rank", "item_id", "score", "candidate_rank", "candidates"
    )
