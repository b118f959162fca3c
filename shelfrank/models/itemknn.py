"""Item-based k-nearest neighbours: recommend items that co-occur with those in a user's history."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.numbers import score_sort_key
from shelfrank.kernels.votes import block_best_candidates
from shelfrank.models.base import FitResult, Model, Recommender
from shelfrank.operators.blocks import MAX_TASKS, hash_to_block, map_blocks
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.retrieval import RECOMMENDATION_SCHEMA
from shelfrank.operators.similarity import (
    SparseMatrix,
    aggregate_history_stats,
    most_similar,
    approx_most_similar,
)
from shelfrank.preparation.interactions import USER_ITEM_KEY, log_scale_scores
from shelfrank.sources.scratch import StagedTable, stage
from shelfrank.sources.store import Replace, TableStore

# Standard BM25 parameters: k1 controls score saturation and b controls length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75
# Target number of matrix entries to weight and pair per task.
ENTRIES_PER_TASK = 500_000
# Candidates for a history up to this length are aggregated and ranked in a single task.
SHORT_HISTORY = 2_000
# Approximate maximum number of votes (history item-neighbour pairs) per user block. Less than 1%
# of this isn't worth a separate task.
BLOCK_VOTES = 10_000_000
# Items with more users than this are ignored when assigning users to blocks.
COMMON_ITEM_USER_THRESHOLD = 100
# Target number of votes to aggregate per task for long histories.
TASK_VOTES = 500_000


def compute_bm25_weights(train: DataFrame) -> SparseMatrix:
    """Return the training pairs with their log-scaled score ``x``, ``idf`` and BM25 ``weight``.

    Items are treated as documents and users as terms. This down-weights very active users and very
    popular items, which carry little information about item similarity.
    """
    pairs = _seen(train)
    history_lengths = pairs.groupBy("user_id").agg(F.count("*").alias("history_length"))
    item_totals = pairs.groupBy("item_id").agg(
        F.sum("x").alias("length"), F.count("*").alias("audience")
    )
    entry_count = F.zeroifnull(F.sum("history_length"))
    users, items = run_concurrently(
        train.sparkSession,
        lambda: stage(
            history_lengths, profile=aggregate_history_stats(), entries=entry_count
        ),
        lambda: stage(
            item_totals,
            mean_length=F.avg("length"),
            largest=F.zeroifnull(F.max("audience")),
        ),
    )

    x = F.col("x")
    relative_length = F.col("length") / F.lit(items.measured["mean_length"])
    idf = F.log(F.lit(items.count)) - F.log(F.col("history_length") + 1)
    saturated_tf = (
        x * (BM25_K1 + 1) / (BM25_K1 * (1 - BM25_B + BM25_B * relative_length) + x)
    )
    # Join users last, so that pairing the entries within each history needs no extra shuffle.
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        MAX_TASKS,
        max(parallelism, math.ceil(users.measured["entries"] / ENTRIES_PER_TASK)),
    )
    pairs_by_user = lookup_join(pairs, items.rows, "item_id").repartition(
        num_partitions, "user_id"
    )
    joined = pairs_by_user.join(
        users.rows.repartition(num_partitions, "user_id").hint("shuffle_hash"),
        "user_id",
    )
    entries = joined.withColumns({"idf": idf, "weight": idf * saturated_tf}).drop(
        "length"
    )
    return SparseMatrix(
        entries, users.rows, users.measured["profile"], items.measured["largest"]
    )


def _seen(train: DataFrame) -> DataFrame:
    return log_scale_scores(train).select(*USER_ITEM_KEY, F.col("score").alias("x"))


def get_item_neighbors(model: Model) -> DataFrame:
    """Return the model's neighbours as ``(item_id, neighbor_id, similarity, rank)`` rows."""
    entries = F.posexplode(F.arrays_zip("neighbor_id", "similarity"))
    exploded = model.table("neighbors").select("item_id", entries)
    return exploded.select("item_id", "col.*", (F.col("pos") + 1).alias("rank"))


@dataclass(frozen=True)
class UserHistories:
    """The ``seen`` rows for a set of users, split into short and long histories.

    `short_rows` is an upper bound on the row count of `short`.
    """

    short: DataFrame
    short_rows: int
    long: StagedTable | None


@dataclass(frozen=True)
class ItemKnn(Recommender):
    """Keep each item's `n_neighbors` most similar items under BM25 weighting.

    Only neighbours of items in a user's history are candidates, so a user may get fewer than k
    recommendations, and unknown users get none. The ``neighbors`` table has one row per item, with
    the arrays ``neighbor_id`` and ``similarity`` in rank order, the layout every request needs.

    A `recall` below 1 enables approximate search, which may find only that fraction of the exact
    neighbours. Use it when many long histories make the exact matrix product too expensive.
    """

    model_type: ClassVar[str] = "itemknn"
    # The largest rank limit that Spark still pushes down before the shuffle.
    shortest_band: ClassVar[int] = 1_000
    n_neighbors: int = 20
    recall: float = 1.0

    def learn(self, train: DataFrame) -> FitResult:
        neighbor_struct = F.struct("rank", "neighbor_id", "similarity")
        if self.recall < 1:
            similar_pairs = approx_most_similar(
                compute_bm25_weights(train), self.n_neighbors, self.recall
            )
        else:
            similar_pairs = most_similar(compute_bm25_weights(train), self.n_neighbors)
        neighbors = (
            similar_pairs.groupBy("item_id")
            .agg(F.sort_array(F.collect_list(neighbor_struct)).alias("best"))
            .select("item_id", "best.neighbor_id", "best.similarity")
        )
        return FitResult({"neighbors": neighbors, "seen": _seen(train)})

    @classmethod
    def fit_each(cls, variants: Sequence[Self], train: DataFrame) -> list[Model]:
        """If all variants are exact, fit only the largest `n_neighbors` and derive the rest."""
        if len(variants) == 1 or any(variant.recall < 1 for variant in variants):
            return super().fit_each(variants, train)
        largest_variant = max(variants, key=lambda variant: variant.n_neighbors)
        (model,) = super().fit_each([largest_variant], train)
        return [
            model if variant == largest_variant else variant.derive_from(model)
            for variant in variants
        ]

    def derive_from(self, model: Model) -> Model | None:
        """Truncate an exact model's neighbour lists to `n_neighbors`, reusing its histories."""
        source = model.recommender
        source_store = model.store
        are_exact = isinstance(source, ItemKnn) and min(self.recall, source.recall) >= 1
        if not are_exact or self.n_neighbors > source.n_neighbors:
            return None
        truncated_cols = {
            name: F.slice(name, 1, self.n_neighbors)
            for name in ("neighbor_id", "similarity")
        }
        store = TableStore(
            source_store.spark, source_store.location, source_store.version
        ).publish_keeping(
            ("users", "seen"),
            {
                "model_type": self.model_type,
                "config": asdict(self),
                "facts": source_store.notes["facts"],
            },
            neighbors=Replace(model.table("neighbors").withColumns(truncated_cols)),
        )
        return Model(self, store)

    @classmethod
    def prepare_ranking(
        cls, models: Sequence[Model], users: DataFrame
    ) -> dict[str, Any]:
        """Precompute user histories and MinHash labels, which don't depend on the neighbours."""
        if len(models) == 1:
            return {}
        largest_model = max(models, key=lambda model: model.recommender.n_neighbors)
        histories = largest_model.recommender._histories(
            largest_model, users.select("user_id")
        )
        if _should_rank_in_blocks(
            histories.short_rows * largest_model.recommender.n_neighbors
        ):
            histories = replace(
                histories, short=stage(_with_minhash_label(histories.short)).rows
            )
        return {"histories": histories}

    def rank(
        self,
        model: Model,
        users: DataFrame | None,
        k: int,
        histories: UserHistories | None = None,
    ) -> DataFrame:
        neighbor_lists = model.table("neighbors")
        histories = histories or self._histories(model, users)

        # Short histories are ranked in user blocks. Candidates for long histories are instead
        # partitioned by user and item to avoid skew.
        num_votes = histories.short_rows * self.n_neighbors
        recommendations = _rank_in_blocks(histories.short, neighbor_lists, num_votes, k)
        if histories.long is None:
            return recommendations
        num_tasks = min(
            MAX_TASKS, 1 + histories.long.count * self.n_neighbors // TASK_VOTES
        )
        long_with_neighbors = lookup_join(
            histories.long.rows, neighbor_lists, "item_id"
        )
        return recommendations.unionByName(
            _select_top_candidates(long_with_neighbors, k, num_tasks)
        )

    def _histories(self, model: Model, users: DataFrame | None) -> UserHistories:
        short_histories = model.table("seen", users)
        long_histories = None
        if (model.store.measured("users")["longest_history"] or 0) > SHORT_HISTORY:
            heavy_users = stage(
                model.table("users").filter(F.col("history_length") > SHORT_HISTORY)
            )
            long_histories = stage(
                lookup_join(short_histories, heavy_users.rows, "user_id", "left_semi")
            )
            short_histories = lookup_join(
                short_histories, heavy_users.rows, "user_id", "left_anti"
            )

        row_count = model.size("seen")
        if users is not None and row_count * self.n_neighbors > BLOCK_VOTES:
            staged = stage(short_histories)
            short_histories = staged.rows
            row_count = staged.count
        return UserHistories(short_histories, row_count, long_histories)


def _should_rank_in_blocks(num_votes: int) -> bool:
    """Return whether there are enough votes to justify the startup cost of a Python worker."""
    return 100 * num_votes >= BLOCK_VOTES


def _rank_in_blocks(
    history: DataFrame, neighbor_lists: DataFrame, num_votes: int, k: int
) -> DataFrame:
    """Rank candidates per user block, without exploding votes into rows.

    Each neighbour list is shuffled once to every block that needs it.
    """
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    min_blocks = num_votes / BLOCK_VOTES
    if not _should_rank_in_blocks(num_votes):
        return _select_top_candidates(
            lookup_join(history, neighbor_lists, "item_id").repartition("user_id"), k
        )
    num_blocks = math.ceil(max(min_blocks, min(parallelism, 100 * min_blocks)))
    block_history = _assign_user_blocks(history, num_blocks)
    block_neighbors = lookup_join(
        block_history.select("block", "item_id").distinct(), neighbor_lists, "item_id"
    )
    block_inputs = block_history.unionByName(block_neighbors, allowMissingColumns=True)
    kernel = partial(block_best_candidates, k=k)
    return map_blocks(
        block_inputs, F.col("block"), num_blocks, kernel, RECOMMENDATION_SCHEMA
    )


def _assign_user_blocks(history: DataFrame, num_blocks: int) -> DataFrame:
    """Add each user's ``block``. Input already staged with a ``label`` is not staged again."""
    is_labelled = "label" in history.columns
    labelled = history if is_labelled else _with_minhash_label(history)
    block_history = labelled.withColumn(
        "block", hash_to_block("label", num_blocks)
    ).drop("label")
    return block_history if is_labelled else stage(block_history).rows


def _with_minhash_label(history: DataFrame) -> DataFrame:
    """Add each user's ``label``, the MinHash of their rarer items, which determines their block.

    Users with an item in common then tend to share a block, and one copy of its neighbour list.
    Common items are excluded to avoid skewed blocks; most blocks need them anyway.
    """
    common_items = (
        history.groupBy("item_id")
        .count()
        .filter(F.col("count") > COMMON_ITEM_USER_THRESHOLD)
    )
    flagged = lookup_join(history, stage(common_items).rows, "item_id", "left")
    min_hash = F.min(F.when(F.isnull("count"), F.xxhash64("item_id")))
    label = F.coalesce(min_hash.over(Window.partitionBy("user_id")), F.col("user_id"))
    return flagged.withColumn("label", label).drop("count")


def _select_top_candidates(history: DataFrame, k: int, tasks: int = 1) -> DataFrame:
    """Sum the votes per candidate and return each user's top-k unseen items.

    `history` rows must include the ``neighbor_id`` and ``similarity`` arrays. Each row also emits a
    null vote for its own item, which marks it as seen and avoids an anti-join with the history.
    With multiple `tasks`, votes are repartitioned before aggregation, because a few history rows
    explode into many candidates.
    """
    vote_structs = F.arrays_zip(
        F.array_append("neighbor_id", F.col("item_id")).alias("item_id"),
        F.col("similarity"),
    )
    votes = history.select("user_id", "x", F.inline(vote_structs))
    candidates = (
        (votes.repartition(tasks, *USER_ITEM_KEY) if tasks > 1 else votes)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum(F.col("x") * F.col("similarity")).alias("score"),
            F.bool_or(F.isnull("similarity")).alias("seen"),
        )
        .filter("NOT seen")
    )
    order_by = [score_sort_key(F.col("score")).desc(), F.asc("item_id")]
    return top_k_per_group(candidates.drop("seen"), ["user_id"], order_by, k)
