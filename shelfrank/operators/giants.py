"""Item similarity contributed by heavy users ("giants"), who have seen a very large number of items.

Enumerating all item pairs in such a history is infeasible, however well it is partitioned. But with
only a few heavy users, each item has a short weight vector, and their contribution to a similarity
is a dot product. For pairs that also share a regular user, that product is added where the pair is
generated. For all other pairs, an item dominated by k others on every weight and on the ID cannot
be in any top k. Only a few hundred candidates survive this pruning, so scoring all items against
them is exact and takes roughly linear time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.scoring import RankingConfig
from shelfrank.kernels.similarity import giants_similarity, undominated
from shelfrank.operators.blocks import hash_to_block, map_blocks
from shelfrank.operators.retrieval import BLOCK_VECTORS, VectorTable, top_unseen
from shelfrank.sources.scratch import stage

_UNSEEN_SENTINEL = -1.0
_ITEM_VECTOR_SCHEMA = "item_id bigint, vector array<double>"


class HeavyUsers:
    """Heavy users' weights, pivoted to one ``vector`` per item. A user's weights share one sign."""

    def __init__(self, entries: DataFrame, user_ids: Sequence[int]) -> None:
        weights = [
            F.max(F.when(F.col("user_id") == user_id, F.abs("weight")))
            for user_id in user_ids
        ]
        vector = F.array(
            *(F.coalesce(weight, F.lit(_UNSEEN_SENTINEL)) for weight in weights)
        )
        heavy_entries_df = entries.filter(F.col("user_id").isin(*user_ids))
        grouped_by_item = heavy_entries_df.groupBy("item_id", "audience")
        staged_items = stage(grouped_by_item.agg(vector.alias("vector")))
        self.vectors = staged_items.rows
        self._items = replace(staged_items, rows=staged_items.rows.drop("audience"))

    def best_pairs(self, k: int) -> DataFrame:
        """Return ``(item_id, neighbor_id, by_giants)`` for each item's top `k` heavy-user neighbors."""
        queries_df = self._items.rows.withColumnRenamed("item_id", "user_id")
        self_pairs_df = queries_df.select("user_id", F.col("user_id").alias("item_id"))
        ranking = RankingConfig(k, giants_similarity, rounded=True)
        top_k_df = top_unseen(
            VectorTable(queries_df, self._items.count),
            self._leaders(k + 1),
            self_pairs_df,
            ranking,
        )
        return top_k_df.selectExpr(
            "user_id AS item_id", "item_id AS neighbor_id", "score AS by_giants"
        )

    def _leaders(self, k: int) -> VectorTable:
        """Return top-`k` candidates, pruning dominated items per block until gains diminish."""
        candidates = self._items
        prune = partial(undominated, k=k)
        while True:
            previous_count = candidates.count
            num_blocks = math.ceil(candidates.count / BLOCK_VECTORS)
            block_id = hash_to_block("item_id", num_blocks)
            candidates = stage(
                map_blocks(
                    candidates.rows, block_id, num_blocks, prune, _ITEM_VECTOR_SCHEMA
                )
            )
            if num_blocks == 1 or candidates.count > previous_count / 2:
                return VectorTable(candidates.rows, candidates.count)
