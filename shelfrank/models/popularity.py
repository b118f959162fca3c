"""The popularity baseline against which other models are compared."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.base import FitResult, Model, Recommender
from shelfrank.operators.blocks import explode_block_ids
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_row_number
from shelfrank.sources.scratch import stage

_LIST_CHUNK_SIZE = 1_000


@dataclass(frozen=True)
class PopularityRecommender(Recommender):
    """Rank items by total raw score. Every user gets the same list, including seen items."""

    model_type: ClassVar[str] = "popularity"

    def learn(self, train: DataFrame) -> FitResult:
        item_totals = train.groupBy("item_id").agg(F.sum("score").alias("score"))
        order_by = [F.desc("score"), F.asc("item_id")]
        return FitResult({"ranking": with_row_number(item_totals, order_by, "rank")})

    def rank(self, model: Model, users: DataFrame | None, k: int) -> DataFrame:
        top_items = model.table("ranking").filter(F.col("rank") <= k)
        return cross_join_ranking(
            model.table("users") if users is None else users, top_items
        )


def cross_join_ranking(users: DataFrame, ranking: DataFrame) -> DataFrame:
    """Cross join `users` with `ranking`, whose ranks must be consecutive and start at 1.

    The ranking is joined in chunks, so even a full catalogue is never collected in one place.
    """
    chunk_id = F.floor((F.col("rank") - 1) / _LIST_CHUNK_SIZE).alias("section")
    entry = F.struct(F.col("rank").cast("int").alias("rank"), "item_id", "score")
    chunks = stage(
        ranking.groupBy(chunk_id).agg(F.collect_list(entry).alias("entries"))
    )
    user_chunks = users.select(
        "user_id", explode_block_ids(max(1, chunks.count)).alias("section")
    )
    return lookup_join(user_chunks, chunks.rows, "section").select(
        "user_id", F.inline("entries")
    )
