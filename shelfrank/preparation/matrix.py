"""Sparse user-item matrix representation of the training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_row_number
from shelfrank.preparation.interactions import USER_ITEM_KEY


@dataclass(frozen=True)
class IndexedMatrix:
    """Matrix entries with the index-to-ID mappings for users and items."""

    entries: DataFrame
    users: DataFrame
    items: DataFrame


def build_indexed_matrix(train: DataFrame) -> IndexedMatrix:
    """Assign contiguous zero-based indexes to users and items in order of first appearance."""

    def build_index_mapping(side: str) -> DataFrame:
        first_row = F.min(F.struct("timestamp", *USER_ITEM_KEY)).alias("first_row")
        first_occurrences = (
            train.groupBy(f"{side}_id").agg(first_row).select("first_row.*")
        )
        numbered = with_row_number(
            first_occurrences, ["timestamp", *USER_ITEM_KEY], "number"
        )
        return numbered.select(
            f"{side}_id", (F.col("number") - 1).alias(f"{side}_index")
        )

    users, items = map_concurrently(
        train.sparkSession, build_index_mapping, ["user", "item"]
    )
    entries = lookup_join(lookup_join(train, users, "user_id"), items, "item_id")
    return IndexedMatrix(
        entries.select(*USER_ITEM_KEY, "user_index", "item_index", "score"),
        users,
        items,
    )


def collect_seen_items(train: DataFrame) -> DataFrame:
    """Collect each user's item IDs into an ascending array for export to a serving system.

    The array grows with the user's history, so the models in this package never build it. They
    exclude seen items by joining on the user-item key instead.
    """
    return train.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.count("*").alias("seen_count"),
    )
