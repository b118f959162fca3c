"""Shared helpers for models that learn user and item embeddings.

These models save the tables ``user_vectors`` and ``item_vectors``, each with the original id,
``factors`` and an optional ``bias``, and the table ``seen`` of user-item training pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.scoring import RankingConfig, Scorer, PrunerFactory, dot_product
from shelfrank.models.base import Model
from shelfrank.operators.frames import union_with_label
from shelfrank.operators.local_sgd import get_model_vectors
from shelfrank.operators.retrieval import BLOCK_VECTORS, VectorTable, top_unseen
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.sources.scratch import stage

SIDES = ("user", "item")


def build_biased_model_tables(
    replicas_df: DataFrame, train_df: DataFrame, factors: int
) -> dict[str, DataFrame]:
    """Build the model tables from trained vectors whose last element is the bias term."""
    vector_tables = {
        f"{side}_vectors": get_model_vectors(replicas_df, side).select(
            F.col("id").alias(f"{side}_id"),
            F.get("vector", factors).cast("double").alias("bias"),
            F.slice("vector", 1, factors).alias("factors"),
        )
        for side in SIDES
    }
    return {**vector_tables, "seen": train_df.select(*USER_ITEM_KEY)}


def get_factor_table(model: Model) -> DataFrame:
    """Union the model's user and item vectors into one table, labeled by the ``kind`` column."""
    vectors_by_side = {
        side: model.table(f"{side}_vectors").withColumnRenamed(f"{side}_id", "id")
        for side in SIDES
    }
    return union_with_label("kind", vectors_by_side).withColumn(
        "factors", F.col("factors").cast("array<double>")
    )


def augment_factors(*extra_elements: Column | float) -> Column:
    """Append elements to ``factors`` so that a plain dot product can include bias terms."""
    return F.concat(
        F.col("factors").cast("array<double>"), F.array(*map(F.lit, extra_elements))
    )


def rank_by_vectors(
    model: Model,
    users: DataFrame | None,
    k: int,
    user_vector: Column,
    item_vector: Column,
    scorer: Scorer = dot_product,
    sieve: PrunerFactory | None = None,
) -> DataFrame:
    """Return the exact top-k unseen items for each of the `users` present in the model."""
    user_count = model.size("user_vectors")
    if users is not None and user_count > BLOCK_VECTORS:
        # Items are replicated to every user block, so counting the users first is worth the cost.
        staged_users = stage(users)
        users = staged_users.rows
        user_count = min(user_count, staged_users.count)
    user_vectors_df = model.table("user_vectors", users).select(
        "user_id", user_vector.alias("vector")
    )
    item_vectors_df = model.table("item_vectors").select(
        "item_id", item_vector.alias("vector")
    )
    return top_unseen(
        VectorTable(user_vectors_df, user_count),
        VectorTable(item_vectors_df, model.size("item_vectors")),
        model.table("seen", users),
        RankingConfig(k, scorer, sieve=sieve),
    )
