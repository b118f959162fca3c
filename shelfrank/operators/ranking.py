"""Top-k selection operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark also pushes a constant limit down to each map task, so even a very large group shuffles
    at most `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def global_top_k(df: DataFrame, k: int, rank_col: str = "rank") -> DataFrame:
    """Return the first `k` rows ordered by all columns, ranked from 1, without a full sort."""
    top_k_df = df.orderBy(*df.columns).limit(k)
    sorted_array_df = top_k_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("leaders")
    )
    exploded_df = sorted_array_df.select(F.posexplode("leaders"))
    return exploded_df.select((F.col("pos") + 1).alias(rank_col), "col.*")


def top_k_by_count(
    counts_df: DataFrame, label_col: str, count_col: str, k: int
) -> DataFrame:
    """Return rank, label and count for the `k` highest counts, breaking ties by ascending label."""
    negated_df = counts_df.select(
        (-F.col(count_col)).alias("_negated"), label_col, count_col
    )
    return global_top_k(negated_df, k).drop("_negated")


def collect_ordered_list(value_col: str, order_col: str = "rank") -> Column:
    """Return an aggregate that collects a group's non-null values, sorted by `order_col`."""
    entry = F.when(F.col(value_col).isNotNull(), F.struct(order_col, value_col))
    return F.sort_array(F.collect_list(entry))[value_col]
