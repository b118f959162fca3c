"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import restage, stage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, given edges (``node``, ``parent``) with parent < node.

    The root is the smallest node in the component and has no output row of its own. Each iteration
    links a node to the smallest parent of its smallest parent, and relinks its other edges to the
    parents of both endpoints. This halves path lengths, so the iteration count is logarithmic in
    the component size (Liu and Tarjan, 2019). To handle skew, high-degree nodes are aggregated
    before the shuffle, and their joins can be split across tasks.
    """
    state = stage(edges_df.select("node", "parent").distinct(), moved=F.count("*"))
    while state.measured["moved"]:
        min_parent_df = state.rows.groupBy("node").agg(F.min("parent").alias("own"))
        joined_df = lookup_join(state.rows, min_parent_df, "node")
        joined_df = lookup_join(
            joined_df, min_parent_df.toDF("parent", "above"), "parent", "left"
        )
        is_extra_edge = F.col("parent") != F.col("own")
        src = F.when(is_extra_edge, F.col("own")).otherwise(F.col("node"))
        dst = F.coalesce("above", "parent")
        relinked_df = (
            joined_df.filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .agg(F.bool_or(is_extra_edge | F.col("above").isNotNull()).alias("moved"))
        )
        state = restage(state, relinked_df, moved=F.count_if("moved"))
    return state.rows.select("node", F.col("parent").alias("root"))
