"""Transitive closure of a parent-child table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import stage


def find_ancestors(tree_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return distinct ``(node_col, ancestor)`` pairs, counting each node as its own ancestor.

    Each iteration doubles the maximum path length, so a tree of depth d takes log2(d) iterations.
    A path that enters a cycle stops growing, because only the shortest distance to each ancestor
    is kept.
    """
    self_paths_df = tree_df.select(
        node_col, F.col(node_col).alias("ancestor"), F.lit(0).alias("distance")
    )
    parent_paths_df = tree_df.select(
        node_col, F.col(parent_col).alias("ancestor"), F.lit(1).alias("distance")
    )
    paths_df = self_paths_df.unionByName(parent_paths_df.dropna())
    max_distance = 1
    previous_closure = None
    while True:
        shortest_df = paths_df.groupBy(node_col, "ancestor").agg(
            F.min("distance").alias("distance")
        )
        closure = stage(shortest_df, longest=F.max("distance"))
        if previous_closure:
            previous_closure.discard()
        if (closure.measured["longest"] or 0) < max_distance:
            return closure.rows.select(node_col, "ancestor")

        frontier_df = closure.rows.filter(F.col("distance") == max_distance).select(
            node_col, F.col("ancestor").alias("via")
        )
        extended_df = lookup_join(
            frontier_df, closure.rows.withColumnRenamed(node_col, "via"), "via"
        ).select(
            node_col, "ancestor", (F.col("distance") + max_distance).alias("distance")
        )
        paths_df = closure.rows.unionByName(extended_df)
        max_distance = 2 * max_distance
        previous_closure = closure
