"""Compute the k-core of the user-item graph by iteratively pruning low-degree users and items.

Removals cascade: a few passes remove many nodes, followed by a long tail of passes that remove
very few. Large passes shuffle the edges and stage the remainder in shared storage. In the tail,
the removed IDs are few enough to broadcast, so the edges are scanned without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.frames import create_local_df
from shelfrank.operators.joins import filter_by_ids, lookup_join
from shelfrank.sources.scratch import StagedTable, restage

# Maximum number of IDs to broadcast (tens of megabytes).
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class KCore:
    """The users and items in the k-core, and the item count."""

    users: DataFrame
    items: DataFrame
    item_count: int
    broadcast_ids: int = MAX_BROADCAST_IDS

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows whose user and item are both in the k-core."""
        core_user_rows = filter_by_ids(df, self.users, "user_id", self.broadcast_ids)
        return filter_by_ids(core_user_rows, self.items, "item_id", self.broadcast_ids)


def find_kcore(
    edges: DataFrame,
    min_user_rows: int,
    min_item_rows: int,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> KCore:
    """Find the largest subgraph in which every user and item meets its minimum degree.

    ``spare`` is a node's degree slack: the number of edges it can lose and still meet the minimum.
    Pruning items lowers user degrees, and pruning the users that fall below the minimum lowers
    item degrees in turn. This repeats until no further items are pruned.
    """
    is_below_min = F.col("spare") < F.col("lost")
    remaining_edges = edges.select("user_id", "item_id")
    staged_edges = None
    staged_items = None
    while True:
        users = _compute_degree_slack(remaining_edges, "user_id", min_user_rows).filter(
            "spare >= 0"
        )
        staged_edges = restage(
            staged_edges, lookup_join(remaining_edges, users, "user_id")
        )
        item_slack = _compute_degree_slack(
            staged_edges.rows, "item_id", min_item_rows
        ).withColumn("lost", F.lit(0))
        staged_items = restage(staged_items, item_slack, weak=F.count_if(is_below_min))
        pruned_items = staged_items.rows.filter(is_below_min)
        pruned_count = staged_items.measured["weak"]
        prev_count = 0

        # Pruning an item removes fewer than `min_item_rows` users, each with fewer than
        # `min_user_rows` other items. This bounds the size of every broadcast in the inner loop.
        staged_pruned = None
        while (
            prev_count
            < pruned_count
            <= max_broadcast_ids / (min_item_rows * min_user_rows)
        ):
            removal_counts = F.broadcast(
                _count_cascading_removals(pruned_items, staged_edges.rows)
            )
            updated_items = (
                staged_items.rows.drop("lost")
                .join(removal_counts, "item_id", "left")
                .fillna(0, "lost")
            )
            staged_pruned = restage(staged_pruned, updated_items.filter(is_below_min))
            pruned_items, pruned_count, prev_count = (
                staged_pruned.rows,
                staged_pruned.count,
                pruned_count,
            )

        if pruned_count <= max_broadcast_ids:
            pruned_items = F.broadcast(pruned_items)
        remaining_edges = lookup_join(
            staged_edges.rows.drop("spare"), pruned_items, "item_id", "left_anti"
        )
        if pruned_count == prev_count:
            return KCore(
                _compute_degree_slack(remaining_edges, "user_id", min_user_rows)
                .filter("spare >= 0")
                .select("user_id"),
                staged_items.rows.join(pruned_items, "item_id", "left_anti").select(
                    "item_id"
                ),
                staged_items.count - pruned_count,
                max_broadcast_ids,
            )


def _compute_degree_slack(edges: DataFrame, side: str, min_degree: int) -> DataFrame:
    return edges.groupBy(side).agg((F.count("*") - min_degree).alias("spare"))


def _count_cascading_removals(pruned_items: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each item's edges to users who fall below the minimum degree without `pruned_items`."""
    affected_edges = edges.join(F.broadcast(pruned_items), "item_id", "left_semi")
    pruned_users = (
        affected_edges.groupBy("user_id", "spare").count().filter("count > spare")
    )
    removed_edges = edges.join(F.broadcast(pruned_users), "user_id", "left_semi")
    return removed_edges.groupBy("item_id").agg(F.count("*").alias("lost"))


def trace_kcore_passes(
    edges: DataFrame,
    min_user_rows: int,
    min_item_rows: int,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the graph size per pass, from pass 0 (the input) to the first that removes nothing.

    Each pass computes user and item degrees from the same edges, then prunes both at once. This
    converges to the same k-core as `find_kcore`, in about twice as many iterations.
    """
    is_user, degree = F.col("is_user"), F.col("rows")
    is_below_min = degree < F.when(is_user, min_user_rows).otherwise(min_item_rows)
    size_metrics = {
        "pairs": F.zeroifnull(F.sum(F.when(is_user, degree))),
        "users": F.count_if(is_user & (degree > 0)),
        "items": F.count_if(~is_user & (degree > 0)),
    }

    edges = edges.select("user_id", "item_id")
    endpoints, trace = _unpivot_endpoints(edges), []
    staged_nodes: StagedTable | None = None
    staged_edges: StagedTable | None = None
    while True:
        node_degrees = endpoints.groupBy("is_user", "id").agg(
            F.sum("rows").alias("rows")
        )
        staged_nodes = restage(
            staged_nodes,
            node_degrees,
            **size_metrics,
            weak=F.count_if(is_below_min),
            doomed=F.bool_or(is_below_min & (degree > 0)),
        )
        graph_size = [staged_nodes.measured[name] for name in size_metrics]
        trace.append(
            (len(trace), *graph_size, trace[-1][1] - graph_size[0] if trace else 0)
        )
        if not staged_nodes.measured["doomed"]:
            break

        pruned_nodes = staged_nodes.rows.filter(is_below_min)
        if staged_nodes.measured["weak"] <= min(
            max_broadcast_ids, staged_nodes.count / 2
        ):
            # Pruned nodes stay in the table with degree 0 until the edges are next rewritten.
            degree_deltas = _unpivot_endpoints(
                _find_newly_removed_edges(edges, pruned_nodes)
            ).withColumn("rows", -degree)
            endpoints = staged_nodes.rows.unionByName(degree_deltas)
        else:
            staged_edges = restage(staged_edges, _remove_nodes(edges, pruned_nodes))
            edges = staged_edges.rows
            endpoints = _unpivot_endpoints(staged_edges.rows)

    schema = "pass_no int, row_count bigint, user_count bigint, item_count bigint, removed bigint"
    return create_local_df(
        edges.sparkSession, [*trace, (len(trace), *graph_size, 0)], schema
    )


def _unpivot_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, true, user_id, false, item_id) AS (is_user, id)", "1 AS rows"
    )


def _find_newly_removed_edges(edges: DataFrame, pruned_nodes: DataFrame) -> DataFrame:
    """Return the edges incident to `pruned_nodes`, which must be small enough to broadcast.

    Edges with a degree-0 endpoint are excluded because an earlier pass already removed them.
    """
    for side, side_filter in {"user": "is_user", "item": "NOT is_user"}.items():
        endpoints = pruned_nodes.filter(side_filter).selectExpr(
            f"id AS {side}_id", f"rows AS {side}_rows"
        )
        edges = edges.join(F.broadcast(endpoints), f"{side}_id", "left")
    return edges.filter(F.least("user_rows", "item_rows") > 0)


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    users = nodes.filter("is_user").selectExpr("id AS user_id")
    items = nodes.filter("NOT is_user").selectExpr("id AS item_id")
    return lookup_join(
        lookup_join(edges, users, "user_id", "left_anti"), items, "item_id", "left_anti"
    )
