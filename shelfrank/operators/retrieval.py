"""Top-k retrieval of unseen items per user, for models that score pairs of vectors."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import score_sort_key
from shelfrank.kernels.scoring import RankingConfig, dot_product, tile_top_items
from shelfrank.operators.blocks import (
    MAX_TURNS,
    Kernel,
    hash_to_block,
    explode_block_ids,
    map_blocks,
)
from shelfrank.operators.frames import union_all
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_row_number
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources.scratch import stage

BLOCK_VECTORS = 100_000
RECOMMENDATION_SCHEMA = "user_id bigint, rank int, item_id bigint, score double"
# Minimum number of user-item pairs that justifies a separate task.
_MIN_TILE_PAIRS = 100_000
# Minimum batch size, in tiles shuffled together.
_WAVE_TILES = 24


@dataclass(frozen=True)
class VectorTable:
    """Rows of ``user_id`` or ``item_id`` and ``vector``, with the row count or an upper bound."""

    rows: DataFrame
    count: int


def top_unseen(
    users: VectorTable, items: VectorTable, seen: DataFrame, ranking: RankingConfig
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)`` for each user's exact top-k items not in `seen`.

    Users and items are hashed into blocks, and each task scores one tile (a user block against an
    item block) with dense matrix products. Only pairs in a user's top k within a tile are
    materialized as rows. Each seen pair is sent only to the tile that could produce it, so long
    histories and hot items cause no skew. For dot products over more than two item blocks, users
    also skip the blocks that cannot contain any of their top-k items.
    """
    if ranking.scorer is dot_product and items.count > 2 * BLOCK_VECTORS:
        return _rank_with_norm_pruning(users, items, seen, ranking)
    return _rank_all_tiles(users, items, seen, ranking)


def _rank_all_tiles(
    users: VectorTable, items: VectorTable, seen: DataFrame, ranking: RankingConfig
) -> DataFrame:
    num_cores = seen.sparkSession.sparkContext.defaultParallelism
    target_tasks = min(num_cores, users.count * items.count // _MIN_TILE_PAIRS)
    num_item_blocks = max(1, math.ceil(items.count / BLOCK_VECTORS))
    num_user_blocks = max(
        1, math.ceil(users.count / BLOCK_VECTORS), target_tasks // num_item_blocks
    )

    user_block_id = hash_to_block("user_id", num_user_blocks).alias("user_block")
    item_block_id = hash_to_block("item_id", num_item_blocks).alias("item_block")
    candidates_df = score_tiles(
        users.rows.select(
            "*", user_block_id, explode_block_ids(num_item_blocks).alias("item_block")
        ),
        items.rows.select(
            "*", item_block_id, explode_block_ids(num_user_blocks).alias("user_block")
        ),
        seen.select("user_id", "item_id", user_block_id, item_block_id),
        tile=F.col("user_block").cast("long") * num_item_blocks + F.col("item_block"),
        tasks=num_user_blocks * num_item_blocks,
        kernel=partial(tile_top_items, ranking=ranking),
    )
    return candidates_df if num_item_blocks == 1 else _best(candidates_df, ranking)


def _rank_with_norm_pruning(
    users: VectorTable, items: VectorTable, seen: DataFrame, ranking: RankingConfig
) -> DataFrame:
    """Score the highest-norm item block first to get a lower bound on each user's k-th best score.
    A later block is scored only if its maximum item norm times the user's norm reaches that bound.
    """
    block_id = F.col("item_block")
    norm_order = [F.desc("length"), "item_id"]
    ranked_items_df = with_row_number(
        items.rows.withColumn("length", _norm_upper_bound()), norm_order, "place"
    )
    item_blocks_df = ranked_items_df.withColumn(
        "item_block", ((F.col("place") - 1) / BLOCK_VECTORS).cast("int")
    )
    seen = lookup_join(
        seen.select("user_id", "item_id"),
        item_blocks_df.select("item_id", block_id),
        "item_id",
    )
    first_block = VectorTable(
        item_blocks_df.filter(block_id == 0).select("item_id", "vector"), BLOCK_VECTORS
    )
    initial_top_k_df = stage(
        _rank_all_tiles(users, first_block, seen.filter(block_id == 0), ranking)
    ).rows

    # Only one norm and one count per item block are collected to the driver.
    max_norms = [
        norm
        for _, norm in sorted(item_blocks_df.groupBy(block_id).max("length").collect())
    ]
    lower_bound = (F.col("score") - (2e-6 if ranking.rounded else 0)).alias("floor")
    lower_bounds_df = initial_top_k_df.filter(F.col("rank") == ranking.k).select(
        "user_id", lower_bound
    )
    pruned_norms = F.filter(
        _array_literal(max_norms), lambda norm: norm * F.col("length") < F.col("floor")
    )
    user_bounds_df = users.rows.withColumn("length", _norm_upper_bound()).join(
        lower_bounds_df, "user_id", "left"
    )
    last_block = (len(max_norms) - 1 - F.size(pruned_norms)).alias("last_block")
    pending_users = stage(
        user_bounds_df.select("user_id", "vector", "floor", last_block).filter(
            "last_block > 0"
        )
    )
    last_block_counts = dict(pending_users.rows.groupBy("last_block").count().collect())
    if not last_block_counts:
        return initial_top_k_df

    # Each block's tile count depends on how many users still need to be scored against it.
    users_per_block = np.cumsum(
        [last_block_counts.get(i, 0) for i in range(max(last_block_counts), 0, -1)]
    )[::-1]
    remaining_blocks = F.explode(F.sequence(F.lit(1), "last_block"))
    extra_candidates_df = score_item_blocks(
        pending_users.rows.withColumn("item_block", remaining_blocks).drop(
            "last_block"
        ),
        item_blocks_df.select("item_id", "vector", block_id),
        seen,
        tile_counts=np.r_[0, -(-users_per_block // BLOCK_VECTORS)],
        kernel=partial(tile_top_items, ranking=ranking),
    )
    pending_users.discard()
    return _best(initial_top_k_df.unionByName(extra_candidates_df), ranking)


def score_item_blocks(
    probes_df: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    tile_counts: np.ndarray,
    kernel: Kernel,
) -> DataFrame:
    """Stage and return each user's top unseen items in every ``item_block`` that they probe.

    The users of block n are split into ``tile_counts[n]`` tiles. Tiles are scored in batches,
    several for a heavily probed block, so only a subset of the users is shuffled at a time.
    """
    block_id = F.col("item_block")
    end_offsets = tile_counts.cumsum()
    tile_count = F.get(_array_literal(tile_counts.tolist()), block_id).cast("int")
    num_splits = F.greatest(tile_count, F.lit(1))
    tile_id = (
        F.get(_array_literal(end_offsets.tolist()), block_id).cast("long")
        - num_splits
        + F.col("piece")
    )
    split_id = hash_to_block("user_id", num_splits)
    staged_seen = stage(seen.filter(tile_count > 0).withColumn("piece", split_id))
    input_dfs = (
        probes_df.withColumn("piece", split_id),
        items.filter(tile_count > 0).withColumn(
            "piece", F.explode(F.sequence(F.lit(0), num_splits - 1))
        ),
        staged_seen.rows,
    )

    num_cores = seen.sparkSession.sparkContext.defaultParallelism
    total_tiles = int(end_offsets[-1])
    batch_size = max(
        _WAVE_TILES, 2 * num_cores, math.ceil(tile_counts.max() / MAX_TURNS)
    )
    result_dfs = []
    for first_tile in range(0, total_tiles, batch_size):
        last_tile = min(first_tile + batch_size, total_tiles) - 1
        block_range = np.searchsorted(
            end_offsets, [first_tile, last_tile], "right"
        ).tolist()
        batch_dfs = [
            df.filter(
                block_id.between(*block_range) & tile_id.between(first_tile, last_tile)
            )
            for df in input_dfs
        ]
        result_dfs.append(
            stage(
                score_tiles(*batch_dfs, tile_id, last_tile - first_tile + 1, kernel)
            ).rows
        )
    staged_seen.discard()
    return union_all(result_dfs)


def _norm_upper_bound() -> Column:
    """Return the L2 norm of ``vector``, slightly inflated so rounding errors can't break a bound."""
    sum_of_squares = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return F.sqrt(sum_of_squares) * (1 + 1e-9)


def _array_literal(values: list[float]) -> Column:
    """Return an array literal that is a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _best(lists: DataFrame, ranking: RankingConfig) -> DataFrame:
    score = score_sort_key(F.col("score")) if ranking.rounded else F.col("score")
    return top_k_per_group(
        lists, ["user_id"], [score.desc(), F.asc("item_id")], ranking.k
    )


def score_tiles(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    tile: Column,
    tasks: int,
    kernel: Kernel,
) -> DataFrame:
    """Return each user's top unseen items within every `tile` that the user is assigned to."""
    combined_df = users.unionByName(items, allowMissingColumns=True).unionByName(
        seen, allowMissingColumns=True
    )
    return map_blocks(combined_df, tile, tasks, kernel, RECOMMENDATION_SCHEMA)
