"""Exact top-k item similarity without materializing all item pairs of long user histories.

A self-join on a history of n items produces n^2 rows, so a single crawler could dominate the job.
Instead, the item-item product is partitioned into tiles. Items are hashed into B blocks, and each
entry of a long history is replicated to the B tiles of its block. For a short history it is cheaper
to emit each pair's product directly to its tile. Each task multiplies its tile in small batches of
items and keeps only the top scores per item.

This spreads long histories evenly across tasks. The longest ones are never expanded into pairs (see
the `giants` module). Hot items get dedicated blocks, whose tiles are split into slices by user.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import score_sort_key
from shelfrank.kernels.similarity import tile_neighbors
from shelfrank.operators.blocks import (
    MAX_TASKS,
    hash_to_block,
    explode_block_ids,
    map_blocks,
)
from shelfrank.operators.giants import HeavyUsers
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources.scratch import stage

TILE_ROWS = 4_000_000
# The longest `MAX_GIANTS` histories above this length are excluded from tiling.
GIANT_HISTORY = 4_000
MAX_GIANTS = 8
# Candidate entries per user history in the first iteration of the approximate search.
FIRST_OFFERS = 1_000

_PRODUCTS_PER_TILE = 1_000_000_000
_BLOCK_COUNTS = [3 << exponent for exponent in range(1, 13)]
_ENTRY_KEY_COLUMNS = ["user_id", "item_id"]
_SUM_COLUMNS = ["neighbor_id", "similarity", "by_giants"]
_TILE_SUMS_SCHEMA = "item_id bigint, neighbor_id array<bigint>, similarity array<double>, by_giants array<double>"


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse user-item matrix with the statistics used to partition it into tiles.

    `entries` has one row per ``user_id`` and ``item_id``, with a ``weight`` whose sign is the same
    for all rows of a user, the user's ``history_length`` and the item's ``audience`` (user count).
    `users` has one row per user with its ``history_length``, and `profile` is the result of
    `aggregate_history_stats` over `users`.
    """

    entries: DataFrame
    users: DataFrame
    profile: list[float]
    largest_audience: int
    giants: HeavyUsers | None = None


def aggregate_history_stats() -> Column:
    """Aggregate users into an array: the product count, then the max tile rows per block count."""
    length = F.col("history_length").cast("double")
    totals = [
        F.sum(length * F.least(length - 1, F.lit(b)))
        for b in (math.inf, *_BLOCK_COUNTS)
    ]
    return F.array(*map(F.zeroifnull, totals))


def most_similar(matrix: SparseMatrix, k: int) -> DataFrame:
    """Return ``(item_id, neighbor_id, similarity, rank)`` for each item's top `k` neighbors.

    The similarity of two items is the dot product of their weights over shared users. Similarities
    are compared to six decimal places, with ties broken by the smaller id. An item can be its own
    neighbor.
    """
    regular_matrix = _separate_heavy_users(matrix)
    self_pairs_df = _compute_self_similarities(matrix.entries)
    return _select_top_neighbors(
        _compute_similarities(
            regular_matrix, k, F.lit(True), _PRODUCTS_PER_TILE, self_pairs_df
        ),
        k,
    )


def approx_most_similar(matrix: SparseMatrix, k: int, recall: float) -> DataFrame:
    """Approximate `most_similar`, returning at least a fraction `recall` of the exact pairs.

    During candidate generation, a long history contributes only its highest-weight items as
    neighbors. The pruned terms are then added back for each item's top ``2k`` candidates, so every
    returned similarity is exact. They also give an upper bound on the similarity of any other pair.
    The per-history limit is quadrupled until enough returned pairs exceed that bound.
    """
    regular_matrix = _separate_heavy_users(matrix)
    self_pairs_df = _compute_self_similarities(matrix.entries)
    entry_limit = FIRST_OFFERS
    while (
        long_histories := stage(
            regular_matrix.entries.filter(F.col("history_length") > entry_limit)
        )
    ).count:
        weight_order = [F.desc(F.abs("weight")), F.asc("item_id")]
        top_entries_df = top_k_per_group(
            long_histories.rows, ["user_id"], weight_order, entry_limit
        )
        ranked_df = stage(
            long_histories.rows.join(
                top_entries_df.select(*_ENTRY_KEY_COLUMNS, "rank"),
                _ENTRY_KEY_COLUMNS,
                "left",
            )
        ).rows
        is_short = F.col("history_length") <= entry_limit
        entries_df = regular_matrix.entries.filter(is_short).unionByName(
            ranked_df, allowMissingColumns=True
        )
        is_candidate = is_short | F.isnotnull("rank")
        partial_sums_df = _compute_similarities(
            replace(regular_matrix, entries=entries_df), 2 * k, is_candidate, math.inf
        )
        candidates_df = stage(_select_top_neighbors(partial_sums_df, 2 * k)).rows
        rescored_df = _add_pruned_terms(candidates_df.drop("rank"), ranked_df)
        neighbors_df = stage(
            _select_top_neighbors(rescored_df.unionByName(self_pairs_df), k)
        ).rows
        if (
            _compute_recall_lower_bound(
                neighbors_df, candidates_df.filter(F.col("rank") == 2 * k), ranked_df, k
            )
            >= recall
        ):
            return neighbors_df
        entry_limit *= 4
    return _select_top_neighbors(
        _compute_similarities(
            regular_matrix, k, F.lit(True), _PRODUCTS_PER_TILE, self_pairs_df
        ),
        k,
    )


def _compute_recall_lower_bound(
    neighbors_df: DataFrame,
    last_candidates_df: DataFrame,
    long_histories_df: DataFrame,
    k: int,
) -> float:
    """Return a lower bound on the recall of `neighbors_df` against the exact result.

    The similarity of a non-candidate pair is at most the last candidate's partial sum plus, for
    each long history, the item's weight times the largest weight pruned from that history.
    """
    abs_weight = F.abs("weight")
    max_pruned_df = (
        long_histories_df.filter("rank IS NULL")
        .groupBy("user_id")
        .agg(F.max(abs_weight).alias("left_out"))
    )
    slack_df = (
        lookup_join(long_histories_df, max_pruned_df, "user_id")
        .groupBy("item_id")
        .agg(F.sum(abs_weight * F.col("left_out")).alias("slack"))
    )
    bounds_df = slack_df.join(last_candidates_df, "item_id", "left").select(
        "item_id", (F.col("slack") + F.zeroifnull("similarity")).alias("bound")
    )
    is_guaranteed = F.isnull("bound") | (
        score_sort_key(F.col("similarity")) > score_sort_key(F.col("bound"))
    )
    item_counts_df = (
        neighbors_df.join(bounds_df, "item_id", "left")
        .groupBy("item_id")
        .agg(
            F.count_if(is_guaranteed).alias("proven"),
            F.when(F.count("bound") > 0, k).otherwise(F.count("*")).alias("possible"),
        )
    )
    return item_counts_df.agg(F.sum("proven") / F.sum("possible")).first()[0]


def _add_pruned_terms(
    candidates_df: DataFrame, long_histories_df: DataFrame
) -> DataFrame:
    pruned_df = long_histories_df.filter("rank IS NULL").selectExpr(
        "user_id", "item_id AS neighbor_id", "weight AS neighbor_weight"
    )
    terms_df = (
        lookup_join(long_histories_df, candidates_df.drop("similarity"), "item_id")
        .join(pruned_df, ["user_id", "neighbor_id"])
        .selectExpr("item_id", "neighbor_id", "weight * neighbor_weight AS similarity")
    )
    grouped_by_pair = candidates_df.unionByName(terms_df).groupBy(
        "item_id", "neighbor_id"
    )
    return grouped_by_pair.agg(F.sum("similarity").alias("similarity"))


def _select_top_neighbors(similarities_df: DataFrame, k: int) -> DataFrame:
    sort_order = [score_sort_key(F.col("similarity")).desc(), F.asc("neighbor_id")]
    return top_k_per_group(similarities_df, ["item_id"], sort_order, k)


def _compute_self_similarities(entries_df: DataFrame) -> DataFrame:
    # Read the same columns as the tiles so Spark can reuse the shuffles upstream of `entries_df`.
    grouped_by_item = entries_df.groupBy("item_id", "audience")
    squared_norms_df = grouped_by_item.agg(
        F.sum(F.pow("weight", 2)).alias("similarity")
    ).drop("audience")
    return squared_norms_df.withColumn("neighbor_id", F.col("item_id"))


def _separate_heavy_users(matrix: SparseMatrix) -> SparseMatrix:
    """Return the matrix of regular users, with any heavy users moved to its `giants` field."""
    if matrix.profile[0] <= GIANT_HISTORY**2:
        return matrix
    above_threshold_df = matrix.users.filter(F.col("history_length") > GIANT_HISTORY)
    heavy_user_rows = above_threshold_df.orderBy(
        F.desc("history_length"), "user_id"
    ).take(MAX_GIANTS)
    if not (heavy_user_ids := [row.user_id for row in heavy_user_rows]):
        return matrix
    is_regular = ~F.col("user_id").isin(heavy_user_ids)
    entries_df = matrix.entries.filter(is_regular)
    users_df = matrix.users.filter(is_regular)
    history_stats = users_df.agg(aggregate_history_stats()).first()[0]
    heavy_users = HeavyUsers(matrix.entries, heavy_user_ids)
    return SparseMatrix(
        entries_df, users_df, history_stats, matrix.largest_audience, heavy_users
    )


def _compute_similarities(
    matrix: SparseMatrix,
    k: int,
    is_candidate: Column,
    products_per_tile: float,
    self_pairs_df: DataFrame | None = None,
) -> DataFrame:
    """Compute at least each item's top `k` similarities to other items' candidate entries.

    The results and `self_pairs_df` are repartitioned by item while still packed in arrays, into one
    partition per tile (up to `MAX_TASKS`). Aggregating and ranking them then needs no further
    shuffle, and memory per task does not grow with the data.
    """
    num_blocks = _compute_num_blocks(matrix, products_per_tile)
    hot_item_threshold = TILE_ROWS // 4
    has_hot_items = matrix.largest_audience > hot_item_threshold
    block_id = (
        hash_to_block("item_id", num_blocks)
        + (F.col("audience") > hot_item_threshold).cast("int") * num_blocks
    )
    entries_df = matrix.entries.withColumns(
        {"block": block_id, "offered": is_candidate}
    )
    total_blocks = 2 * num_blocks if has_hot_items else num_blocks
    # Every entry of a short history is a candidate, so its pairs count in both directions.
    is_short = F.col("history_length") <= min(2 * num_blocks, FIRST_OFFERS)
    long_histories_df = entries_df.filter(~is_short)
    long_histories_df = long_histories_df.join(
        _compute_weight_lower_bounds(long_histories_df, k), "user_id", "left"
    )
    to_replicate_df = long_histories_df.select(
        *_ENTRY_KEY_COLUMNS, "weight", "offered", "assured", "block"
    )
    to_replicate_df = to_replicate_df.withColumn(
        "vector", F.lit(None).cast("array<double>")
    )
    if matrix.giants:
        vectors_df = matrix.giants.vectors.select(
            "item_id", "vector", block_id.alias("block")
        )
        to_replicate_df = to_replicate_df.unionByName(
            vectors_df, allowMissingColumns=True
        )

    num_tiles = math.comb(num_blocks + 1, 2)
    tile_rows_df = (
        _compute_pair_products(entries_df.filter(is_short))
        .unionByName(
            _replicate_to_tiles(to_replicate_df, total_blocks), allowMissingColumns=True
        )
        .withColumn("slice", F.lit(None).cast("int"))
    )
    sums_df = map_blocks(
        _split_oversized_tiles(tile_rows_df) if has_hot_items else tile_rows_df,
        number=F.col("tile") + F.zeroifnull("slice"),
        tasks=num_tiles,
        kernel=partial(tile_neighbors, k=k),
        schema=_TILE_SUMS_SCHEMA,
        split_by=["slice"],
    )
    if self_pairs_df is not None:
        sums_df = sums_df.unionByName(_pack_as_tile_sums(self_pairs_df))
    if matrix.giants:
        sums_df = sums_df.unionByName(_pack_as_tile_sums(matrix.giants.best_pairs(k)))
    repartitioned_df = sums_df.repartition(min(num_tiles, MAX_TASKS), "item_id")
    sums_df = repartitioned_df.select("item_id", F.inline(F.arrays_zip(*_SUM_COLUMNS)))
    if not matrix.giants and not has_hot_items:
        return sums_df.drop("by_giants")
    total_similarity = F.sum("similarity") + F.max("by_giants")
    return sums_df.groupBy("item_id", "neighbor_id").agg(
        total_similarity.alias("similarity")
    )


def _compute_weight_lower_bounds(entries_df: DataFrame, k: int) -> DataFrame:
    """Return each long history's (k+1)-th largest absolute candidate weight as ``assured``.

    For any item, `k` other candidates reach this weight. Products are non-negative, so the item's
    k-th best similarity is at least its own weight times this value. Without the bound, a long
    history would fill every tile's output with pairs that cannot reach the top `k`.
    """
    candidates_df = entries_df.filter(F.col("offered") & (F.col("history_length") > k))
    weights_df = candidates_df.withColumn("assured", F.abs("weight"))
    # The tie-breaker retains the columns that the tiles read, so Spark can reuse the same shuffles.
    top_entries_df = top_k_per_group(
        weights_df, ["user_id"], [F.desc("assured"), "block"], k + 1
    )
    return top_entries_df.filter(F.col("rank") == k + 1).select("user_id", "assured")


def _pack_as_tile_sums(pairs_df: DataFrame) -> DataFrame:
    """Convert pairs to the tile output schema, filling the missing sum column with zero."""
    return pairs_df.withColumns(
        {
            name: F.array(name if name in pairs_df.columns else F.lit(0.0))
            for name in _SUM_COLUMNS
        }
    )


def _compute_num_blocks(matrix: SparseMatrix, products_per_tile: float) -> int:
    """Return the smallest block count that uses all cores and limits average tile size and cost."""
    num_cores = matrix.entries.sparkSession.sparkContext.defaultParallelism
    num_products, *tile_row_counts = matrix.profile
    for num_blocks, num_rows in zip(_BLOCK_COUNTS, tile_row_counts, strict=True):
        min_tiles = max(
            2 * num_cores, 4 * num_rows / TILE_ROWS, num_products / products_per_tile
        )
        if math.comb(num_blocks + 1, 2) >= min_tiles:
            return num_blocks
    return _BLOCK_COUNTS[-1]


def _tile_and_side_columns(block: Column, other: Column) -> list[Column]:
    """Return the ``tile`` id of a pair of blocks and the first block's ``side`` in that tile."""
    max_block = F.greatest(block, other)
    return [
        F.signum(block - other).cast("byte").alias("side"),
        (F.shiftright(max_block * (max_block + 1), 1) + F.least(block, other)).alias(
            "tile"
        ),
    ]


def _compute_pair_products(short_histories_df: DataFrame) -> DataFrame:
    """Return each unordered pair of entries in a short history, with its product as ``weight``."""
    entry = F.struct("block", "item_id", "weight")
    other = F.col("other")
    user_window = Window.partitionBy("user_id").orderBy("block", "item_id")
    preceding_entries = F.collect_list(entry).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs_df = short_histories_df.withColumn("earlier", preceding_entries).withColumn(
        "other", F.explode("earlier")
    )
    return pairs_df.select(
        "item_id",
        other["item_id"].alias("partner_id"),
        (F.col("weight") * other["weight"]).alias("weight"),
        *_tile_and_side_columns(F.col("block"), other["block"]),
    )


def _replicate_to_tiles(df: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each row to every ``tile`` of its ``block``, without grouping rows by user."""
    replicated_df = df.withColumn("other", explode_block_ids(num_blocks))
    return replicated_df.select(
        "*", *_tile_and_side_columns(F.col("block"), F.col("other"))
    ).drop("block", "other")


def _split_oversized_tiles(tile_rows_df: DataFrame) -> DataFrame:
    # Pair rows have no user id. Salt with the file row index to spread even identical pairs.
    salted_key = F.xxhash64("item_id", "partner_id", "_metadata.row_index")
    tile_rows_df = stage(tile_rows_df).rows.withColumn(
        "owner", F.coalesce("user_id", salted_key)
    )
    slice_counts_df = tile_rows_df.groupBy("tile").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("slices")
    )
    joined_df = lookup_join(
        tile_rows_df, stage(slice_counts_df.filter("slices > 1")).rows, "tile", "left"
    )
    # Replicate item vectors because every slice needs them.
    all_slice_ids = F.when(
        F.isnotnull("vector"), F.sequence(F.lit(0), F.expr("int(slices) - 1"))
    )
    slice_ids = all_slice_ids.otherwise(
        F.array(hash_to_block("owner", F.col("slices")))
    )
    return joined_df.withColumn("slice", F.explode_outer(slice_ids)).drop("owner")
