"""Local SGD for embedding models whose vectors don't fit on one machine.

Examples are sharded by user. In each step, every shard trains local replicas of only the vectors
that its examples reference; a shuffle by ID then merges the replicas of each vector and sends the
result back. Nothing is collected or broadcast. A hot item has one replica per shard, not one per
example, and long user histories are split across several shards.

The number of shards depends only on the data, so a seed gives the same model on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.parcels import (
    PACKED_BLOCK_SCHEMA,
    learn_in_parcels,
    merge_in_parcels,
    unpack_first_vectors,
)
from shelfrank.kernels.replicas import (
    UPDATE_SCHEMA,
    EXAMPLES_SCHEMA,
    REPLICA_SCHEMA,
    SHARED_REPLICA_SCHEMA,
    PARTIAL_AGGREGATE_SCHEMA,
    if_examples,
    merge_changes,
    merge_for_senders,
    merge_subtotals,
    pack_examples,
    subtotal_changes,
    unpack_vectors,
)
from shelfrank.operators.blocks import MAX_TURNS, Kernel, hash_to_block, map_blocks
from shelfrank.operators.joins import lookup_join
from shelfrank.sources.scratch import StagedTable, stage, stage_in_turns

SHARD_EXAMPLES = 250_000
# Small inputs are still split into this many shards, provided each gets a few thousand examples.
_SMALL_INPUT_SHARDS = 8
_MIN_SHARD_EXAMPLES = 2_500
# A step's shuffle files stay on disk until its result is staged. Only training sets of up to this
# many bytes run multiple steps between checkpoints.
SMALL_BYTES = 8 << 20
_STEPS_PER_CHECKPOINT = 5
# Maximum number of shards whose replicas of a vector are summed in a single task.
FAN_IN = 256
# When shards run in batches, groups of this size pre-aggregate their updates before staging.
TEAM_SHARDS = 24
# Group size for examples that share most of their items, where pre-aggregation pays off sooner.
SMALL_TEAM_SHARDS = 12
# Above this many shards, a packed block would hold too few vectors to justify its overhead.
PARCEL_SHARDS = 2_500


def compute_num_shards(examples: int) -> int:
    """Return the number of shards for the given number of examples."""
    small_input_shards = min(
        _SMALL_INPUT_SHARDS, math.ceil(examples / _MIN_SHARD_EXAMPLES)
    )
    return max(2, small_input_shards, math.ceil(examples / SHARD_EXAMPLES))


def hash_item_position(item: str = "item_id") -> Column:
    """Hash each item to a deterministic, uniformly distributed position in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(item, F.lit("spot")), 32) / 2.0**32


def assign_shards(pairs: DataFrame, pair_count: int, shards: int) -> DataFrame:
    """Add a ``shard`` column, splitting histories over half a shard into ``pieces`` by ``spot``."""
    rows_per_split = max(1, pair_count) / shards / 2
    split_counts_df = pairs.groupBy("user_id").agg(
        F.ceil(F.count("*") / rows_per_split).alias("pieces")
    )
    long_histories_df = stage(split_counts_df.filter("pieces > 1")).rows
    salted_df = lookup_join(pairs, long_histories_df, "user_id", "left").withColumns(
        {
            "pieces": F.least(F.coalesce("pieces", F.lit(1)), F.lit(shards)),
            "spot": hash_item_position(),
        }
    )
    shard_id = (
        hash_to_block("user_id", shards) + F.floor(F.col("spot") * F.col("pieces"))
    ) % shards
    return salted_df.withColumn("shard", shard_id.cast("int"))


def get_model_vectors(replicas_df: DataFrame, kind: str) -> DataFrame:
    """Return deduplicated ``(id, vector)`` rows for the given `kind`."""
    filtered_df = replicas_df.filter(F.col("kind") == kind)
    schema = "id bigint, vector array<float>"
    if _is_packed(replicas_df):
        return filtered_df.select("parcel").mapInArrow(unpack_first_vectors, schema)
    return (
        filtered_df.filter("is_first")
        .select("id", "vector")
        .mapInArrow(unpack_vectors, schema)
    )


def _is_packed(rows: DataFrame) -> bool:
    return "parcel" in rows.columns


def _apply_kernel_by_id(
    rows: DataFrame, tasks: int, kernel: Kernel, schema: str, team: int | None = None
) -> DataFrame:
    """Run `kernel` on blocks partitioned by ID, across all shards or per group of `team` shards.

    Packed input produces packed output.
    """
    block_id = F.col("bucket") if _is_packed(rows) else hash_to_block("id", tasks)
    if team:
        block_id = (block_id + F.floor(F.col("shard") / team)) % tasks
    if _is_packed(rows):
        kernel = partial(merge_in_parcels, kernel=kernel)
        return map_blocks(
            rows, block_id, tasks, kernel, PACKED_BLOCK_SCHEMA, split_by=["bucket"]
        )
    return map_blocks(rows, block_id, tasks, kernel, schema)


def merge_copies(updates_df: DataFrame, shards: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge the updates from all shards and return the resulting replicas.

    Above `fan_in` shards, groups of that size pre-aggregate their updates. A vector held by every
    shard then reaches its merge task once per group, with the same result up to rounding.
    """
    if shards <= fan_in:
        return _apply_kernel_by_id(updates_df, shards, merge_changes, REPLICA_SCHEMA)
    return _merge_shard_groups(_add_within_teams(updates_df, shards, fan_in), shards)


def _add_within_teams(updates_df: DataFrame, tasks: int, team: int) -> DataFrame:
    return _apply_kernel_by_id(
        updates_df, tasks, subtotal_changes, PARTIAL_AGGREGATE_SCHEMA, team
    )


def _merge_shard_groups(partial_sums_df: DataFrame, tasks: int) -> DataFrame:
    if _is_packed(partial_sums_df):
        return _apply_kernel_by_id(
            partial_sums_df, tasks, merge_for_senders, REPLICA_SCHEMA
        )
    merged_df = _apply_kernel_by_id(
        partial_sums_df, tasks, merge_subtotals, SHARED_REPLICA_SCHEMA
    )
    return merged_df.select("*", F.posexplode("senders")).selectExpr(
        "col AS shard", "kind", "id", "is_first AND pos = 0 AS is_first", "vector"
    )


class ShardedExamples:
    """Training examples, staged as one row per shard."""

    def __init__(self, examples: DataFrame, shards: int) -> None:
        """Pack and stage `examples`, whose ``shard`` column ranges from 0 to ``shards - 1``."""
        pack = partial(pack_examples, names=examples.drop("shard").columns)
        packed_df = map_blocks(examples, F.col("shard"), shards, pack, EXAMPLES_SCHEMA)
        self._packed = stage(packed_df, size=F.zeroifnull(F.sum(F.length("examples"))))
        self.shards, self.is_large = shards, self._packed.measured["size"] > SMALL_BYTES

    def fits_at_once(self, max_fits: int) -> int:
        """Return how many fits to run concurrently. Once cores are saturated, more only use disk."""
        num_cores = self._packed.rows.sparkSession.sparkContext.defaultParallelism
        return (
            max(1, min(max_fits, 2 * num_cores // self.shards))
            if self.is_large
            else max_fits
        )

    def turns(self, team: int = 1) -> list[range]:
        """Return sequential batches of whole `team`-shard groups, sized to saturate the cores."""
        num_cores = self._packed.rows.sparkSession.sparkContext.defaultParallelism
        min_batch_size = (
            max(num_cores, self.shards / MAX_TURNS) if self.is_large else self.shards
        )
        return self._ranges(team * math.ceil(min_batch_size / team))

    def _ranges(self, size: int) -> list[range]:
        return [
            range(self.shards)[start : start + size]
            for start in range(0, self.shards, size)
        ]

    def visit(
        self,
        replicas_df: DataFrame | None,
        kernel: Kernel,
        schema: str,
        shard_range: range | None = None,
    ) -> DataFrame:
        """Run `kernel` on each shard's examples together with that shard's replicas.

        If `shard_range` is given, only those shards are processed.
        """
        shard_id = F.col("shard")
        input_df = self._packed.rows
        num_tasks = self.shards
        if replicas_df is not None:
            input_df = input_df.unionByName(replicas_df, allowMissingColumns=True)
        if shard_range is not None:
            input_df = input_df.filter(
                shard_id.between(shard_range[0], shard_range[-1])
            )
            num_tasks = len(shard_range)
        return map_blocks(
            input_df, shard_id, num_tasks, partial(if_examples, kernel=kernel), schema
        )

    def step(self, replicas_df: DataFrame | None, learner: Kernel) -> DataFrame:
        """Run `learner` on every shard and return the merged replicas."""
        return merge_copies(
            self.visit(replicas_df, learner, UPDATE_SCHEMA), self.shards
        )

    def stored_step(
        self, replicas_df: DataFrame | None, learner: Kernel, /, **aggregates: Column
    ) -> StagedTable:
        """Run and stage one `step`, for training sets that need nearly one replica per example.

        Shard groups run in batches large enough to saturate the cores and stage the partial sums
        of their updates, so only one batch's replicas are on disk at a time. `replicas_df` must be
        a staged table. Replicas are packed for the shuffle when that is cheaper, so read the
        result with `get_model_vectors`.
        """
        schema = UPDATE_SCHEMA
        if self.shards <= PARCEL_SHARDS:
            learner = partial(learn_in_parcels, learner=learner, buckets=self.shards)
            schema = PACKED_BLOCK_SCHEMA
        if self.shards <= TEAM_SHARDS:
            updates_df = self.visit(replicas_df, learner, schema)
            return stage(merge_copies(updates_df, self.shards), **aggregates)
        num_cores = self._packed.rows.sparkSession.sparkContext.defaultParallelism
        batches = self._ranges(TEAM_SHARDS * math.ceil(2 * num_cores / TEAM_SHARDS))
        partial_sums = self._subtotals(
            replicas_df, learner, batches, TEAM_SHARDS, schema
        )
        return self._merged(partial_sums, **aggregates)

    def _subtotals(
        self,
        replicas_df: DataFrame | None,
        learner: Kernel,
        batches: list[range],
        team: int,
        schema: str = UPDATE_SCHEMA,
    ) -> StagedTable:
        run_batch = partial(self.visit, replicas_df, learner, schema)
        return stage_in_turns(
            [_add_within_teams(run_batch(batch), len(batch), team) for batch in batches]
        )

    def _merged(
        self, partial_sums: StagedTable, /, **aggregates: Column
    ) -> StagedTable:
        merged = stage(
            _merge_shard_groups(partial_sums.rows, self.shards), **aggregates
        )
        partial_sums.discard()
        return merged

    def train(
        self,
        learner: Callable[..., Iterable[pa.Table]],
        output_epochs: Iterable[int],
        merge_epochs: Iterable[int],
        before_step: Callable[
            [DataFrame | None, int], DataFrame | None
        ] = lambda replicas_df, _: replicas_df,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Run ``learner(rows, epochs=...)``, yielding ``(epoch, replicas)`` at each output epoch.

        Replicas are also merged after each epoch count in `merge_epochs`, which must be ascending.
        The `before_step` hook receives the replicas and the step number, and may add replicas. If a
        large training set has more shards than cores, shard groups run in batches (see `turns`).
        """
        output_epochs = set(output_epochs)
        boundaries = sorted(
            {
                0,
                *takewhile(lambda epoch: epoch < max(output_epochs), merge_epochs),
                *output_epochs,
            }
        )
        replicas_df: DataFrame | None = None
        checkpoint: StagedTable | None = None
        batches = self.turns(SMALL_TEAM_SHARDS)
        for step_number, (start, end) in enumerate(pairwise(boundaries), start=1):
            input_df = before_step(replicas_df, step_number)
            step_learner = partial(learner, epochs=range(start, end))
            if pre_aggregate := self.is_large and self.shards > SMALL_TEAM_SHARDS:
                staged = self._subtotals(
                    input_df, step_learner, batches, SMALL_TEAM_SHARDS
                )
            elif (
                end in output_epochs
                or self.is_large
                or step_number % _STEPS_PER_CHECKPOINT == 0
            ):
                staged = stage(self.step(input_df, step_learner))
            else:
                replicas_df = self.step(input_df, step_learner)
                continue
            if checkpoint:
                checkpoint.discard()
            if pre_aggregate:
                staged = self._merged(staged)
            replicas_df = staged.rows
            checkpoint = None if end in output_epochs else staged
            if end in output_epochs:
                yield end, replicas_df
