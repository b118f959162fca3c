"""Joins for fact tables with heavily skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfrank.operators.blocks import MAX_TASKS
from shelfrank.sources.files import input_bytes
from shelfrank.sources.scratch import stage

# Fact tables with input files up to this size are cheap to sort, regardless of key skew.
SMALL_FACT_BYTES = 64 << 20
# Maximum input file bytes per task on the build side of a hash join.
_HASH_JOIN_BYTES = 256 << 20
# Target input file bytes per aggregation task.
_AGGREGATED_BYTES = 12 << 20


def lookup_join(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``facts.join(table, on, how)`` so that Spark's skew join optimization can apply.

    Spark broadcasts `table` if its measured size is under the session's threshold. Otherwise the
    join shuffles, and adaptive query execution splits skewed partitions of `facts` across tasks.
    However, it skips this optimization if an upstream or downstream aggregation on the same key
    shares the join's shuffle, which is the usual case. Joining on an expression of the key instead
    of the key itself gives the join its own shuffles. Two consecutive lookup joins on the same key
    would again share a shuffle, so join two large lookup tables with each other first.

    `how` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}

    def build_condition(key: str) -> Column:
        if isinstance(table.schema[key].dataType, IntegralType):
            return F.bitwise_not(key) == F.bitwise_not(key_aliases[key])
        return F.col(key).eqNullSafe(F.col(key_aliases[key]))

    lookup_df = table.dropna(subset=join_keys).withColumnsRenamed(key_aliases)
    return facts.join(lookup_df, list(map(build_condition, join_keys)), how).drop(
        *key_aliases.values()
    )


def hash_lookup_join(
    facts: DataFrame, values: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` against a table with one narrow row per key.

    Large fact tables use a shuffle hash join instead of a sort-merge join when `values` is small
    enough, so a task with a hot key needs no more memory than the others.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        input_bytes(facts) > SMALL_FACT_BYTES
        and input_bytes(values) <= num_partitions * _HASH_JOIN_BYTES
    ):
        values = values.hint("shuffle_hash")
    return lookup_join(facts, values, on, how)


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, on: str, max_broadcast_words: int
) -> DataFrame:
    """Return the `rows` whose key is in `ids`, without shuffling `rows` if possible.

    Integer keys are packed into an exact sparse bitmap, with 64 consecutive IDs per word and empty
    words omitted. The bitmap is broadcast if it has at most `max_broadcast_words` words.
    """
    if not all(isinstance(df.schema[on].dataType, IntegralType) for df in (rows, ids)):
        return lookup_join(rows, ids, on, "left_semi")
    key = F.col(on).cast("long")
    word_index = F.shiftright(key, 6)
    bit_index = key.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = stage(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    if bitmap.count > max_broadcast_words:
        bitmap.discard()
        return lookup_join(rows, ids, on, "left_semi")
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap.rows), is_set, "left_semi")


def spread(joined_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large join result by finer-grained `keys`, scaling partitions with input size.

    Otherwise, an aggregation right after the join would hold all groups of a hot key in one task.
    """
    size_bytes = input_bytes(joined_df)
    if size_bytes <= SMALL_FACT_BYTES:
        return joined_df
    num_cores = joined_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(size_bytes / _AGGREGATED_BYTES))
    return joined_df.repartition(min(num_partitions, MAX_TASKS), *keys)
