"""Running totals, row numbers and previous-value lookups over groups of any size.

A window function processes each window partition in a single task. These operators instead
range-partition the rows, evaluate the window within each partition, and carry one summary value per
partition over to the following ones. The partitions are staged to shared storage first, because
range boundaries are sampled and would differ between evaluations of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.sources.scratch import stage

# `monotonically_increasing_id` stores a row's position within its partition in these low bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. `order` must be unique."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = stage(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), name: local_row_number}
        )
    ).rows
    return _add_partition_offsets(partitioned_df, F.count("*"), name)


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], amount_col: str, name: str
) -> DataFrame:
    """Add an inclusive running total of the integer column `amount_col`. `order` must be unique."""
    partitioned_df = _range_partition(df, order)
    window = Window.partitionBy("_slice").orderBy(*order)
    running_total = F.sum(amount_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_partition_offsets(
        partitioned_df.withColumn(name, running_total), F.sum(amount_col), name
    )


def with_previous_value(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the last non-null `value` among the preceding rows of each row's group.

    `order` must be unique within a group, and the `group` columns must not contain nulls.
    """
    partitioned_df = _range_partition(df, [*group, *order])
    sort_key = F.when(value.isNotNull(), F.struct(*order))
    last_values_df = partitioned_df.groupBy(*group, "_slice").agg(
        F.max_by(value, sort_key).alias("_end")
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    carryover_df = last_values_df.select(
        *group,
        "_slice",
        _last_non_null_before(F.col("_end"), group, ["_slice"]).alias("_carried"),
    ).filter(F.col("_carried").isNotNull())
    return (
        partitioned_df.withColumn(
            name, _last_non_null_before(value, [*group, "_slice"], order)
        )
        .join(F.broadcast(carryover_df), [*group, "_slice"], "left")
        .select(*df.columns, F.coalesce(name, "_carried").alias(name))
    )


def _last_non_null_before(
    value: Column, group: Sequence[str], order: Sequence[str]
) -> Column:
    window = Window.partitionBy(*group).orderBy(*order)
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return stage(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    ).rows


def _add_partition_offsets(
    partitioned_df: DataFrame, partition_total: Column, name: str
) -> DataFrame:
    """Convert per-partition running totals to global ones by adding one offset per partition."""
    totals = dict(partitioned_df.groupBy("_slice").agg(partition_total).collect())
    prefix_sums = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offsets = F.from_json(F.lit(str(list(prefix_sums))), "array<bigint>")
    return partitioned_df.withColumn(name, F.col(name) + F.get(offsets, "_slice")).drop(
        "_slice"
    )
