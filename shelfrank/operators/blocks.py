"""Run an array kernel on every block of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import kernels

cloudpickle.register_pickle_by_value(kernels)

# Beyond this many blocks, each task processes several blocks sequentially.
MAX_TASKS = 100_000
# Processing blocks in batches lowers peak disk usage, but every batch rescans the input.
MAX_TURNS = 6

Kernel = Callable[[pa.Table], Iterable[pa.Table]]


def hash_to_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash `key` to a uniformly distributed block ID from 0 to ``num_blocks - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: int) -> Column:
    """Return a generator column that replicates each row once per block ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def map_blocks(
    rows: DataFrame,
    number: Column,
    tasks: int,
    kernel: Kernel,
    schema: str,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `kernel` to each group of rows with the same block `number` and `split_by` values.

    The caller must ensure that each block fits in memory. Blocks are assigned to `tasks`
    round-robin: hash partitioning would give some tasks three blocks and others none, and adaptive
    query execution would coalesce blocks that are small in bytes but compute-heavy.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in kernel(pa.Table.from_batches(batches)):
            yield from result.to_batches()
        # Workers are reused, and each would otherwise retain the memory of its largest block.
        pa.default_memory_pool().release_unused()

    tasks = min(tasks, MAX_TASKS)
    assigned_df = rows.withColumns(
        {"_block": number, "_task": F.pmod(number, F.lit(tasks)).cast("int")}
    )
    grouped = assigned_df.repartitionById(tasks, "_task").groupBy(
        "_task", "_block", *split_by
    )
    return grouped.applyInArrow(apply_kernel, schema)
