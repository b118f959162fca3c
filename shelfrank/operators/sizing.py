"""Partition sizing for jobs whose rows are much larger in memory than on disk."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.blocks import MAX_TASKS
from shelfrank.sources.files import input_bytes

# Target compressed input bytes per task. A hash table built from them can be up to 30x larger.
TASK_BYTES = 4 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_previous_settings: WeakKeyDictionary[SparkSession, list[dict]] = WeakKeyDictionary()
_settings_lock = Lock()


@contextmanager
def small_tasks(*inputs: DataFrame, task_bytes: int | None = None) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes, so task count scales with `inputs`.

    A scan cannot be split below the row group size of its files. Threads may enter and exit in any
    order; the last to exit restores the original session configuration.
    """
    spark = inputs[0].sparkSession
    partition_bytes = task_bytes or TASK_BYTES
    required_partitions = min(
        MAX_TASKS, math.ceil(sum(map(input_bytes, inputs)) / partition_bytes)
    )
    with _settings_lock:
        configured_partitions = spark.conf.get(
            _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": partition_bytes,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4
            * partition_bytes,
            _INITIAL_PARTITIONS_KEY: max(
                required_partitions, int(configured_partitions)
            ),
        }
        settings_stack = _previous_settings.setdefault(spark, [])
        settings_stack.append({key: spark.conf.get(key, None) for key in settings})
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _settings_lock:
            _apply_settings(spark, settings_stack.pop())


def _apply_settings(spark: SparkSession, settings: dict) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
