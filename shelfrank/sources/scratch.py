"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage and is resilient to executor loss. It also gives the
planner accurate size statistics, so Spark broadcasts the table only when it is actually small,
and row counts and other aggregates can be collected in the same pass at no extra cost.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.files import ManagedDirectory

_scratch_scope: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)
_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="shelfrank-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    """Return a unique directory under the active scope or the application's scratch directory."""
    if scope := _scratch_scope.get():
        return ManagedDirectory(spark, scope.path, label)
    app_id = spark.sparkContext.applicationId
    return ManagedDirectory(
        spark, f"{get_scratch_root(spark).rstrip('/')}/shelfrank-{app_id}", label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged in this context on exit. Jobs must save their results before then."""
    scope_dir = new_scratch_dir(spark, "job")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scope_dir.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as it finishes, within this context.

    Intended for a chain of large steps that each write a table, so their shuffles are never reused.
    Threads may enter and exit in any order: the last to exit restores the session's setting.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(conf_key))
        spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(conf_key, previous_values.pop())


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    /,
    **aggregates: Column,
) -> dict[str, Any]:
    """Write `rows` to a new directory and return the observed ``row_count`` and `aggregates`."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_exprs
    )
    with releasing_shuffles(rows.sparkSession):
        observed_df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=codec
        )
    return observation.get


@dataclass(frozen=True)
class StagedTable:
    """A table materialized in the scratch directory, with the metrics observed during the write."""

    rows: DataFrame
    measured: dict[str, Any]
    folder: ManagedDirectory

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.measured["row_count"]

    def discard(self) -> None:
        """Delete the staged files. Plans that read `rows` can't run afterwards."""
        self.folder.remove()


def stage(rows: DataFrame, /, **aggregates: Column) -> StagedTable:
    """Materialize `rows` in the scratch directory, computing `aggregates` in the same pass."""
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "table")
    metrics = write_parquet(rows, staging_dir.path, **aggregates)
    return StagedTable(
        spark.read.schema(rows.schema).parquet(staging_dir.path), metrics, staging_dir
    )


def stage_in_turns(dfs: Sequence[DataFrame]) -> StagedTable:
    """Stage the union of `dfs` sequentially, keeping one input's shuffle files on disk at a time."""
    spark = dfs[0].sparkSession
    staging_dir = new_scratch_dir(spark, "table")
    paths = [f"{staging_dir.path}/{index}" for index in range(len(dfs))]
    row_count = sum(metrics["row_count"] for metrics in map(write_parquet, dfs, paths))
    return StagedTable(
        spark.read.schema(dfs[0].schema).parquet(*paths),
        {"row_count": row_count},
        staging_dir,
    )


def restage(
    previous: StagedTable | None, rows: DataFrame, /, **aggregates: Column
) -> StagedTable:
    """Stage the result of a loop iteration, then discard the previous iteration's table."""
    staged = stage(rows, **aggregates)
    if previous:
        previous.discard()
    return staged
