"""Tests for versioned job outputs and staged intermediate tables."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.frames import create_local_df
from shelfrank.sources import store as store_module
from shelfrank.sources.files import require_shared_path
from shelfrank.sources.scratch import scratch_scope, get_scratch_root, stage
from shelfrank.sources.store import (
    Append,
    MissingOutputError,
    Replace,
    TableStore,
    Upsert,
)
from tests.support import rows_of


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_df(spark, rows, "text string, id int")


def test_rerun_replaces_output_without_affecting_existing_readers(
    spark, table, tmp_path
):
    first_store = TableStore(spark, tmp_path).publish(
        {"n": 1}, a=Replace(table(("x", 1))), b=Replace(table())
    )
    snapshot_df = first_store.read("a")
    TableStore(spark, tmp_path).publish(a=Replace(table(("y", 2))))

    latest_store = TableStore(spark, tmp_path)
    assert (
        latest_store.table_names,
        latest_store.notes,
        rows_of(latest_store.read("a")),
    ) == (["a"], {}, [("y", 2)])
    assert rows_of(snapshot_df) == [("x", 1)]
    assert TableStore(spark, tmp_path, first_store.version).notes == {"n": 1}


def test_failed_commit_leaves_tables_unchanged(spark, table, tmp_path):
    store = TableStore(spark, tmp_path).publish(a=Replace(table(("x", 1))))
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("stopped")).cast("int").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(a=Append(table(("lost", 2))), b=Replace(failing_df))

    TableStore(spark, tmp_path).commit(a=Append(table(("z", 3))))
    assert rows_of(TableStore(spark, tmp_path).read("a")) == [("x", 1), ("z", 3)]


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "_UPSERTS_PER_REWRITE", 2)
    expected = {}
    for write_index, ids in enumerate([(1, 2, 3), (2, 4), (2, 3), (1, 5), ()]):
        updates = [(f"write {write_index}", key) for key in ids]
        store = TableStore(spark, tmp_path).commit(a=Upsert(table(*updates), ["id"]))
        expected |= {row[1]: row for row in updates}
        assert rows_of(store.read("a")) == sorted(expected.values())


def test_small_upserts_never_rewrite_the_whole_table(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "_UPSERTS_PER_REWRITE", 4)
    expected = {key: ("first", key) for key in range(200)}
    store = TableStore(spark, tmp_path).publish(a=Replace(table(*expected.values())))
    for write_index in range(20):
        updates = {
            key: (f"write {write_index}", key)
            for key in (write_index % 3, 195 + write_index)
        }
        expected |= updates
        assert (
            store.commit(a=Upsert(table(*updates.values()), ["id"])).rows_written("a")
            < 30
        )
    assert rows_of(TableStore(spark, tmp_path).read("a")) == sorted(expected.values())


def test_concurrent_writer_fails_instead_of_overwriting(spark, tmp_path):
    stale_store = TableStore(spark, tmp_path)
    TableStore(spark, tmp_path).publish({"by": "first"})
    with pytest.raises(FileExistsError):
        stale_store.publish({"by": "second"})
    assert TableStore(spark, tmp_path).notes == {"by": "first"}


def test_schema_mismatch_and_missing_tables_raise(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(MissingOutputError, match="No complete model"):
        store.require("model")
    store.publish(a=Replace(table()))
    with pytest.raises(MissingOutputError, match="'b'"):
        store.read("b")
    with pytest.raises(ValueError, match="holds struct<text:string,id:int>"):
        store.commit(a=Append(table().withColumn("id", F.lit("text"))))


def test_scratch_scope_deletes_only_its_own_staged_tables(spark):
    unscoped_table = stage(spark.range(3), total=F.sum("id"))
    with scratch_scope(spark):
        scoped_tables = map_concurrently(spark, stage, [spark.range(1), spark.range(2)])
        assert all(Path(staged.folder.path).exists() for staged in scoped_tables)

    assert not any(Path(staged.folder.path).exists() for staged in scoped_tables)
    assert (
        unscoped_table.count,
        unscoped_table.measured["total"],
        unscoped_table.rows.count(),
    ) == (3, 3, 3)
    assert unscoped_table.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_cluster_rejects_local_workspace_path(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    require_shared_path(spark, "file:/mounted/everywhere")
    with pytest.raises(ValueError, match="on this machine only"):
        require_shared_path(spark, "workspace")


def test_draft_table_is_written_once_and_visible_after_commit(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    draft_df = store.draft("a", table(("x", 1), ("y", 2)))
    assert not TableStore(spark, tmp_path).is_complete

    store.publish(b=Replace(draft_df.filter("id = 2")))
    latest_store = TableStore(spark, tmp_path)
    assert set(latest_store.read("a").inputFiles()) == set(draft_df.inputFiles())
    assert rows_of(latest_store.read("b")) == [("y", 2)]
    assert store.publish(c=Replace(table())).table_names == ["c"]


def test_only_unreferenced_versions_expire(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    assert store.expired_folders() == []
    store.publish(a=Replace(table(("x", 1))))
    pinned_version = store.commit(a=Append(table(("y", 2)))).version
    store.publish(a=Replace(table(("z", 3))))
    store.commit(a=Upsert(table(("new", 3)), ["id"]))
    store.commit({"note": 1}).commit({"note": 2}).draft("unfinished", table())

    assert store.expired_folders() == [
        f"{tmp_path}/v00000{version}" for version in (1, 2, 5)
    ]
    assert store.expired_folders([pinned_version]) == [f"{tmp_path}/v000005"]
