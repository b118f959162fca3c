"""Tests that jobs scale the number of tasks, rather than task size, as their inputs grow."""

from __future__ import annotations

import pytest

from shelfrank.jobs import report
from shelfrank.operators import sizing
from shelfrank.sources.files import input_bytes
from tests.support import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def test_exploration_scans_and_aggregates_in_small_tasks(
    odd_shop, tmp_path, monkeypatch
):
    partition_counts = []

    def record_partition_counts(shop):
        events_df = shop.events()
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (events_df, events_df.distinct())
        )
        return {}

    monkeypatch.setattr(report, "TASK_BYTES", input_bytes(odd_shop.events()) // 30)
    monkeypatch.setattr(report, "_exploration_tables", record_partition_counts)
    with session_settings(odd_shop.spark, NO_COALESCE_CONF):
        report.publish_exploration(odd_shop, tmp_path)
    assert min(partition_counts) >= 25


def test_spark_conf_is_restored_after_failure(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(KeyError), sizing.small_tasks(spark.range(1)):
            raise KeyError
        assert spark.conf.getAll == original_conf
