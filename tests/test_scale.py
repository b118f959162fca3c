"""Tests for query plans, skew handling and task retries, which small-data result checks miss."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfrank.kernels.replicas import UPDATE_SCHEMA
from shelfrank.models import BiasedSvd
from shelfrank.operators import local_sgd
from shelfrank.operators.blocks import map_blocks
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.plans import exploration, preparation
from shelfrank.sources.scratch import stage
from tests.support import get_final_plan, make_interactions, rows_of, session_settings

# Make the planner treat a few megabytes of test data like production-scale data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame of 90,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return (
        spark.range(90_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "x")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed, how):
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(
            skewed, skewed.groupBy("key").count().filter("count > 12"), "key", how
        )
        assert "skew=true" in get_final_plan(joined_df.groupBy("key").max())


def test_skewed_group_is_limited_to_k_rows_before_shuffle(skewed):
    plan = get_final_plan(top_k_per_group(skewed, ["key"], ["x"], 3))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_skewed_user_is_distributed_across_shards(skewed):
    sharded_df = local_sgd.assign_shards(skewed.toDF("user_id", "item_id"), 90_000, 30)
    assert (
        max(count for _, count in rows_of(sharded_df.groupBy("shard").count()))
        < 1.5 * 3000
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_shop):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        prices_plan = get_final_plan(
            preparation.latest_item_prices(spark, odd_shop.folder)
        )
        density_plan = get_final_plan(
            exploration.matrix_density(spark, odd_shop.folder)
        )
    assert prices_plan.count("EqualTo(property,790)") == 2
    assert "ReadSchema: struct<visitorid:bigint,itemid:bigint>" in density_plan


def test_split_labelling_does_not_shuffle(spark, odd_shop):
    assert "Exchange" not in get_final_plan(
        preparation.temporal_split(spark, odd_shop.folder)
    )


def test_retried_write_task_does_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        assert TaskContext.get().attemptNumber() > 0

    df = spark.range(50_000, numPartitions=2)
    staged = stage(df.mapInArrow(fail_first_attempt, df.schema), total=F.sum("id"))
    assert staged.measured == {"row_count": 50_000, "total": sum(range(50_000))}
    assert staged.rows.count() == 50_000


def test_training_is_deterministic_under_task_retries(spark, monkeypatch):
    train_df = make_interactions(
        spark, [(n // 4, n * n % 23, 1 + n % 5) for n in range(200)]
    )
    svd = BiasedSvd(n_factors=4, n_epochs=30)
    expected = rows_of(svd.fit(train_df).table("item_vectors"))

    def flaky_map_blocks(df, block_id, num_tasks, kernel, schema):
        def fail_first_attempt(block):
            yield from kernel(block)
            assert TaskContext.get().attemptNumber() > 0

        return map_blocks(df, block_id, num_tasks, fail_first_attempt, schema)

    monkeypatch.setattr(local_sgd, "map_blocks", flaky_map_blocks)
    assert rows_of(svd.fit(train_df).table("item_vectors")) == expected


def test_two_level_replica_merge_matches_single_level_merge(spark):
    rng, num_shards = np.random.default_rng(4), 9
    replica_keys = [
        (shard, kind, key)
        for shard in range(num_shards)
        for kind in ("item", "tower")
        for key in range(20)
        if key == 0 or rng.random() < 0.3
    ]

    def make_update_row(shard: int, kind: str, key: int) -> tuple:
        initial, delta = np.float32(
            [np.full(len(kind), key), rng.normal(size=len(kind))]
        )
        return (
            shard,
            kind,
            key,
            key % 3 * rng.random(),
            initial.tobytes(),
            delta.tobytes(),
        )

    updates_df = spark.createDataFrame(
        [make_update_row(*replica_key) for replica_key in replica_keys], UPDATE_SCHEMA
    )
    single_level, two_level = (
        rows_of(local_sgd.merge_copies(updates_df, num_shards, n))
        for n in (num_shards, 2)
    )
    assert [row[:3] for row in two_level] == replica_keys
    for actual, expected in zip(two_level, single_level, strict=True):
        assert actual[:4] == expected[:4]
        assert np.allclose(
            *(np.frombuffer(row[4], "<f4") for row in (actual, expected)), atol=1e-5
        )
