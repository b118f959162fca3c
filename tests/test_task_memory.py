"""Tests that query plans keep per-task memory bounded when item keys are skewed."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfrank.exploration import datasets
from shelfrank.operators import joins
from shelfrank.operators.blocks import map_blocks
from shelfrank.preparation.events import consolidate, score_events
from shelfrank.preparation.interactions import (
    compare_strategies,
    aggregate_pair_totals,
    join_pair_prices,
)
from shelfrank.preparation.prices import get_latest_valid_prices
from tests.support import get_final_plan, rows_of, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_large_input_plan(build, shop, monkeypatch) -> str:
    """Return the large-input physical plan after checking its results match the small-input plan's."""
    inputs = shop.events(), get_latest_valid_prices(shop.properties())
    expected = rows_of(build(*inputs))
    monkeypatch.setattr(joins, "SMALL_FACT_BYTES", 0)
    with session_settings(shop.spark, NO_BROADCAST_CONF):
        result_df = build(*inputs)
        assert expected and rows_of(result_df) == expected
        return get_final_plan(result_df)


@pytest.mark.parametrize("build", [consolidate, score_events])
def test_large_event_price_join_uses_shuffled_hash_join(odd_shop, monkeypatch, build):
    plan = get_large_input_plan(build, odd_shop, monkeypatch)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def has_aggregate_in_join_stage(plan: str) -> bool:
    plan_above_join = plan[: plan.index("ShuffledHashJoin")]
    return "Aggregate" in plan_above_join.rpartition("Exchange")[2]


def test_pairs_are_aggregated_outside_join_stage(odd_shop, monkeypatch):
    def build(events_df, prices_df):
        return compare_strategies(consolidate(events_df, prices_df))

    assert not has_aggregate_in_join_stage(
        get_large_input_plan(build, odd_shop, monkeypatch)
    )


def test_large_pair_totals_price_join_avoids_sort_merge_join(odd_shop, monkeypatch):
    def build(events_df, prices_df):
        return join_pair_prices(aggregate_pair_totals(events_df), prices_df)

    assert "SortMergeJoin" not in get_large_input_plan(build, odd_shop, monkeypatch)


def test_summary_counts_users_outside_join_stage(odd_shop, monkeypatch):
    def build(events_df, prices_df):
        return datasets.summarize_scored_events(score_events(events_df, prices_df))

    assert not has_aggregate_in_join_stage(
        get_large_input_plan(build, odd_shop, monkeypatch)
    )


def test_readiness_checks_count_users_outside_join_stage(odd_shop, monkeypatch):
    def build(events_df, prices_df):
        return datasets.run_readiness_checks(score_events(events_df, prices_df))

    assert not has_aggregate_in_join_stage(
        get_large_input_plan(build, odd_shop, monkeypatch)
    )


def test_worker_releases_arrow_memory_after_block(spark, monkeypatch):
    mock_df = Mock()
    mock_pool = Mock()
    batch = pa.record_batch({"id": [1]})
    map_blocks(mock_df, F.lit(0), 1, lambda block: [block], "id bigint")
    arrow_udf, _ = (
        mock_df.withColumns().repartitionById().groupBy().applyInArrow.call_args.args
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    assert list(arrow_udf(iter([batch]))) == [batch]
    mock_pool.release_unused.assert_called_once()
