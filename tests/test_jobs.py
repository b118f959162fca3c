"""Tests for output reuse and recovery from interruption in the production jobs."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shelfrank.concurrency import map_concurrently
from shelfrank.jobs.preprocess import preprocess, snapshot_events
from shelfrank.jobs.report import publish_exploration
from shelfrank.jobs.stages import Workspace, reproduce
from shelfrank.plans import get_named_queries
from shelfrank.plans.preparation_sql import MERGED_INTERACTIONS
from shelfrank.quality.contracts import ContractError
from shelfrank.settings import (
    PRODUCTION_PARAMETERS,
    PipelineParameters,
    SplitSettings,
    read_parameters,
)
from shelfrank.sources.shop import EVENTS_SCHEMA
from tests.shops import write_simple_shop
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    day_epoch_ms,
    rows_of,
    stopping_at,
)


@pytest.fixture
def shop(spark, tmp_path):
    return write_simple_shop(spark, tmp_path / "sources")


def add_event(shop):
    append_parquet_file(
        Path(shop.folder),
        "shop_events",
        [(day_epoch_ms(0), 99, "view", 1, None)],
        EVENTS_SCHEMA,
    )


def test_snapshot_is_reused_only_if_complete_current_and_not_forced(shop, tmp_path):
    location = tmp_path / "snapshot"
    with stopping_at(location):
        snapshot_events(shop, location)
    first_snapshot = snapshot_events(shop, location)
    assert rows_of(first_snapshot.read("quarantine")) == [
        (None, 1, "view", 1, None, ["timestamp_null"])
    ]
    assert snapshot_events(shop, location).commit_id == first_snapshot.commit_id

    forced_snapshot = snapshot_events(shop, location, force=True)
    assert forced_snapshot.commit_id != first_snapshot.commit_id
    assert rows_of(forced_snapshot.read("events")) == rows_of(
        first_snapshot.read("events")
    )
    add_event(shop)
    assert snapshot_events(shop, location).read("events").count() == 181


def test_strict_preprocessing_writes_nothing_on_contract_violation(shop, tmp_path):
    with pytest.raises(ContractError, match="timestamp_null in 1 rows"):
        preprocess(shop, tmp_path / "interactions", tmp_path / "snapshot", strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["sources"]


def test_report_tables_match_standalone_queries(spark, odd_shop, tmp_path):
    report = publish_exploration(odd_shop, tmp_path)

    def assert_matches_query(table_name):
        expected_df = get_named_queries()[table_name](spark, odd_shop.folder)
        assert_same_rows(report.read(table_name).collect(), expected_df.collect())

    assert len(map_concurrently(spark, assert_matches_query, report.table_names)) == 17


@pytest.mark.parametrize(
    ("name", "text", "expected"),
    [
        ("empty.yaml", "", PipelineParameters("itemknn", {})),
        ("bare.yaml", "model:\n  type: svd\n", PipelineParameters("svd", {})),
        (
            "rate.yml",
            "model: {config: {rate: 1e-3}}",
            PipelineParameters("itemknn", {"rate": 1e-3}),
        ),
        ("k.json", '{"k": 3}', PipelineParameters(k=3)),
        (
            "split.json",
            '{"split": {"test_share": 0}}',
            PipelineParameters(split=SplitSettings(0.2, 0)),
        ),
    ],
)
def test_parameter_files_fall_back_to_defaults(spark, tmp_path, name, text, expected):
    (tmp_path / name).write_text(text)
    assert read_parameters(spark, str(tmp_path / name)) == expected


@pytest.mark.parametrize(
    "text", ["modle: {}", "model: {kind: x}", "split: {share: 1}", "- a", "{"]
)
def test_invalid_parameter_file_raises(spark, tmp_path, text):
    (tmp_path / "params.yaml").write_text(text)
    with pytest.raises(ValueError, match="params.yaml"):
        read_parameters(spark, str(tmp_path / "params.yaml"))


def test_bundled_parameter_file_matches_production_parameters(spark):
    assert (
        read_parameters(spark, str(Path(__file__).parents[1] / "params.yaml"))
        == PRODUCTION_PARAMETERS
    )
