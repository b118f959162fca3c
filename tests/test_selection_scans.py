"""Tests for the number of table scans needed to find keys at exact sort positions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import selection
from shelfrank.operators.frames import create_local_df
from shelfrank.preparation.splits import split_by_time
from shelfrank.sources import files, scratch
from tests.support import day_timestamp, rows_of

KEYS_SCHEMA = "timestamp timestamp_ntz, user_id bigint, item_id bigint"


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the input files of every DataFrame that is collected or written."""
    scanned_files = []

    def spy_on(target, name):
        action = getattr(target, name)

        def wrapper(df, *args, **kwargs):
            scanned_files.append(frozenset(df.inputFiles()))
            return action(df, *args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    spy_on(type(spark.range(0)), "collect")
    spy_on(scratch, "write_parquet")
    return scanned_files


def test_finding_both_split_cutoffs_scans_interactions_twice(spark, scans):
    timestamp_expr = (
        "timestamp_ntz '2024-01-01' + make_dt_interval(0, 0, 0, id * 36) AS timestamp"
    )
    staged = scratch.stage(
        spark.range(60_000).selectExpr(timestamp_expr, "id AS user_id", "1L AS item_id")
    )
    labelled_df = split_by_time(staged.rows)

    input_files = frozenset(staged.rows.inputFiles())
    assert scans.count(input_files) == 2
    assert not any(
        files.exists(spark, path) for paths in scans for path in paths - input_files
    )
    split_stats_df = labelled_df.groupBy("split").agg(F.min("user_id"), F.count("*"))
    expected = [("test", 48_000, 12_000), ("train", 0, 36_000), ("val", 36_000, 12_000)]
    assert rows_of(split_stats_df) == expected


def test_single_search_handles_ranges_ties_and_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(selection, "_STEP_ROWS", 8)
    rng = random.Random(4)
    # Synthetic data with a spike at one timestamp, a single early outlier and duplicate rows.
    uniform_rows = [
        (day_timestamp(100 * rng.random()), rng.randrange(9), rng.randrange(9))
        for _ in range(1500)
    ]
    spike_rows = [
        (day_timestamp(50), rng.randrange(3), rng.randrange(99)) for _ in range(500)
    ]
    rows = [*uniform_rows, *uniform_rows[:300], *spike_rows, (day_timestamp(-9), 1, 1)]
    keys_df = create_local_df(spark, rows, KEYS_SCHEMA)
    sorted_rows = sorted(rows)

    daily_histogram = selection.compute_histogram(
        keys_df, F.col("timestamp").cast("date")
    )
    for positions in ([0, 300, 301, 2300], [5, 1100, 1200, 2000], []):
        actual = selection.find_keys_at_positions(
            keys_df, [*positions, len(rows)], daily_histogram
        )
        assert actual == {position: sorted_rows[position] for position in positions}


def test_split_by_time_handles_null_ids_and_empty_input(spark):
    rows = [
        (day_timestamp(n), n if n % 2 == 0 else None, n if n != 1 else None)
        for n in range(10)
    ]
    keys_df = create_local_df(spark, rows, KEYS_SCHEMA)
    splits = [row[-1] for row in rows_of(split_by_time(keys_df))]
    assert splits == ["train"] * 6 + ["val"] * 2 + ["test"] * 2
    assert split_by_time(keys_df.filter("false")).collect() == []
