"""Tests for the Parquet file layout of the event snapshot and interactions."""

from __future__ import annotations

import pyarrow.parquet as pq

from shelfrank.jobs.preprocess import preprocess


def test_output_files_are_sorted_by_item_id(odd_shop, tmp_path):
    preprocess(odd_shop, tmp_path / "pairs", tmp_path / "snapshot")
    for pattern in ("snapshot/*/events/*.parquet", "pairs/*/interactions/*.parquet"):
        ids_per_file = [
            pq.read_table(path)["item_id"].to_pylist()
            for path in tmp_path.glob(pattern)
        ]
        assert any(ids_per_file) and ids_per_file == list(map(sorted, ids_per_file))
