"""Tests that empty source tables produce zero counts and empty outputs instead of errors."""

from __future__ import annotations

import pytest
from shelfrank.jobs.report import publish_exploration, count_report_rows
from shelfrank.models import create
from shelfrank.plans.exploration_sql import REPORT_CONTENTS
from shelfrank.plans.inputs import QueryInputs
from shelfrank.sources.shop import EXPORT_SCHEMAS
from tests.support import append_parquet_file, assert_matches_sql, rows_of


@pytest.fixture
def inputs(spark, tmp_path):
    for name, schema in EXPORT_SCHEMAS.items():
        append_parquet_file(tmp_path, name, [], schema)
    return QueryInputs(spark, str(tmp_path))


def test_report_contains_all_tables_for_empty_sources(inputs):
    report = publish_exploration(inputs.shop, inputs.location("report"))
    assert_matches_sql(count_report_rows(report), REPORT_CONTENTS, inputs.shop.folder)
