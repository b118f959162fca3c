"""Compare approximate distinct counts and quantiles with exact results."""

from __future__ import annotations

import pytest

from shelfrank.plans import exploration, exploration_sql
from tests.support import connect_duckdb, get_data_dir, rows_of

DISTINCT_COUNT_EXPRS = {
    "visitor": "visitorid",
    "item": "itemid",
    "buyer": "CASE event WHEN 'transaction' THEN visitorid END",
}


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_shop):
    return odd_shop.folder if request.param == "odd" else get_data_dir("sf0.01")


def test_distinct_counts_are_within_two_percent(spark, folder):
    (estimate,) = rows_of(exploration.approx_matrix_density(spark, folder))
    with connect_duckdb(folder) as connection:
        exact = connection.execute(exploration_sql.MATRIX_DENSITY).fetchone()
    assert estimate[:3] == pytest.approx(exact[:3], rel=0.02)
    assert estimate[3] == estimate[2] / (estimate[0] * estimate[1])


def test_quantiles_are_observed_counts_within_rank_tolerance(spark, folder):
    estimates = rows_of(exploration.approx_activity_quantiles(spark, folder))
    assert len(estimates) == 18
    with connect_duckdb(folder) as connection:
        for subject, percentile, event_count in estimates:
            counts = connection.execute(
                f"""SELECT {DISTINCT_COUNT_EXPRS[subject]} AS id, count(*) AS events
                FROM (SELECT DISTINCT * FROM shop_events) WHERE id IS NOT NULL GROUP BY id"""
            ).df()["events"]
            tolerance = 0.001 + 1 / len(counts)
            assert event_count in counts.values
            assert (counts < event_count).mean() <= percentile / 100 + tolerance
            assert (counts <= event_count).mean() >= percentile / 100 - tolerance
