"""Tests for the general-purpose operators against plain Python reference implementations."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import selection
from shelfrank.operators.asof import asof_join
from shelfrank.operators.frames import create_local_df
from shelfrank.operators.hierarchy import find_ancestors
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import (
    with_previous_value,
    with_row_number,
    with_running_total,
)
from tests.support import assert_same_rows, day_timestamp, rows_of, session_settings

LEADING_KEY_GENERATORS = {
    "bigint": lambda rng: rng.choice(
        [5, 5, rng.randrange(-(2**63), 2**63), rng.randrange(99)]
    ),
    "double": lambda rng: rng.choice(
        [0.5, 0.5, -1e308 * rng.random(), 1e-300 * rng.random()]
    ),
    "timestamp_ntz": lambda rng: day_timestamp(
        rng.choice([69, 69, 69 + rng.random(), -4e4 * rng.random()])
    ),
}


@pytest.fixture
def many_slices(spark):
    """Prevent adaptive query execution from coalescing these small tables into one partition."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("key_type", LEADING_KEY_GENERATORS)
def test_selection_matches_full_sort(spark, key_type):
    rng = random.Random(1)
    rows = [
        (LEADING_KEY_GENERATORS[key_type](rng), rng.choice([0] * 9 + [1]), n)
        for n in range(12_000)
    ]
    keys_df = create_local_df(spark, rows, f"a {key_type}, b bigint, c bigint")
    positions = [0, 1, 2500, 6000, 7500, 11_999]

    histogram = selection.compute_histogram(keys_df, F.lit(True))
    actual = selection.find_keys_at_positions(
        keys_df, [*positions, len(rows)], histogram
    )
    assert actual == {position: sorted(rows)[position] for position in positions}


@pytest.mark.parametrize("count", [1, 2, 9001])
def test_quantiles_are_interpolated_linearly(spark, count):
    values = np.random.default_rng(2).lognormal(0, 5, count).round(1).tolist()
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    key_range = selection.KeyRange(count, min(values), max(values))
    actual = selection.exact_quantiles(
        create_local_df(spark, zip(values), "x double"), probabilities, key_range
    )
    assert actual == pytest.approx(np.quantile(values, probabilities))


def test_row_numbers_and_running_totals_span_partitions(spark, many_slices):
    amounts = [n % 7 for n in range(300)]
    df = create_local_df(spark, enumerate(amounts), "n int, amount bigint").repartition(
        5
    )

    numbered_df = with_row_number(df, [F.desc("n")], "number")
    assert [row[2] for row in rows_of(numbered_df)] == list(range(300, 0, -1))
    totals_df = with_running_total(df, ["n"], "amount", "total")
    assert [row[2] for row in rows_of(totals_df)] == list(accumulate(amounts))
    assert rows_of(with_row_number(df.where("n < 0"), ["n"], "number")) == []


def test_previous_value_is_forward_filled_across_all_null_partitions(
    spark, many_slices
):
    non_null_positions = {0, 3, 11, 12, 250, 295}
    rows = [("a" if n < 10 else "hot" if n < 290 else "z", n) for n in range(300)]
    value = F.when(F.col("n").isin(non_null_positions), F.col("n"))

    df = create_local_df(spark, rows, "g string, n int")
    assert rows_of(with_previous_value(df, ["g"], ["n"], value, "last")) == [
        (
            group,
            n,
            max(
                (m for m in non_null_positions if m < n and rows[m][0] == group),
                default=None,
            ),
        )
        for group, n in rows
    ]


@pytest.mark.parametrize("short_history", [1000, 5])
def test_asof_join_finds_latest_observation_at_or_before_fact_time(
    spark, many_slices, short_history
):
    rng = random.Random(3)
    times = {1: range(10, 100, 2), 2: [20, 50], 3: [99]}
    observations = [(key, t, f"{key}@{t}") for key in times for t in times[key]]
    facts = [
        (rng.choice([1, 1, 2, 3, 4, None]), rng.randrange(105)) for _ in range(300)
    ]

    joined_df = asof_join(
        create_local_df(spark, facts, "k int, t int"),
        create_local_df(spark, observations, "k int, t int, text string"),
        key="k",
        time="t",
        short_history=short_history,
    )
    expected = [
        (
            key,
            t,
            max((s for s in times[key] if s <= t), default=None),
            f"{key}@{times[key][-1]}",
        )
        for key, t in facts
        if key in times
    ]
    assert_same_rows(
        joined_df.select("k", "t", "then.t", "latest.text").collect(), expected
    )


def test_find_ancestors_terminates_on_long_chains_and_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 20)},
        30: 31,
        31: 32,
        32: 30,
        33: 31,
        40: 40,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor is not None and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]

    tree_df = create_local_df(spark, parents.items(), "id int, parent int")
    assert rows_of(find_ancestors(tree_df, "id", "parent")) == sorted(expected)


@pytest.mark.parametrize("key_type", ["bigint", "double"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_with_null_keys(spark, how, key_type):
    facts_df = create_local_df(
        spark, [(0, 1), (-1, 2), (-1, 3), (None, 4), (2, 5)], "k int, a int"
    )
    lookup_df = create_local_df(
        spark, [(-1, 6), (-1, 7), (None, 8), (0, None)], f"k {key_type}, b int"
    )
    assert rows_of(lookup_join(facts_df, lookup_df, "k", how)) == rows_of(
        facts_df.join(lookup_df, "k", how)
    )
