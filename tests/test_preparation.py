"""Tests for prices, interactions, temporal splits, k-core filtering and random sampling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from shelfrank.exploration.prices import sample_price_texts
from shelfrank.operators.frames import create_local_df
from shelfrank.preparation.events import consolidate
from shelfrank.preparation.interactions import (
    InteractionBuilder,
    build_interactions,
    log_scale_scores,
)
from shelfrank.preparation.kcore import find_kcore, trace_kcore_passes
from shelfrank.preparation.prices import (
    get_latest_valid_prices,
    get_latest_unvalidated_prices,
)
from shelfrank.preparation.sampling import add_negative_samples, with_holdout_role
from shelfrank.preparation.splits import (
    compute_approx_cutoffs,
    filter_to_kcore,
    split_by_time,
)
from shelfrank.quality.contracts import (
    CONSOLIDATED_EVENTS_CONTRACT,
    INTERACTIONS_CONTRACT,
    RAW_EVENTS_CONTRACT,
)
from shelfrank.settings import SplitSettings
from shelfrank.sources.shop import PROPERTIES_SCHEMA
from tests.support import day_timestamp, make_interactions, day_epoch_ms, rows_of

PAIRS_SCHEMA = "user_id bigint, item_id bigint"


def is_within_sampling_error(count: int, expected: float) -> bool:
    return abs(count - expected) <= 4 * math.sqrt(expected) + 2


@pytest.fixture
def events(spark):
    rows = [
        (1, 10, "view", None, day_timestamp(0)),
        (1, 10, "addtocart", 50.0, day_timestamp(2)),
        (1, 10, "addtocart", 60.0, day_timestamp(3)),
        (2, 10, "transaction", 50.0, day_timestamp(1)),
    ]
    return create_local_df(spark, rows, CONSOLIDATED_EVENTS_CONTRACT.schema)


def test_only_validated_prices_fall_back_when_latest_is_invalid(spark):
    history = [
        (1, 1, "n100"),
        (2, 1, "n150"),
        (2, 1, "n90"),
        (1, 2, "n5"),
        (2, 2, "nabc"),
    ]
    history += [(1, 3, "n0"), (1, 4, "n-50"), (None, 5, "n1")]
    rows = [(time, item, "790", text) for time, item, text in history]
    properties_df = create_local_df(
        spark, [*rows, (3, 1, "791", "n1")], PROPERTIES_SCHEMA
    )
    assert rows_of(get_latest_valid_prices(properties_df)) == [
        (1, 150.0, 2),
        (2, 5.0, 1),
    ]
    assert rows_of(get_latest_unvalidated_prices(properties_df)) == [
        (1, 90.0),
        (3, 0.0),
        (4, -50.0),
    ]


def test_consolidation_keeps_duplicates_and_drops_unpriced_items(spark):
    rows = [
        (day_epoch_ms(0), 7, "view", 1),
        (day_epoch_ms(0), 7, "view", 1),
        (day_epoch_ms(0), 7, "view", 2),
        (-1, 7, "view", 1),
    ]
    prices_df = create_local_df(spark, [(1, 200.0)], "item_id bigint, value double")
    consolidated_df = consolidate(
        create_local_df(spark, rows, RAW_EVENTS_CONTRACT.schema), prices_df
    )
    assert rows_of(consolidated_df) == [(7, 1, "view", 200.0, day_timestamp(0))] * 2


def test_interactions_have_summed_weight_first_value_and_latest_timestamp(events):
    interactions_df = build_interactions(events)
    assert rows_of(interactions_df) == [
        (1, 10, 5, 50.0, day_timestamp(3)),
        (2, 10, 3, 50.0, day_timestamp(1)),
    ]
    scaled_scores = [row[2] for row in rows_of(log_scale_scores(interactions_df))]
    assert scaled_scores == pytest.approx([math.log(6), math.log(4)])


def test_custom_aggregation_works_as_spark_ml_pipeline_stage(events):
    builder = InteractionBuilder(lambda weight: F.sum(weight * weight))
    interactions_df = Pipeline(stages=[builder]).fit(events).transform(events)
    assert rows_of(interactions_df.select("user_id", "score")) == [(1, 9), (2, 9)]


@pytest.mark.parametrize(
    ("row_count", "shares", "sizes"),
    [
        (9001, (0.2, 0.2), (5400, 1800, 1801)),
        (100, (0.2, 0.2), (60, 20, 20)),
        (10, (0.1, 0.3), (6, 1, 3)),
        (10, (0, 0), (10, 0, 0)),
        (1, (0.2, 0.2), (0, 0, 1)),
        (0, (0.2, 0.2), (0, 0, 0)),
    ],
)
def test_split_sizes_are_exact_with_tied_timestamps(spark, row_count, shares, sizes):
    rng = random.Random(8)
    timestamps = [
        day_timestamp(rng.choice([5, 5, 5, 9 * rng.random()])) for _ in range(row_count)
    ]
    rows = [
        (rng.choice([3, n]), -n, 1, 1.0, timestamp)
        for n, timestamp in enumerate(timestamps)
    ]

    labelled_df = split_by_time(
        create_local_df(spark, rows, INTERACTIONS_CONTRACT.schema),
        SplitSettings(*shares),
    )
    sorted_rows = rows_of(
        labelled_df.select("timestamp", "user_id", "item_id", "split")
    )
    expected = ["train"] * sizes[0] + ["val"] * sizes[1] + ["test"] * sizes[2]
    assert [row[-1] for row in sorted_rows] == expected


@pytest.mark.parametrize("values", [(0.5, 0.5), (-0.1, 0.2), (0.2, 0.2, 0, 5)])
def test_invalid_split_settings_are_rejected(values):
    with pytest.raises(ValueError):
        SplitSettings(*values)


def test_approx_cutoffs_are_observed_timestamps_with_exact_counts(spark):
    interactions_df = make_interactions(
        spark, [(n, n, 1) for n in range(5000)]
    ).repartition(4)
    cutoffs = rows_of(compute_approx_cutoffs(interactions_df, accuracy=1000))
    assert [row[0] for row in cutoffs] == ["train_end", "val_end"]
    for (_, cutoff, rows_through, total), target_count in zip(
        cutoffs, (3000, 4000), strict=True
    ):
        assert (cutoff, total) == (day_timestamp(rows_through - 1), 5000)
        assert abs(rows_through - target_count) <= 6


def brute_force_k_core_passes(pairs, min_user_rows, min_item_rows):
    states = [pairs]
    while len(states) < 2 or states[-1] != states[-2]:
        user_degrees, item_degrees = (
            Counter(pair[side] for pair in states[-1]) for side in (0, 1)
        )
        remaining = [
            (u, i)
            for u, i in states[-1]
            if user_degrees[u] >= min_user_rows and item_degrees[i] >= min_item_rows
        ]
        states.append(remaining)
    return states


def generate_random_graph():
    rng = random.Random(9)
    return sorted(
        {(rng.randrange(90), int(60 * rng.random() ** 2)) for _ in range(260)}
    )


COMPLETE_2X2_GRAPH = [(0, 0), (0, 1), (1, 0), (1, 1)]
GRAPH_CASES = {
    "random": (generate_random_graph(), 2, 5),
    "collapsing": (generate_random_graph(), 4, 5),
    "unravelling chain": (
        COMPLETE_2X2_GRAPH + [(n, n - step) for n in range(2, 6) for step in (0, 1)],
        2,
        2,
    ),
    "already a core": (COMPLETE_2X2_GRAPH, 2, 2),
    "empty": ([], 2, 5),
}


@pytest.mark.parametrize(
    ("graph", "broadcast_ids"),
    [
        *((graph, 1_000_000) for graph in GRAPH_CASES),
        ("random", 0),
        ("unravelling chain", 8),
    ],
)
def test_kcore_and_trace_are_independent_of_broadcast_threshold(
    spark, graph, broadcast_ids
):
    pairs, *thresholds = GRAPH_CASES[graph]
    df = create_local_df(spark, pairs, PAIRS_SCHEMA)
    states = brute_force_k_core_passes(pairs, *thresholds)
    sizes = [(len(s), len({u for u, _ in s}), len({i for _, i in s})) for s in states]

    kcore = find_kcore(df, *thresholds, broadcast_ids)
    assert (rows_of(kcore.restrict(df)), kcore.item_count) == (
        sorted(states[-1]),
        sizes[-1][2],
    )
    assert rows_of(trace_kcore_passes(df, *thresholds, broadcast_ids)) == [
        (n, *size, sizes[max(0, n - 1)][0] - size[0]) for n, size in enumerate(sizes)
    ]


def test_holdout_rows_are_filtered_to_kcore_computed_on_train_only(spark):
    train_rows = [(*pair, "train") for pair in [*COMPLETE_2X2_GRAPH, (2, 0)]]
    holdout_rows = [
        (0, 0, "val"),
        (2, 1, "val"),
        (0, 9, "val"),
        (1, 1, "test"),
        (3, 1, "test"),
    ]
    labelled_df = create_local_df(
        spark, train_rows + holdout_rows, f"{PAIRS_SCHEMA}, split string"
    )

    splits = filter_to_kcore(
        labelled_df, SplitSettings(min_user_rows=2, min_item_rows=2)
    )
    split_rows = [rows_of(splits.part(name)) for name in ("train", "val", "test")]
    assert (split_rows, splits.catalog_size) == (
        [COMPLETE_2X2_GRAPH, [(0, 0)], [(1, 1)]],
        2,
    )


@pytest.fixture
def train(spark):
    """Training pairs where user 0 has seen all 20 items and 300 other users have seen five each."""
    other_pairs = [
        (user, (user + 4 * step) % 20) for user in range(1, 301) for step in range(5)
    ]
    return create_local_df(
        spark, [(0, item) for item in range(20)] + other_pairs, PAIRS_SCHEMA
    )


def test_negative_samples_are_unseen_uniform_and_independent_of_partitioning(train):
    examples = rows_of(add_negative_samples(train))
    assert examples == rows_of(add_negative_samples(train.repartition(3)))
    assert examples != rows_of(add_negative_samples(train, seed=1))

    seen = rows_of(train)
    assert [row[:3] for row in examples] == [
        (*pair, draw) for pair in seen for draw in range(5)
    ]
    assert [(user, item) for user, _, _, item, label in examples if label == 1] == seen
    negatives = [
        (user, item) for user, _, draw, item, _ in examples if draw > 0 and user > 0
    ]
    assert not set(negatives) & set(seen)
    item_counts = Counter(item for _, item in negatives)
    assert len(item_counts) == 20 and all(
        is_within_sampling_error(count, 300) for count in item_counts.values()
    )


def test_holdout_is_random_sample_of_exactly_ten_percent(spark):
    pairs_df = create_local_df(
        spark, [divmod(n, 71) for n in range(4999)], PAIRS_SCHEMA
    )
    roles = rows_of(with_holdout_role(pairs_df))
    assert roles == rows_of(with_holdout_role(pairs_df.repartition(3)))

    holdout_rows = [row for row in roles if row[2] == "holdout"]
    assert len(holdout_rows) == 4999 - 4499
    assert all(
        is_within_sampling_error(sum(row[side] < 35 for row in holdout_rows), 248)
        for side in (0, 1)
    )


def test_price_sample_is_uniform_over_rows_including_duplicates(spark):
    rows = [(1, None, "790", None)] * 1000 + [
        (1, item, "790", "n1") for item in range(2000)
    ]
    properties_df = create_local_df(
        spark, [*rows, (1, 1, "other", "x")], PROPERTIES_SCHEMA
    )

    sample = rows_of(sample_price_texts(properties_df, size=600))
    assert sample == rows_of(sample_price_texts(properties_df.repartition(3), size=600))
    assert [row[0] for row in sample] == list(range(1, 601))
    item_counts = Counter(row[1] for row in sample)
    assert (
        is_within_sampling_error(item_counts.pop(None), 200)
        and max(item_counts.values()) == 1
    )
    assert len(rows_of(sample_price_texts(properties_df.filter("itemid < 3")))) == 3
