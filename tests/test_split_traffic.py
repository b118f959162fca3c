"""Tests that splitting stored interactions avoids repeated shuffles."""

from __future__ import annotations

import pytest

from shelfrank.jobs import train
from shelfrank.operators.frames import create_local_df
from shelfrank.operators.joins import filter_by_ids
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.preparation.kcore import find_kcore
from shelfrank.preparation.splits import split_by_time
from shelfrank.sources.scratch import stage
from shelfrank.sources.store import Replace, TableStore, Upsert
from tests.support import get_final_plan, make_interactions, rows_of, session_settings

DENSE_INTERACTIONS = [(user, item, 1) for user in range(6) for item in range(6)]


def test_kcore_filter_avoids_shuffle(spark):
    df = stage(
        make_interactions(spark, [*DENSE_INTERACTIONS, (9, 0, 1), (0, 9, 1)])
    ).rows
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        kcore_df = find_kcore(df, 2, 2).restrict(df)
        assert rows_of(kcore_df.select(*USER_ITEM_KEY, "score")) == DENSE_INTERACTIONS
        assert "hashpartitioning" not in get_final_plan(kcore_df)


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_filter_by_ids_is_exact_across_bigint_range(spark, broadcast_words):
    included_ids = [-(2**63), -65, -1, 0, 31, 63, 64, 2**40 + 33, 2**63 - 1]
    excluded_ids = [1 - 2**63, -64, -33, 1, 32, 127, 2**40 + 1, 2**63 - 2, None]
    df = create_local_df(spark, zip(2 * included_ids + excluded_ids), "id bigint")
    ids_df = create_local_df(spark, zip([*included_ids, 0, None]), "id bigint")
    filtered_rows = filter_by_ids(df, ids_df, "id", broadcast_words).collect()
    assert sorted(row.id for row in filtered_rows) == sorted(2 * included_ids)


def test_upserts_are_merged_once_before_splitting(spark, tmp_path, monkeypatch):
    store = TableStore(spark, tmp_path).publish(
        interactions=Replace(make_interactions(spark, DENSE_INTERACTIONS))
    )
    store.commit(
        interactions=Upsert(make_interactions(spark, [(0, 0, 5)]), USER_ITEM_KEY)
    )
    split_calls = []

    def split_spy(df, settings):
        split_calls.append((rows_of(df), "Join" in get_final_plan(df)))
        return split_by_time(df, settings)

    monkeypatch.setattr(train, "split_by_time", split_spy)
    train.get_or_create_splits(store)
    assert split_calls == [(rows_of(store.read("interactions")), False)]
