"""Tests that streams match batch results across micro-batches and failures before or after a commit."""

from __future__ import annotations

import random
from functools import partial

import pytest

from shelfrank.plans import exploration_sql, preparation_sql, streaming_sql
from shelfrank.plans.inputs import QueryInputs
from shelfrank.preparation.prices import get_latest_valid_prices
from shelfrank.quality.contracts import RAW_EVENTS_CONTRACT
from shelfrank.sources.shop import (
    EVENTS_SCHEMA,
    EVENTS_TABLE,
    PROPERTIES_SCHEMA,
    PROPERTY_TABLES,
    REQUESTS_SCHEMA,
    REQUESTS_TABLE,
    ShopSource,
)
from shelfrank.sources.store import TableStore
from shelfrank.streaming import tables
from shelfrank.streaming.runner import ShopStreamSource, await_all
from tests.shops import (
    generate_edge_case_events,
    generate_edge_case_properties,
    generate_edge_case_requests,
    write_edge_case_shop,
)
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    rows_of,
    session_settings,
    stopping_at,
)

REFERENCE_SQL = {
    "interactions": preparation_sql.WEIGHTED_INTERACTIONS,
    "prices": preparation_sql.LATEST_ITEM_PRICES,
    "days": exploration_sql.DAILY_FUNNEL,
    "weeks": streaming_sql.WEEKLY_POPULARITY,
    "answers": streaming_sql.TIMESTAMPED_REQUEST_RESPONSES,
}


@pytest.fixture
def shop(spark, tmp_path):
    write_edge_case_shop(tmp_path)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield ShopSource(spark, tmp_path)


def make_stream_starter(shop, table):
    """Return a function that starts the table's streaming query for a given output path."""
    source = ShopStreamSource(shop)
    if table == "answers":
        model = QueryInputs(shop.spark, shop.folder).production_model
        return partial(tables.keep_answering, source.requests(), model)
    if table == "interactions":
        return partial(
            tables.keep_interactions,
            source.events(),
            get_latest_valid_prices(shop.properties()),
        )
    if table == "prices":
        return partial(tables.keep_latest_prices, source.properties())
    start_stream = (
        tables.keep_daily_counts if table == "days" else tables.keep_weekly_popularity
    )
    return partial(start_stream, source.events())


def append_late_rows(shop, table, seed):
    """Append late-arriving rows across all dates. Reusing a seed simulates a redelivery."""
    rng = random.Random(seed)
    if table == "answers":
        append_parquet_file(
            shop.folder,
            REQUESTS_TABLE,
            generate_edge_case_requests(rng),
            REQUESTS_SCHEMA,
        )
    elif table == "prices":
        append_parquet_file(
            shop.folder,
            PROPERTY_TABLES[seed % 2],
            generate_edge_case_properties(rng),
            PROPERTIES_SCHEMA,
        )
    else:
        append_parquet_file(
            shop.folder,
            EVENTS_TABLE,
            generate_edge_case_events(rng, 900),
            EVENTS_SCHEMA,
        )


@pytest.mark.parametrize("table", REFERENCE_SQL)
def test_stream_processes_rows_exactly_once(spark, shop, table):
    start_stream = make_stream_starter(shop, table)
    output_path = f"{shop.folder}/output"
    await_all(start_stream(output_path))

    append_late_rows(shop, table, seed=1)
    with stopping_at(output_path):
        await_all(start_stream(output_path))
    with stopping_at(output_path, after_commit=True):
        await_all(start_stream(output_path))

    append_late_rows(shop, table, seed=1)
    append_late_rows(shop, table, seed=2)
    await_all(start_stream(output_path))
    assert TableStore(spark, output_path).notes["batch_id"] == 2
    assert_matches_sql(
        TableStore(spark, output_path).read(table), REFERENCE_SQL[table], shop.folder
    )


def test_invalid_events_are_quarantined_once(spark, shop):
    for seed in (1, 2):
        append_late_rows(shop, "events", seed)
        await_all(
            tables.start_quarantine_stream(
                ShopStreamSource(shop).events(), f"{shop.folder}/output"
            )
        )
    quarantined_df = spark.read.parquet(f"{shop.folder}/output/rows")
    assert rows_of(quarantined_df) == rows_of(
        RAW_EVENTS_CONTRACT.quarantined(shop.events())
    )


def test_stream_rejects_existing_output_without_checkpoint(spark, shop):
    TableStore(spark, f"{shop.folder}/output").publish()
    with pytest.raises(ValueError, match="no checkpoint"):
        make_stream_starter(shop, "days")(f"{shop.folder}/output")
