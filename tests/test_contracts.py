"""Test data contracts and the validation job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.jobs.validate import validate
from shelfrank.operators.frames import create_local_df
from shelfrank.preparation.prices import audit_prices
from shelfrank.quality.contracts import (
    CONSOLIDATED_EVENTS_CONTRACT,
    INTERACTIONS_CONTRACT,
    RAW_EVENTS_CONTRACT,
    ContractError,
)
from shelfrank.sources.shop import PROPERTIES_SCHEMA
from shelfrank.sources.store import Replace, TableStore
from tests.support import day_timestamp, day_epoch_ms, rows_of

EXPECTED_VIOLATIONS = {
    RAW_EVENTS_CONTRACT: {
        (day_epoch_ms(0), 10, "view", 1): [],
        (day_epoch_ms(0), 10, "View", 1): ["event_unknown"],
        (-1, None, "view", 1): ["visitorid_null", "timestamp_range"],
        (None, 10, None, None): ["itemid_null", "event_null", "timestamp_null"],
    },
    CONSOLIDATED_EVENTS_CONTRACT: {
        (1, 10, "transaction", 0.0, day_timestamp(0)): [],
        (1, 10, "", -0.5, day_timestamp(0)): ["event_unknown", "value_negative"],
        (None, 10, "view", None, None): [
            "user_id_null",
            "value_null",
            "timestamp_null",
        ],
    },
    INTERACTIONS_CONTRACT: {
        (1, 10, 3, 50.0, day_timestamp(0)): [],
        (1, 11, 3, None, day_timestamp(0)): [],
        (1, 12, 0, 50.0, day_timestamp(0)): ["score_not_positive"],
        (1, None, None, -1.0, day_timestamp(0)): [
            "item_id_null",
            "score_null",
            "value_negative",
        ],
    },
}


@pytest.fixture(params=EXPECTED_VIOLATIONS, ids=lambda contract: contract.name)
def contract(request):
    return request.param


@pytest.fixture
def rows(spark, contract):
    return create_local_df(spark, EXPECTED_VIOLATIONS[contract], contract.schema)


def test_stores_valid_rows_and_quarantines_invalid_rows_with_reasons(
    spark, contract, rows, tmp_path
):
    report_df = validate(rows.withColumn("extra", F.lit("kept")), contract, tmp_path)

    store = TableStore(spark, tmp_path)
    violations = {row[:-1]: [] for row in rows_of(store.read("valid"))}
    violations |= {row[:-2]: row[-1] for row in rows_of(store.read("quarantine"))}
    assert violations == EXPECTED_VIOLATIONS[contract]
    invalid_count = sum(map(bool, violations.values()))
    assert ("any", invalid_count, len(violations), False) in rows_of(report_df)


def test_strict_mode_fails_before_writing(contract, rows, tmp_path):
    with pytest.raises(ContractError, match="in 1 rows"):
        validate(rows, contract, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())
    contract.enforce(contract.valid(rows))


def test_fails_fast_on_missing_column_or_wrong_type(contract, rows):
    for column in rows.columns:
        with pytest.raises(ContractError, match=f"{column} must be .* but is missing"):
            contract.report(rows.drop(column))
        with pytest.raises(ContractError, match=f"{column} must be .* but is float"):
            contract.valid(rows.withColumn(column, F.lit(1.5).cast("float")))


def test_guarded_write_publishes_nothing_on_invalid_row(
    spark, contract, rows, tmp_path
):
    with pytest.raises(Exception, match=f"Invalid {contract.name}"):
        TableStore(spark, tmp_path).publish(rows=Replace(contract.guard(rows)))
    assert not TableStore(spark, tmp_path).is_complete


def test_strict_price_audit_reports_unparseable_value(spark):
    raw_prices = ["n5", "n0", None, "n36d"]
    properties_df = create_local_df(
        spark, [(1, 4, "790", price) for price in raw_prices], PROPERTIES_SCHEMA
    )
    with pytest.raises(ContractError, match="'n36d' of item 4"):
        audit_prices(properties_df, strict=True)
    audit_prices(properties_df.filter("value IS DISTINCT FROM 'n36d'"), strict=True)
