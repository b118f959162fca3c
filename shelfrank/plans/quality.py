"""Data quality checks and profiling queries for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.deliveries import ingest_deliveries
from shelfrank.jobs.report import count_source_duplicates, profile_sources
from shelfrank.jobs.validate import validate
from shelfrank.plans.inputs import QueryInputs
from shelfrank.preparation.deliveries import check_time_order
from shelfrank.preparation.events import EVENT_COLUMNS
from shelfrank.preparation.prices import audit_prices
from shelfrank.quality.contracts import RAW_EVENTS_CONTRACT
from shelfrank.sources.shop import DELIVERIES_TABLE, ShopSource


def validate_raw_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the clickstream rows that violate each rule of the raw events data contract."""
    inputs = QueryInputs(spark, sf_dir)
    return validate(
        inputs.shop.events(), RAW_EVENTS_CONTRACT, inputs.location("checked")
    )


def ingest_event_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest delivered CSV lines and return loaded and quarantined rows with parsed fields."""
    inputs = QueryInputs(spark, sf_dir)
    store = ingest_deliveries(
        inputs.shop.table(DELIVERIES_TABLE), inputs.location("deliveries")
    )
    columns = ["line_id", "status", *EVENT_COLUMNS]
    valid_df = store.read("events").withColumn("status", F.lit("ok"))
    return valid_df.select(*columns).unionByName(
        store.read("quarantine").select(*columns)
    )


def delivery_order_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each delivered file is in time order, and its largest timestamp decrease."""
    return check_time_order(ShopSource(spark, sf_dir).table(DELIVERIES_TABLE))


def price_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count price rows by parse outcome: missing, unparseable, non-positive or valid."""
    return audit_prices(ShopSource(spark, sf_dir).properties())


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the null count, distinct count and uniqueness of each event and property column."""
    return profile_sources(ShopSource(spark, sf_dir))


def source_duplicate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, columns and duplicate rows in each source."""
    return count_source_duplicates(ShopSource(spark, sf_dir))
