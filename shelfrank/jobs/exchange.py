"""Ingest the shop's CSV files and export CSV datasets for analysts."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.frames import union_with_label
from shelfrank.preparation.events import drop_duplicate_events, score_events
from shelfrank.preparation.prices import get_latest_unvalidated_prices
from shelfrank.quality.profile import compute_column_stats
from shelfrank.sources.csv_files import (
    CsvShopSource,
    check_row_count,
    read_csv,
    write_csv,
)
from shelfrank.sources.scratch import write_parquet
from shelfrank.sources.shop import EXPORT_SCHEMAS, ShopSource
from shelfrank.sources.store import TableStore

logger = logging.getLogger(__name__)

SCORED_EVENTS_CSV = "scored_events.csv"
SCORED_EVENTS_SCHEMA = (
    "user_id bigint, item_id bigint, score int, value double, timestamp timestamp_ntz"
)


def convert_exports_to_parquet(
    csv_source: CsvShopSource,
    output_dir: str,
    expected_row_counts: Mapping[str, int] | None = None,
) -> ShopSource:
    """Convert the four CSV exports to Parquet in a new `output_dir` for downstream jobs.

    All headers are validated before anything is written; values are validated during conversion.
    If given, each file is checked against the `expected_row_counts` reported by the exporter.
    """
    spark = csv_source.spark
    parquet_source = ShopSource(csv_source.spark, output_dir)
    tables = map_concurrently(spark, csv_source.table, EXPORT_SCHEMAS)

    def convert_table(named_table: tuple[str, DataFrame]) -> None:
        name, df = named_table
        row_count = write_parquet(df, parquet_source.path(name))["row_count"]
        if expected_row_counts is not None:
            check_row_count(csv_source.path(name), expected_row_counts[name], row_count)

    map_concurrently(spark, convert_table, zip(EXPORT_SCHEMAS, tables, strict=True))
    return parquet_source


def compute_reconciliation_counts(shop: ShopSource) -> DataFrame:
    """Compute per-column counts for each source to detect data lost or altered during a load."""
    return union_with_label(
        "source",
        {name: compute_column_stats(df) for name, df in shop.sources().items()},
    )


def export_scored_events(shop: ShopSource, location: str) -> DataFrame:
    """Export the scored events to CSV for analysts and return a DataFrame over the written data.

    The export is published only if the row count read back matches the row count written.
    """
    store = TableStore(shop.spark, location)
    path = store.draft_path(SCORED_EVENTS_CSV)
    scored_events = score_events(
        drop_duplicate_events(shop.events()),
        get_latest_unvalidated_prices(shop.properties()),
    )
    rows_written = write_csv(scored_events, path)
    exported_df = read_csv(shop.spark, path, SCORED_EVENTS_SCHEMA, multiline=False)
    check_row_count(path, rows_written, exported_df.count())
    store.publish({"row_count": rows_written})
    logger.info("Exported %d scored events to %s", rows_written, path)
    return exported_df
