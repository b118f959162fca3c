"""Reporting jobs that publish several result tables at once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import run_concurrently
from shelfrank.exploration import activity, calendar, catalog, datasets, funnel, prices
from shelfrank.operators.frames import create_local_df, union_with_label
from shelfrank.operators.sizing import small_tasks
from shelfrank.preparation.events import drop_duplicate_events, score_events
from shelfrank.preparation.prices import get_latest_unvalidated_prices
from shelfrank.quality.profile import count_duplicates, profile_columns
from shelfrank.sources.scratch import scratch_scope, stage
from shelfrank.sources.shop import ShopSource
from shelfrank.sources.store import Replace, TableStore
from shelfrank.tracking.history import get_best_baselines, find_missing_experiments

logger = logging.getLogger(__name__)

# Smaller tasks make map-side aggregation less effective, and larger ones need more memory.
TASK_BYTES = 16 << 20


def count_source_duplicates(shop: ShopSource) -> DataFrame:
    """Count the total and duplicate rows in each source."""
    return union_with_label(
        "source", {name: count_duplicates(df) for name, df in shop.sources().items()}
    )


def profile_sources(shop: ShopSource) -> DataFrame:
    """Profile every column of the events and item properties tables."""
    sources = {"events": shop.events(), "item_properties": shop.properties()}
    return union_with_label(
        "source", {name: profile_columns(df) for name, df in sources.items()}
    )


def publish_exploration(shop: ShopSource, location: str) -> TableStore:
    """Publish all exploratory analysis tables, overwriting any previous report."""
    task_sizing = small_tasks(shop.events(), shop.properties(), task_bytes=TASK_BYTES)
    with scratch_scope(shop.spark), task_sizing:
        builders = _exploration_tables(shop)
        tables = map(Replace, run_concurrently(shop.spark, *builders.values()))
        return TableStore(shop.spark, location).publish(
            **dict(zip(builders, tables, strict=True))
        )


def _exploration_tables(shop: ShopSource) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each table, materializing expensive shared inputs once."""
    raw_events = shop.events()
    properties = shop.properties()
    events, item_prices, trimmed_prices = run_concurrently(
        shop.spark,
        lambda: stage(
            drop_duplicate_events(raw_events).sortWithinPartitions("itemid")
        ).rows,
        lambda: stage(get_latest_unvalidated_prices(properties)).rows,
        lambda: prices.get_trimmed_prices(properties),
    )
    item_funnel, scored_events = run_concurrently(
        shop.spark,
        lambda: stage(funnel.compute_item_funnel(events)).rows,
        lambda: stage(score_events(events, item_prices)).rows,
    )
    return {
        "price_statistics": lambda: prices.describe_prices(
            trimmed_prices, item_prices, scored_events
        ),
        "log_price_histogram": lambda: prices.compute_log_histogram(trimmed_prices),
        "source_duplicate_counts": lambda: count_source_duplicates(shop),
        "column_profile": lambda: profile_sources(shop),
        "event_type_shares": lambda: funnel.compute_event_distribution(events),
        "activity_distributions": lambda: activity.describe_activity(events),
        "matrix_density": lambda: activity.measure_density(events),
        "item_long_tail": lambda: activity.count_long_tail_items(events),
        "weekday_event_counts": lambda: calendar.count_by_weekday(events),
        "daily_event_counts": lambda: calendar.count_by_day(events),
        "top_items_by_event": lambda: funnel.get_top_items(item_funnel),
        "overall_funnel": lambda: funnel.compute_overall_funnel(events),
        "item_funnel": lambda: item_funnel,
        "property_frequency": lambda: catalog.get_top_properties(properties),
        "category_coverage": lambda: catalog.measure_category_coverage(
            events, properties
        ),
        "top_categories": lambda: catalog.get_largest_categories(properties),
        "scored_events_summary": lambda: datasets.summarize_scored_events(
            scored_events, is_stored=True
        ),
    }


def count_report_rows(report: TableStore) -> DataFrame:
    """Read each table of a published report and return its ``(report, row_count)``."""
    combined_df = union_with_label(
        "report", {name: report.read(name).select() for name in report.table_names}
    )
    counts = combined_df.groupBy("report").agg(F.count("*").alias("row_count"))
    table_names_df = create_local_df(
        report.spark, zip(report.table_names), "report string"
    )
    return table_names_df.join(counts, "report", "left").fillna(0)


def publish_best_baselines(
    runs: DataFrame, metrics: DataFrame, location: str
) -> TableStore:
    """Publish best runs as ``winners``, and experiments without one as ``without_candidate``."""
    store = TableStore(runs.sparkSession, location)
    with scratch_scope(store.spark):
        best_runs = stage(get_best_baselines(runs, metrics)).rows
        missing_experiments = find_missing_experiments(runs, best_runs)
        store.publish(
            winners=Replace(best_runs), without_candidate=Replace(missing_experiments)
        )
    if missing_count := store.rows_written("without_candidate"):
        logger.warning(
            "%d experiments have no candidate; see %s", missing_count, location
        )
    return store
