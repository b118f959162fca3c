"""Exploratory analysis queries for clickstream, catalog and price data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.exploration import activity, calendar, catalog, datasets, funnel, prices
from shelfrank.jobs.report import publish_exploration, count_report_rows
from shelfrank.plans.inputs import QueryInputs
from shelfrank.preparation.events import drop_duplicate_events, score_events
from shelfrank.preparation.prices import get_latest_unvalidated_prices
from shelfrank.sources.shop import ShopSource


def _load_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_duplicate_events(ShopSource(spark, sf_dir).events())


def _load_scored_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_events(
        _load_events(spark, sf_dir),
        get_latest_unvalidated_prices(ShopSource(spark, sf_dir).properties()),
    )


def exploration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the full exploration report and return the row count of each table."""
    inputs = QueryInputs(spark, sf_dir)
    return count_report_rows(
        publish_exploration(inputs.shop, inputs.location("report"))
    )


def event_type_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of deduplicated events by event type."""
    return funnel.compute_event_distribution(_load_events(spark, sf_dir))


def overall_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total view, add-to-cart and purchase counts with conversion rates from views."""
    return funnel.compute_overall_funnel(_load_events(spark, sf_dir))


def item_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return view, add-to-cart and purchase counts and the conversion rate for each item."""
    return funnel.compute_item_funnel(_load_events(spark, sf_dir))


def top_items_by_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 items for each of views, add-to-cart events and purchases."""
    return funnel.get_top_items(item_funnel(spark, sf_dir))


def activity_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize events per visitor, events per item and purchases per buyer."""
    return activity.describe_activity(_load_events(spark, sf_dir))


def approx_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quantiles of the three distributions in `activity_distributions`."""
    return activity.estimate_activity_quantiles(_load_events(spark, sf_dir))


def item_long_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of items for each event count from 1 to 50."""
    return activity.count_long_tail_items(_load_events(spark, sf_dir))


def matrix_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraction of all possible user-item pairs that occur in the events."""
    return activity.measure_density(ShopSource(spark, sf_dir).events())


def approx_matrix_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate `matrix_density` with sketches, for fast profiling of very large clickstreams."""
    return activity.estimate_density(ShopSource(spark, sf_dir).events())


def weekday_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by day of the week."""
    return calendar.count_by_weekday(_load_events(spark, sf_dir))


def daily_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily funnel counts, flagging the 15 most recent dates."""
    return calendar.count_by_day(_load_events(spark, sf_dir))


def scored_events_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the size, time range and score distribution of the event-level analysis dataset."""
    return datasets.summarize_scored_events(_load_scored_events(spark, sf_dir))


def scored_events_checklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five data quality checks on whether the scored events are ready for modeling."""
    return datasets.run_readiness_checks(_load_scored_events(spark, sf_dir))


def property_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent item properties."""
    return catalog.get_top_properties(ShopSource(spark, sf_dir).properties())


def category_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many items in the clickstream have a category."""
    shop = ShopSource(spark, sf_dir)
    return catalog.measure_category_coverage(shop.events(), shop.properties())


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 categories by number of distinct items ever assigned to them."""
    return catalog.get_largest_categories(ShopSource(spark, sf_dir).properties())


def category_funnel_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up item and funnel counts over the category tree, to score rare items by category."""
    shop = ShopSource(spark, sf_dir)
    item_funnel_df = item_funnel(spark, sf_dir)
    return catalog.roll_up_funnel(
        shop.category_tree(), shop.properties(), item_funnel_df
    )


def log_price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 40-bin histogram of log prices, excluding the top 1%."""
    return prices.compute_log_histogram(
        prices.get_trimmed_prices(ShopSource(spark, sf_dir).properties())
    )


def price_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for prices at the observation, item and event level."""
    properties_df = ShopSource(spark, sf_dir).properties()
    return prices.describe_prices(
        prices.get_trimmed_prices(properties_df),
        get_latest_unvalidated_prices(properties_df),
        _load_scored_events(spark, sf_dir),
    )


def price_text_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random sample of 20 raw price rows for inspecting the price encoding."""
    return prices.sample_price_texts(ShopSource(spark, sf_dir).properties())
