"""Data preparation queries for prices, events, interactions and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import map_concurrently
from shelfrank.exploration.datasets import (
    count_users_by_splits,
    find_cold_start_users,
    summarize_splits,
)
from shelfrank.jobs import exchange
from shelfrank.jobs.deliveries import merge_deliveries
from shelfrank.jobs.preprocess import preprocess, snapshot_events
from shelfrank.operators.frames import union_with_label
from shelfrank.plans.inputs import QueryInputs
from shelfrank.preparation.events import (
    consolidate,
    deduplicate_with_calendar,
    join_prices_asof,
)
from shelfrank.preparation.interactions import (
    USER_ITEM_KEY,
    compare_strategies,
    label_upsert_outcomes,
    log_scale_scores,
)
from shelfrank.preparation.kcore import trace_kcore_passes
from shelfrank.preparation.matrix import build_indexed_matrix, collect_seen_items
from shelfrank.preparation.prices import get_latest_valid_prices
from shelfrank.preparation.sampling import add_negative_samples, with_holdout_role
from shelfrank.preparation.splits import (
    compute_approx_cutoffs,
    filter_to_kcore,
    split_by_time,
)
from shelfrank.settings import SplitSettings
from shelfrank.sources.shop import DELIVERIES_TABLE, ShopSource
from shelfrank.sources.store import Replace, TableStore


def latest_item_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid price for each item."""
    return get_latest_valid_prices(ShopSource(spark, sf_dir).properties())


def deduplicate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate clickstream events, adding occurrence counts and calendar columns."""
    return deduplicate_with_calendar(ShopSource(spark, sf_dir).events())


def consolidate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a snapshot of valid events joined to the latest item prices."""
    inputs = QueryInputs(spark, sf_dir)
    return snapshot_events(inputs.shop, inputs.workspace.snapshot).read("events")


def asof_priced_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each event to the price as of its event time, to avoid leaking future prices."""
    shop = ShopSource(spark, sf_dir)
    return join_prices_asof(shop.events(), shop.properties())


def export_scored_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the event-level dataset to CSV for analysts and read it back."""
    inputs = QueryInputs(spark, sf_dir)
    return exchange.export_scored_events(inputs.shop, inputs.location("export"))


def preprocess_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, store and return the weighted user-item interactions from the event snapshot."""
    inputs = QueryInputs(spark, sf_dir)
    workspace = inputs.workspace
    return preprocess(inputs.shop, workspace.interactions, workspace.snapshot).read(
        "interactions"
    )


def interaction_strategies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score interactions by the sum, doubled sum and maximum of their event weights."""
    shop = ShopSource(spark, sf_dir)
    return compare_strategies(
        consolidate(shop.events(), get_latest_valid_prices(shop.properties()))
    )


def merge_delivered_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all delivered files into the interactions and label each row's upsert outcome."""
    inputs = QueryInputs(spark, sf_dir)
    shop = inputs.shop
    existing_df = inputs.interactions
    lines_df = shop.table(DELIVERIES_TABLE)
    prices_df = get_latest_valid_prices(shop.properties())
    store = merge_deliveries(lines_df, prices_df, inputs.workspace.interactions)
    return label_upsert_outcomes(
        existing_df, store.last_written("interactions"), store.read("interactions")
    )


def temporal_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label interactions chronologically as train (60%), val (20%) or test (20%)."""
    return split_by_time(QueryInputs(spark, sf_dir).interactions)


def approx_split_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the two cutoff timestamps for a 60/20/20 split using a quantile sketch."""
    return compute_approx_cutoffs(QueryInputs(spark, sf_dir).interactions)


def kcore_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored k-core splits, which exclude users and items with too few training rows."""
    return QueryInputs(spark, sf_dir).splits.rows


def kcore_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the train split's size after each k-core pass, for per-user minimums of 2 and 5."""
    train_df = temporal_split(spark, sf_dir).filter("split = 'train'")

    def trace_for_threshold(min_user_rows: int) -> tuple[int, DataFrame]:
        return min_user_rows, trace_kcore_passes(
            train_df, min_user_rows, SplitSettings().min_item_rows
        )

    return union_with_label(
        "min_user", dict(map_concurrently(spark, trace_for_threshold, [2, 5]))
    )


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each split's size, time range and score outliers before and after k-core filtering."""
    labelled_df = temporal_split(spark, sf_dir)
    return summarize_splits(
        {"before": labelled_df, "after": filter_to_kcore(labelled_df).rows}
    )


def user_split_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users by the combination of splits they appear in, flagging cold-start groups."""
    return count_users_by_splits(temporal_split(spark, sf_dir))


def cold_start_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test users with no training rows, whom personalised models cannot serve."""
    return find_cold_start_users(temporal_split(spark, sf_dir))


def train_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return log-scaled, densely indexed training rows, stored with the user and item mappings."""
    inputs = QueryInputs(spark, sf_dir)
    matrix = build_indexed_matrix(log_scale_scores(inputs.splits.train))
    store = TableStore(spark, inputs.location("matrix")).publish(
        entries=Replace(matrix.entries),
        users=Replace(matrix.users),
        items=Replace(matrix.items),
    )
    return store.read("entries")


def user_seen_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training user's seen items, which must be excluded from their recommendations."""
    return collect_seen_items(QueryInputs(spark, sf_dir).splits.train)


def labelled_training_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the neural model's examples: each training pair plus four random negative samples."""
    return add_negative_samples(QueryInputs(spark, sf_dir).splits.train)


def loss_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label a random 10% of training pairs as the neural model's early-stopping holdout."""
    return with_holdout_role(
        QueryInputs(spark, sf_dir).splits.train.select(*USER_ITEM_KEY)
    )
