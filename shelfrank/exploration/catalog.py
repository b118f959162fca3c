"""Exploratory analysis of item properties and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import FUNNEL_COLUMNS
from shelfrank.operators.frames import union_with_label
from shelfrank.operators.hierarchy import find_ancestors
from shelfrank.operators.ranking import top_k_by_count

CATEGORY_PROPERTY = "categoryid"


def _filter_category_rows(properties: DataFrame) -> DataFrame:
    return properties.filter(
        (F.col("property") == CATEGORY_PROPERTY) & F.isnotnull("itemid")
    )


def get_top_properties(properties: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` properties by row count."""
    non_null_df = properties.filter("property IS NOT NULL")
    counts = non_null_df.groupBy("property").agg(F.count("*").alias("row_count"))
    return top_k_by_count(counts, "property", "row_count", k)


def get_largest_categories(properties: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` raw category values by number of distinct items ever assigned to them."""
    counts = (
        _filter_category_rows(properties)
        .filter("value IS NOT NULL")
        .groupBy(F.col("value").alias("category"))
        .agg(F.count_distinct("itemid").alias("item_count"))
    )
    return top_k_by_count(counts, "category", "item_count", k)


def measure_category_coverage(
    raw_events: DataFrame, properties: DataFrame
) -> DataFrame:
    """Compute the count and share of items with events that have ever had a category."""
    item_ids_by_source = {
        True: raw_events.filter("itemid IS NOT NULL").select("itemid"),
        False: _filter_category_rows(properties).select("itemid"),
    }
    item_flags = (
        union_with_label("in_events", item_ids_by_source)
        .groupBy("itemid")
        .agg(
            F.bool_or("in_events").alias("browsed"),
            (~F.bool_and("in_events")).alias("listed"),
        )
    )
    counts = item_flags.agg(
        F.count_if("listed").alias("categorized_items"),
        F.count_if("browsed").alias("event_items"),
        F.count_if(F.col("listed") & F.col("browsed")).alias("shared_items"),
    )
    return counts.withColumn(
        "covered_share", F.try_divide("shared_items", "event_items")
    )


def get_latest_categories(properties: DataFrame) -> DataFrame:
    """Return ``(item_id, categoryid)`` from each item's latest digits-only category value."""
    is_valid = F.isnotnull("timestamp") & F.col("value").rlike(r"\A[0-9]{1,18}\z")
    version = F.struct("timestamp", F.col("value").try_cast("long").alias("categoryid"))
    return (
        _filter_category_rows(properties)
        .filter(is_valid)
        .groupBy(F.col("itemid").alias("item_id"))
        .agg(F.max(version)["categoryid"].alias("categoryid"))
    )


def roll_up_funnel(
    category_tree: DataFrame, properties: DataFrame, item_funnel: DataFrame
) -> DataFrame:
    """Aggregate item and funnel counts over each category's subtree.

    Items are pre-aggregated by category, so only the totals fan out in the join to ancestors.
    """
    count_cols = list(FUNNEL_COLUMNS.values())
    category_totals = (
        get_latest_categories(properties)
        .join(item_funnel, "item_id", "left")
        .groupBy("categoryid")
        .agg(F.count("*").alias("item_count"), *(F.sum(c).alias(c) for c in count_cols))
    )
    subtree_totals = (
        find_ancestors(category_tree, "categoryid", "parentid")
        .join(category_totals, "categoryid", "left")
        .groupBy(F.col("ancestor").alias("categoryid"))
        .agg(
            F.count("*").alias("branch_size"),
            *(F.sum(c).alias(c) for c in ("item_count", *count_cols)),
        )
    )
    return subtree_totals.join(category_tree, "categoryid", "left_semi").fillna(0)
