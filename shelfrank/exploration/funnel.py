"""Conversion funnel (view, add to cart, purchase) over the deduplicated raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.events import (
    FUNNEL_COLUMNS,
    funnel_count_aggregates,
    is_known_event,
)
from shelfrank.functions.numbers import ratio_or_zero
from shelfrank.operators.ranking import top_k_per_group

# The display name of each funnel stage.
STAGE_NAMES = {"views": "View", "carts": "AddToCart", "transactions": "Transaction"}


def compute_event_distribution(events: DataFrame) -> DataFrame:
    """Return the count and percentage of each non-null event value, including misspelt ones."""
    counts = (
        events.filter("event IS NOT NULL")
        .groupBy("event")
        .agg(F.count("*").alias("events"))
    )
    total = counts.agg(F.sum("events")).scalar()
    return counts.withColumn("percent", 100.0 * F.col("events") / total)


def compute_overall_funnel(events: DataFrame) -> DataFrame:
    """Return one row per funnel stage with its event count and conversion rate from views."""

    def build_stage_struct(column: str) -> Column:
        conversion = F.lit(1.0) if column == "views" else F.try_divide(column, "views")
        return F.struct(
            F.lit(STAGE_NAMES[column]).alias("stage"),
            F.col(column).alias("total_events"),
            conversion.alias("conversion_from_view"),
            (100 * conversion).alias("conversion_pct"),
        )

    totals = events.agg(*funnel_count_aggregates(F.col("event")))
    return totals.select(F.inline(F.array(*map(build_stage_struct, STAGE_NAMES))))


def compute_item_funnel(events: DataFrame) -> DataFrame:
    """Return each item's funnel counts and view-to-purchase conversion rate (0 if no views)."""
    return (
        events.filter(F.isnotnull("itemid") & is_known_event(F.col("event")))
        .groupBy(F.col("itemid").alias("item_id"))
        .agg(*funnel_count_aggregates(F.col("event")))
        .withColumn("conversion", ratio_or_zero(F.col("transactions"), F.col("views")))
    )


def get_top_items(item_funnel: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` items by count for each event type, with all their funnel counts."""
    count_map = F.create_map(
        *(
            expr
            for name, column in FUNNEL_COLUMNS.items()
            for expr in (F.lit(name), F.col(column))
        )
    )
    exploded_df = item_funnel.select("*", F.explode(count_map).alias("event", "events"))
    order_by = [F.desc("events"), F.asc("item_id")]
    top_items = top_k_per_group(
        exploded_df.filter("events > 0"), ["event"], order_by, k
    )
    return top_items.select("event", "rank", "item_id", *FUNNEL_COLUMNS.values())
