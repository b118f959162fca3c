"""Streaming queries that incrementally update tables.

No query uses a watermark, so late data is never dropped. Each table converges to the batch job's
output regardless of row order or batch boundaries, and each query resumes from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.exploration.calendar import get_dated_funnel_events
from shelfrank.functions.events import (
    FUNNEL_COLUMNS,
    event_weight,
    funnel_count_aggregates,
)
from shelfrank.functions.time import week_start
from shelfrank.models import Model
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.operators.sizing import small_tasks
from shelfrank.preparation.events import EVENT_COLUMNS, filter_valid_events
from shelfrank.preparation.interactions import (
    USER_ITEM_KEY,
    aggregate_pair_totals,
    join_pair_prices,
)
from shelfrank.preparation.prices import get_latest_valid_prices
from shelfrank.quality.contracts import INTERACTIONS_CONTRACT, RAW_EVENTS_CONTRACT
from shelfrank.serving import answer_requests
from shelfrank.settings import DEFAULT_TOP_K
from shelfrank.sources.scratch import stage
from shelfrank.sources.store import Append, TableChange, TableStore, Upsert
from shelfrank.streaming.runner import AVAILABLE_NOW, Trigger, start_commit_stream


def keep_interactions(
    raw_events: DataFrame,
    prices: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each batch's updated user-item pairs into ``interactions``, using static `prices`.

    Pairs are aggregated before the price join, so the state for a hot item is partitioned by user.
    """
    static_prices_df = stage(prices).rows

    def build_changes(totals_df: DataFrame, _: TableStore) -> dict[str, TableChange]:
        return {
            "interactions": Upsert(
                INTERACTIONS_CONTRACT.guard(
                    join_pair_prices(totals_df, static_prices_df)
                ),
                USER_ITEM_KEY,
            )
        }

    return start_commit_stream(
        aggregate_pair_totals(raw_events), location, build_changes, trigger
    )


def start_quarantine_stream(
    raw_events: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append invalid events and their rejection reasons to ``<location>/rows`` as Parquet."""
    writer = RAW_EVENTS_CONTRACT.quarantined(raw_events).writeStream.trigger(**trigger)
    return writer.start(
        f"{location}/rows", "parquet", checkpointLocation=f"{location}/checkpoint"
    )


def keep_latest_prices(
    properties: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest valid price of each item updated in a batch into ``prices``."""

    def build_changes(prices: DataFrame, _: TableStore) -> dict[str, TableChange]:
        return {"prices": Upsert(prices, ["item_id"])}

    return start_commit_stream(
        get_latest_valid_prices(properties), location, build_changes, trigger
    )


def keep_daily_counts(
    raw_events: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the funnel counts of updated days into ``days``, deduplicating redelivered events.

    Duplicates can arrive arbitrarily late, so the state holds every distinct event with the
    timestamps of the first and last batch that contained it. Unlike ``dropDuplicates``, this
    aggregation combines large numbers of duplicates map-side, before the shuffle.
    """

    def build_changes(
        new_events_df: DataFrame, store: TableStore
    ) -> dict[str, TableChange]:
        counts_df = new_events_df.groupBy("event_date").agg(
            *funnel_count_aggregates(F.col("event"))
        )
        if "days" in store:
            existing_df = store.read("days").join(counts_df, "event_date", "left_semi")
            sum_exprs = [
                F.sum(column).alias(column) for column in FUNNEL_COLUMNS.values()
            ]
            counts_df = (
                counts_df.unionByName(existing_df).groupBy("event_date").agg(*sum_exprs)
            )
        return {"days": Upsert(counts_df, ["event_date"])}

    deduplicated_df = (
        get_dated_funnel_events(raw_events)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("event_date", *EVENT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("event_date", "event")
    )
    return start_commit_stream(deduplicated_df, location, build_changes, trigger)


def keep_weekly_popularity(
    raw_events: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW,
    k: int = DEFAULT_TOP_K,
) -> StreamingQuery:
    """Upsert the top-`k` items of each updated week into ``weeks``.

    Scores never decrease, so only a week's previous top `k` and its updated items need ranking.
    """

    def build_changes(
        updated_scores_df: DataFrame, store: TableStore
    ) -> dict[str, TableChange]:
        candidates_df = updated_scores_df
        if "weeks" in store:
            updated_weeks_df = updated_scores_df.select("week_start").distinct()
            existing_df = (
                store.read("weeks")
                .join(updated_weeks_df, "week_start", "left_semi")
                .drop("rank")
            )
            grouped_scores = updated_scores_df.unionByName(existing_df).groupBy(
                "week_start", "item_id"
            )
            candidates_df = grouped_scores.agg(F.max("score").alias("score"))
        top_k_df = top_k_per_group(
            candidates_df, ["week_start"], [F.desc("score"), F.asc("item_id")], k
        )
        upsert_key = ["week_start", "rank"]
        return {
            "weeks": Upsert(
                top_k_df.select(*upsert_key, "item_id", "score"), upsert_key
            )
        }

    week_col = week_start(F.col("timestamp").cast("date")).alias("week_start")
    score_col = F.sum(event_weight(F.col("event"))).alias("score")
    scores_df = (
        filter_valid_events(raw_events).groupBy(week_col, "item_id").agg(score_col)
    )
    return start_commit_stream(scores_df, location, build_changes, trigger)


def keep_answering(
    requests: DataFrame, model: Model, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append one response per request row to ``answers``, using a fixed saved model version."""

    def build_changes(batch_df: DataFrame, _: TableStore) -> dict[str, TableChange]:
        return {"answers": Append(answer_requests(batch_df, model))}

    task_sizing_context = partial(
        small_tasks, *map(model.table, model.store.table_names)
    )
    return start_commit_stream(
        requests, location, build_changes, trigger, within=task_sizing_context
    )
