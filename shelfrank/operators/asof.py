"""As-of join: match each fact to the latest observation at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_previous_value
from shelfrank.sources.scratch import stage

SHORT_HISTORY = 128


def asof_join(
    facts: DataFrame,
    observations: DataFrame,
    key: str,
    time: str,
    short_history: int = SHORT_HISTORY,
) -> DataFrame:
    """Add the as-of and latest observations to each fact, dropping keys with no observations.

    The struct column ``then`` is the key's last observation at or before the fact, or null, and
    ``latest`` is its most recent one overall. Both inputs must have the columns `key` and `time`,
    which must be non-null and form a unique key in `observations`.

    Short histories are collected into one small array per key and joined to the facts, which
    avoids sorting the facts. Longer histories are merged with the distinct fact timestamps using
    a range-partitioned sort, which distributes even a key that is skewed on both sides.
    """
    struct_cols = [
        time,
        *(column for column in observations.columns if column not in (key, time)),
    ]
    history = stage(
        observations.select(key, time, F.struct(*struct_cols).alias("_seen"))
    ).rows
    key_stats = history.groupBy(key).agg(
        F.count("*").alias("_size"), F.max(time).alias(time)
    )
    hot_keys = stage(key_stats.filter(F.col("_size") > short_history).drop("_size"))
    if hot_keys.count == 0:
        return _asof_join_via_arrays(facts, history, key, time)

    short_df, long_df = (
        lookup_join(history, hot_keys.rows, key, how)
        for how in ("left_anti", "left_semi")
    )
    latest_df = history.join(hot_keys.rows, [key, time]).select(
        key, F.col("_seen").alias("latest")
    )
    return _asof_join_via_arrays(facts, short_df, key, time).unionByName(
        _asof_join_via_merge(
            lookup_join(facts, stage(latest_df).rows, key), long_df, key, time
        )
    )


def _asof_join_via_arrays(
    facts: DataFrame, history: DataFrame, key: str, time: str
) -> DataFrame:
    history_desc = F.sort_array(F.collect_list("_seen"), asc=False).alias("_history")
    history_asof = F.filter(
        "_history", lambda observation: observation[time] <= F.col(time)
    )
    return lookup_join(facts, history.groupBy(key).agg(history_desc), key).select(
        *facts.columns,
        F.get(history_asof, 0).alias("then"),
        F.get("_history", 0).alias("latest"),
    )


def _asof_join_via_merge(
    facts: DataFrame, history: DataFrame, key: str, time: str
) -> DataFrame:
    fact_times = facts.select(key, time, F.lit(True).alias("_is_fact")).distinct()
    timeline = history.withColumn("_is_fact", F.lit(False)).unionByName(
        fact_times, allowMissingColumns=True
    )
    forward_filled = with_previous_value(
        timeline, [key], [time, "_is_fact"], F.col("_seen"), "then"
    )
    return lookup_join(
        facts,
        forward_filled.filter("_is_fact").select(key, time, "then"),
        [key, time],
        "left",
    )
