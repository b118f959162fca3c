"""Queries over the training run history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite, parse_decimal, parse_integer
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_previous_value
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.tracking.ledger import TOP_K_PARAM, METRIC_NAMES, PRODUCTION_SOURCE


def get_latest_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return the latest finite value for each run and fully qualified metric name."""
    full_name_exprs = [
        F.when(F.col("metric") == name, full_name)
        for name, full_name in METRIC_NAMES.items()
    ]
    return (
        metrics_df.filter(is_finite(F.col("metric_value")))
        .groupBy("run_id", F.coalesce(*full_name_exprs, "metric").alias("metric"))
        .agg(
            F.max(F.struct("logged_at", "metric_value"))["metric_value"].alias(
                "metric_value"
            ),
            F.count("*").alias("times_logged"),
        )
    )


def parse_run_params(runs_df: DataFrame) -> DataFrame:
    """Parse each logged parameter as an integer, falling back to float and then to text."""
    params_df = runs_df.select(
        "run_id", F.posexplode("params").alias("position", "entry")
    )
    param_text = F.col("entry.param_text")
    parsed_df = params_df.withColumns(
        {
            "integer": parse_integer(F.trim(param_text)),
            "decimal": parse_decimal(F.trim(param_text)),
        }
    )
    numeric_type = F.when(F.isnotnull("integer"), "int").when(
        F.isnotnull("decimal"), "float"
    )
    return parsed_df.select(
        "run_id",
        (F.col("position") + 1).alias("entry_no"),
        "entry.param",
        numeric_type.otherwise("text").alias("kind"),
        F.col("integer").alias("int_value"),
        F.when(F.isnull("integer"), F.col("decimal")).alias("float_value"),
        F.when(numeric_type.isNull(), param_text).alias("text_value"),
    )


def get_latest_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the most recently started run in each group, breaking ties by smallest run ID."""
    return top_k_per_group(
        runs_df, group_cols, [F.desc("start_time"), F.asc("run_id")], 1
    ).drop("rank")


def with_metric_columns(
    runs_df: DataFrame, metrics_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add a column for each named metric with the run's latest value, or null if it has none."""
    full_names = {name: METRIC_NAMES.get(name, name) for name in names}
    filtered_df = metrics_df.filter(
        F.col("metric").isin(*full_names, *full_names.values())
    )
    pivot_exprs = [
        F.max(F.when(F.col("metric") == full_name, F.col("metric_value"))).alias(name)
        for name, full_name in full_names.items()
    ]
    return runs_df.join(
        get_latest_metrics(filtered_df).groupBy("run_id").agg(*pivot_exprs),
        "run_id",
        "left",
    )


def compare_final_runs(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return the six metrics of the latest final run for each experiment and model type."""
    return _get_latest_final_runs(runs_df, metrics_df).select(
        "experiment_id", "model_type", "run_id", *METRIC_NAMES
    )


def _get_latest_final_runs(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    final_runs_df = runs_df.filter(
        "tags.phase = 'final' AND tags.model_type IS NOT NULL"
    ).select("experiment_id", "tags.model_type", "run_id", "start_time", "params")
    latest_runs_df = get_latest_runs(final_runs_df, ["experiment_id", "model_type"])
    return with_metric_columns(latest_runs_df, metrics_df, list(METRIC_NAMES))


def get_best_baselines(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return each experiment's best non-popularity final run, with hyperparameters as ``config``."""

    def is_hyperparameter(entry: Column) -> Column:
        return (entry["param"] != TOP_K_PARAM) & entry["param_text"].isNotNull()

    candidates_df = _get_latest_final_runs(runs_df, metrics_df).filter(
        "model_type != 'popularity' AND ndcg IS NOT NULL AND hit_rate IS NOT NULL"
    )
    sort_order = [F.desc("ndcg"), F.desc("hit_rate"), F.asc("model_type")]
    config = F.transform(
        F.filter("params", is_hyperparameter),
        lambda entry: F.concat_ws("=", entry["param"], entry["param_text"]),
    )
    return top_k_per_group(candidates_df, ["experiment_id"], sort_order, 1).select(
        "experiment_id",
        "model_type",
        "run_id",
        "ndcg",
        "hit_rate",
        F.coalesce(config, F.array().cast("array<string>")).alias("config"),
    )


def find_missing_experiments(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the distinct ``experiment_id`` values in `expected_df` but not in `actual_df`."""
    expected_ids_df, actual_ids_df = (
        df.select("experiment_id").distinct() for df in (expected_df, actual_df)
    )
    return expected_ids_df.join(actual_ids_df, "experiment_id", "left_anti")


def compute_metric_deltas(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Compare each production run's metrics with their previous values in the same experiment."""
    production_runs_df = runs_df.filter(F.col("tags.source") == PRODUCTION_SOURCE)
    run_metrics_df = lookup_join(
        get_latest_metrics(metrics_df).drop("times_logged"),
        production_runs_df.select("run_id", "experiment_id", "start_time"),
        "run_id",
    )
    lagged_df = with_previous_value(
        run_metrics_df,
        group=["experiment_id", "metric"],
        order=["start_time", "run_id"],
        value=F.struct("run_id", "metric_value"),
        name="previous",
    )
    return lagged_df.select(
        "run_id",
        "metric",
        "experiment_id",
        "metric_value",
        F.col("previous.run_id").alias("previous_run_id"),
        F.col("previous.metric_value").alias("previous_value"),
        (F.col("metric_value") - F.col("previous.metric_value")).alias("delta"),
    )
