"""Look up, load and compare models referenced by the run tracker and the model registry."""

from __future__ import annotations

import ast
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.evaluation.metrics import (
    METRICS,
    compare_recommendations,
    build_split_ground_truth,
)
from shelfrank.functions.numbers import ratio_or_zero
from shelfrank.models import Model, Recommender, create, load_model
from shelfrank.operators.frames import union_with_label
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.preparation.splits import Splits
from shelfrank.settings import DEFAULT_TOP_K
from shelfrank.sources.scratch import stage
from shelfrank.sources.store import MissingOutputError, TableStore
from shelfrank.tracking.history import get_best_baselines
from shelfrank.tracking.ledger import RunTracker
from shelfrank.tracking.registry import PRODUCTION, STAGING, ModelRegistry


def find_release(
    registry: ModelRegistry, tracker: RunTracker, alias: str
) -> tuple[int, Model] | None:
    """Resolve an alias in the tracker's experiment to ``(version, model)``, or None if not found."""
    alias_df = registry.alias(alias).filter(
        F.col("experiment_id") == tracker.experiment_id
    )
    if model_row := tracker.saved_models().join(alias_df, "run_id").first():
        return model_row.model_version, load_model(
            tracker.store.spark, model_row.location, model_row.version
        )
    return None


def load_model_by_alias(
    registry: ModelRegistry, tracker: RunTracker, alias: str = PRODUCTION
) -> Model:
    """Load the model an alias points to, even if newer ones exist; raise if there is none."""
    if (release := find_release(registry, tracker, alias)) is None:
        raise MissingOutputError(
            f"Experiment {tracker.experiment_id} has no model in {alias}"
        )
    return release[1]


def expired_folders(
    store: TableStore, registry: ModelRegistry, tracker: RunTracker
) -> list[str]:
    """List the folders of old output versions that are no longer referenced.

    Any model that has ever had an alias is retained, so a release can be rolled back. Equivalent
    paths can differ as strings, so these versions are retained by name in every model location.
    """
    if "model_type" not in store.notes:
        # For idempotency, a registry serves a repeated promotion from the version that applied it.
        return store.expired_folders(store.notes.get("applied", {}).values())
    released_models = tracker.saved_models().join(
        registry.store.read("moves"), "run_id", "left_semi"
    )
    retained_versions = released_models.select("version").distinct().collect()
    return store.expired_folders(row.version for row in retained_versions)


def get_best_logged_recommender(tracker: RunTracker) -> Recommender:
    """Build an unfitted recommender from the experiment's best final run, excluding popularity."""
    best_run = get_best_baselines(tracker.own_runs(), tracker.metrics()).first()
    if best_run is None:
        raise MissingOutputError(
            f"Experiment {tracker.experiment_id} has no evaluated final run"
        )
    logged_params = dict(entry.split("=", 1) for entry in best_run.config)
    param_names = [
        field.name
        for field in fields(create(best_run.model_type))
        if field.name in logged_params
    ]
    return create(
        best_run.model_type,
        {name: ast.literal_eval(logged_params[name]) for name in param_names},
    )


def compare_aliases(
    registry: ModelRegistry, tracker: RunTracker, splits: Splits, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare the production and staging models before a promotion, with one row per alias.

    Metrics are computed on the validation split to keep the test split out of release decisions.
    ``shared_share`` is the fraction of an alias's recommendations that the other alias also makes.
    """
    ground_truth = build_split_ground_truth(splits, "val")
    aliases = (PRODUCTION, STAGING)
    recs = {
        a: load_model_by_alias(registry, tracker, a).recommend(ground_truth.users, k)
        for a in aliases
    }
    combined_recs = stage(
        union_with_label("model", {a: recs[a].drop("score") for a in aliases})
    ).rows
    recs_by_alias = {
        alias: combined_recs.filter(F.col("model") == alias) for alias in aliases
    }

    overlap_count = (
        recs_by_alias[STAGING]
        .join(recs_by_alias[PRODUCTION], list(USER_ITEM_KEY), "left_semi")
        .count()
    )
    return (
        compare_recommendations(recs_by_alias, ground_truth, splits.catalog_size, k)
        .join(combined_recs.groupBy("model").count(), "model", "left")
        .select(
            F.col("model").alias("alias_name"),
            "users",
            *METRICS,
            ratio_or_zero(F.lit(overlap_count), F.col("count")).alias("shared_share"),
        )
    )
