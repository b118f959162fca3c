"""Second production stage: split the stored interactions, fit a model and log the run."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfrank.models import Model, create, load_model
from shelfrank.preparation.splits import Splits, filter_to_kcore, split_by_time
from shelfrank.settings import PipelineParameters, SplitSettings
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.store import Replace, TableStore
from shelfrank.tracking.ledger import (
    TOP_K_PARAM,
    PRODUCTION_SOURCE,
    Dataset,
    RunTracker,
    Run,
    utc_now,
)

logger = logging.getLogger(__name__)


def get_or_create_splits(
    interactions: TableStore, settings: SplitSettings = SplitSettings()
) -> Splits:
    """Return the k-core filtered splits of the stored interactions, creating them if needed.

    The splits are persisted in a subdirectory of the interactions so that training and evaluation
    share them. They are recomputed only when the interactions or the settings change.
    """
    inputs = {
        "interactions": interactions.require("interactions").commit_id,
        **asdict(settings),
    }
    store = TableStore(interactions.spark, f"{interactions.location}/splits")
    if not store.was_made_from(inputs):
        with scratch_scope(store.spark):
            interactions_df = interactions.read_settled("interactions")
            splits = filter_to_kcore(split_by_time(interactions_df, settings), settings)
            store.publish(
                {"made_from": inputs, "catalog_size": splits.catalog_size},
                splits=Replace(splits.rows, partition_by=["split"]),
            )
        logger.info(
            "The k-core keeps %d interactions with %d items",
            store.rows_written("splits"),
            splits.catalog_size,
        )
    return Splits(store.read("splits"), store.notes["catalog_size"])


def get_training_inputs(
    interactions: TableStore, parameters: PipelineParameters
) -> dict[str, Any]:
    """Return the data version and all settings that a trained model depends on."""
    return {
        "interactions": interactions.commit_id,
        "split": asdict(parameters.split),
        "model_type": parameters.model_type,
        "config": asdict(create(parameters.model_type, parameters.model_config)),
    }


def describe_dataset(interactions: TableStore) -> Dataset:
    """Return dataset metadata with a content hash that ignores row order, files and write time."""
    df = interactions.read("interactions")
    row_hashes = (
        F.xxhash64(F.lit(salt), *sorted(df.columns)).cast("decimal(20)")
        for salt in (1, 2)
    )
    totals = df.agg(F.count("*"), *map(F.sum, row_hashes)).first()
    version = hashlib.sha256(" ".join(map(str, totals)).encode()).hexdigest()[:32]
    return Dataset(interactions.location, version, row_count=totals[0])


def _load_model_if_same_split(
    model_store: TableStore, inputs: dict[str, Any]
) -> Model | None:
    """Load the saved model if it finished training on the split in `inputs`, else return None."""
    lineage = model_store.notes.get("made_from", {})
    if any(lineage.get(name) != inputs[name] for name in ("interactions", "split")):
        return None
    return load_model(model_store.spark, model_store.location, model_store.version)


def train(
    spark: SparkSession,
    interactions_location: str,
    model_location: str,
    ledger: RunTracker,
    parameters: PipelineParameters = PipelineParameters(),
    reuse: bool = False,
) -> Model:
    """Fit the model specified by `parameters` on the train split, save it and log the run.

    With `reuse`, if the model at `model_location` was trained on the same split, its artifacts
    are reused where possible instead of being recomputed.
    """
    start_time = utc_now()
    recommender = create(parameters.model_type, parameters.model_config)
    interactions = TableStore(spark, interactions_location)
    splits = get_or_create_splits(interactions, parameters.split)
    lineage = get_training_inputs(interactions, parameters)
    previous_model = (
        _load_model_if_same_split(TableStore(spark, model_location), lineage)
        if reuse
        else None
    )

    derived_model = recommender.derive_from(previous_model) if previous_model else None
    model = derived_model or recommender.fit(splits.train, model_location)
    cached_metadata = (
        previous_model.store.notes.get("dataset") if previous_model else None
    )
    dataset = (
        Dataset(interactions.location, **cached_metadata)
        if cached_metadata
        else describe_dataset(interactions)
    )

    run = Run(
        model_type=parameters.model_type,
        phase="final",
        source=PRODUCTION_SOURCE,
        name=f"{parameters.model_type}_final_{start_time:%Y%m%dT%H%M%SZ}",
        params={**model.params, TOP_K_PARAM: parameters.k},
        loss_curve=model.loss_curve,
        saved_at=model.store,
        group=parameters.run_group,
        dataset=dataset,
        start_time=start_time,
    )
    ledger.record([run])
    # Commit the lineage last, so a stage that fails before logging its run isn't marked complete.
    dataset_metadata = {"version": dataset.version, "row_count": dataset.row_count}
    model.store.commit(
        {"run_id": run.run_id, "made_from": lineage, "dataset": dataset_metadata}
    )
    logger.info("Saved run %s of %s at %s", run.run_id, model.params, model_location)
    return model
