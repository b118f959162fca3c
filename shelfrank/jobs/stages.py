"""Run the three production stages as a pipeline, rerunning only those that are stale."""

from __future__ import annotations

import logging
from collections.abc import Collection

from shelfrank.jobs.evaluate import evaluate, evaluation_inputs
from shelfrank.jobs.preprocess import preprocess
from shelfrank.jobs.train import train, get_training_inputs
from shelfrank.settings import PipelineParameters
from shelfrank.sources.shop import ShopSource
from shelfrank.sources.store import TableStore
from shelfrank.tracking.ledger import RunTracker

logger = logging.getLogger(__name__)

STAGES = ("preprocess", "train", "evaluate")


class Workspace:
    """Output paths of the jobs under a common root directory."""

    def __init__(self, root_dir: str) -> None:
        self.folder = root_dir
        self.snapshot = f"{root_dir}/snapshot"
        self.interactions = f"{root_dir}/interactions"
        self.model = f"{root_dir}/model"
        self.metrics = f"{root_dir}/metrics"
        self.ledger = f"{root_dir}/ledger"
        self.registry = f"{root_dir}/registry"


def reproduce(
    shop: ShopSource,
    workspace: Workspace,
    parameters: PipelineParameters,
    stages: Collection[str] = STAGES,
    experiment_id: int = 0,
) -> dict[str, str]:
    """Bring `stages` up to date and return the status of each: ``ran`` or ``skipped``.

    Stages exchange data only through their persisted outputs, and each output records its
    lineage. A stage is skipped if that lineage matches its current inputs and parameters.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    spark, statuses = shop.spark, {}
    tracker = RunTracker(spark, workspace.ledger, experiment_id)

    def should_run(stage: str, output_location: str, inputs: dict) -> bool:
        is_stale = not TableStore(spark, output_location).was_made_from(inputs)
        statuses[stage] = "ran" if is_stale else "skipped"
        logger.info(
            "Stage %s is %s", stage, "out of date" if is_stale else "up to date"
        )
        return is_stale

    fingerprints = shop.fingerprints() if "preprocess" in stages else None
    if fingerprints and should_run("preprocess", workspace.interactions, fingerprints):
        preprocess(
            shop, workspace.interactions, workspace.snapshot, sources=fingerprints
        )

    inputs = get_training_inputs(TableStore(spark, workspace.interactions), parameters)
    if "train" in stages and should_run("train", workspace.model, inputs):
        train(
            spark,
            workspace.interactions,
            workspace.model,
            tracker,
            parameters,
            reuse=True,
        )

    inputs = evaluation_inputs(TableStore(spark, workspace.model), parameters.k)
    if "evaluate" in stages and should_run("evaluate", workspace.metrics, inputs):
        locations = workspace.model, workspace.interactions, workspace.metrics
        evaluate(spark, *locations, parameters.k, tracker)
    return statuses


def retrain(
    interactions_location: str,
    workspace: Workspace,
    tracker: RunTracker,
    parameters: PipelineParameters,
) -> TableStore:
    """Train and evaluate a model as a new tracked run, even if nothing has changed."""
    spark = tracker.store.spark
    train(spark, interactions_location, workspace.model, tracker, parameters)
    locations = workspace.model, interactions_location, workspace.metrics
    return evaluate(spark, *locations, parameters.k, tracker)
