"""Append-only tracking of training runs: parameters, metrics, loss curves and saved models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.frames import create_local_df, union_with_label
from shelfrank.sources.store import Append, TableStore

# Maps each short metric name to the fully qualified name it is logged under.
METRIC_NAMES = {
    "precision": "model.precision_at_k",
    "recall": "model.recall_at_k",
    "ndcg": "model.ndcg_at_k",
    "hit_rate": "model.hit_rate_at_k",
    "coverage": "business.coverage",
    "revenue": "business.revenue_at_k",
}
# The source tag that marks a production training run.
PRODUCTION_SOURCE = "dvc_pipeline"
# The parameter that holds the top-k evaluation cutoff; it is not a model hyperparameter.
TOP_K_PARAM = "recommendation_k"

RUNS_SCHEMA = (
    "run_id string, experiment_id bigint, run_name string, parent_run_id string, status string, "
    "start_time timestamp_ntz, tags struct<model_type: string, phase: string, source: string>, "
    "params array<struct<param: string, param_text: string>>"
)
METRICS_SCHEMA = (
    "run_id string, metric string, metric_value double, logged_at timestamp_ntz"
)
SAVED_MODELS_SCHEMA = "run_id string, location string, version string"
DATASETS_SCHEMA = "run_id string, run_group string, dataset string, data_version string, row_count bigint"
EVALUATIONS_SCHEMA = ", ".join(
    ["run_id string, logged_at timestamp_ntz, k int, users bigint"]
    + [f"{name} double" for name in METRIC_NAMES]
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the tracking store."""
    return datetime.now(UTC).replace(tzinfo=None)


class Dataset(NamedTuple):
    """The interactions dataset a run was split from. The same version implies identical rows."""

    name: str
    version: str
    row_count: int


@dataclass(frozen=True)
class Run:
    """A single training run with its parameters and metrics."""

    model_type: str
    phase: str
    source: str
    name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float] = field(default_factory=dict)
    loss_curve: DataFrame | None = None
    saved_at: TableStore | None = None
    group: str | None = None
    dataset: Dataset | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=utc_now)


class RunTracker:
    """Client for the tracking store at a location. New runs are logged under one experiment."""

    def __init__(
        self, spark: SparkSession, location: str, experiment_id: int = 0
    ) -> None:
        self.store = TableStore(spark, location)
        self.experiment_id = experiment_id

    def runs(self) -> DataFrame:
        """Return the runs of all experiments, with their tags and string-valued parameters."""
        return self._read("runs", RUNS_SCHEMA)

    def own_runs(self) -> DataFrame:
        """Return the runs of this tracker's experiment."""
        return self.runs().filter(F.col("experiment_id") == self.experiment_id)

    def metrics(self) -> DataFrame:
        """Return the full history of logged metric values."""
        return self._read("metrics", METRICS_SCHEMA)

    def saved_models(self) -> DataFrame:
        """Return the model location and version for each run that saved a model."""
        return self._read("saved_models", SAVED_MODELS_SCHEMA)

    def datasets(self) -> DataFrame:
        """Return each production run's group and its dataset name, version and row count."""
        return self._read("datasets", DATASETS_SCHEMA)

    def evaluations(self) -> DataFrame:
        """Return each set of metrics logged by `log_evaluation`, with its top-k cutoff."""
        return self._read("evaluations", EVALUATIONS_SCHEMA)

    def record(self, runs: Sequence[Run]) -> None:
        """Append runs with their metrics, saved models, datasets and loss curves in one commit."""
        model_rows = [
            (r.run_id, r.saved_at.location, r.saved_at.version)
            for r in runs
            if r.saved_at
        ]
        metric_rows = [
            row
            for run in runs
            for row in _build_metric_rows(run.run_id, run.metrics, utc_now())
        ]
        dataset_rows = [
            (run.run_id, run.group, *run.dataset) for run in runs if run.dataset
        ]
        changes = {
            **self._append("runs", list(map(self._run_row, runs)), RUNS_SCHEMA),
            **self._append("metrics", metric_rows, METRICS_SCHEMA),
            **self._append("saved_models", model_rows, SAVED_MODELS_SCHEMA),
            **self._append("datasets", dataset_rows, DATASETS_SCHEMA),
        }
        if loss_curves := {
            run.run_id: run.loss_curve for run in runs if run.loss_curve is not None
        }:
            changes["loss_curves"] = Append(union_with_label("run_id", loss_curves))
        self.store.commit(**changes)

    def log_evaluation(
        self, run_id: str, k: int, user_count: int, metrics: Mapping[str, float]
    ) -> None:
        """Log the six evaluation metrics at cutoff `k` for a previously recorded run."""
        logged_at = utc_now()
        evaluation_row = (
            run_id,
            logged_at,
            k,
            user_count,
            *(metrics[name] for name in METRIC_NAMES),
        )
        self.store.commit(
            **self._append(
                "metrics",
                _build_metric_rows(run_id, metrics, logged_at),
                METRICS_SCHEMA,
            ),
            **self._append("evaluations", [evaluation_row], EVALUATIONS_SCHEMA),
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        if table in self.store:
            return self.store.read(table)
        return create_local_df(self.store.spark, [], schema)

    def _append(
        self, table: str, rows: Sequence[tuple], schema: str
    ) -> dict[str, Append]:
        return (
            {table: Append(create_local_df(self.store.spark, rows, schema))}
            if rows
            else {}
        )

    def _run_row(self, run: Run) -> tuple:
        tags = (run.model_type, run.phase, run.source)
        params = [
            (name, _format_param_value(value)) for name, value in run.params.items()
        ]
        id_fields = (run.run_id, self.experiment_id, run.name, None)
        return *id_fields, "FINISHED", run.start_time, tags, params


def _build_metric_rows(
    run_id: str, metrics: Mapping[str, float], logged_at: datetime
) -> list[tuple]:
    return [
        (run_id, METRIC_NAMES.get(name, name), float(metrics[name]), logged_at)
        for name in metrics
    ]


def _format_param_value(value: Any) -> str:
    return str(list(value) if isinstance(value, tuple) else value)
