"""Command-line interface with one subcommand per job.

Paths default to subdirectories of ``--workspace`` so that jobs can find each other's outputs.
Each path can be overridden individually.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import deliveries, exchange, experiments, release, report, stages
from shelfrank.jobs.evaluate import evaluate
from shelfrank.jobs.preprocess import preprocess
from shelfrank.jobs.serve import (
    publish_lists,
    publish_reranked,
    serve_alias,
    serve_requests,
)
from shelfrank.jobs.train import get_or_create_splits, train
from shelfrank.jobs.validate import validate
from shelfrank.models import Model, load_model
from shelfrank.models.neural import NUM_CANDIDATES
from shelfrank.plans import get_named_queries
from shelfrank.preparation.prices import audit_prices, get_latest_valid_prices
from shelfrank.preparation.splits import Splits
from shelfrank.quality.contracts import RAW_EVENTS_CONTRACT
from shelfrank.serving import review_lists
from shelfrank.session import build_session
from shelfrank.settings import PipelineParameters, read_parameters
from shelfrank.sources.csv_files import CsvShopSource
from shelfrank.sources.files import require_shared_path
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.shop import (
    DELIVERIES_TABLE,
    EXPORT_SCHEMAS,
    REQUESTS_TABLE,
    ShopSource,
)
from shelfrank.sources.store import Replace, TableStore
from shelfrank.streaming import tables
from shelfrank.streaming.runner import AVAILABLE_NOW, ShopStreamSource, await_all
from shelfrank.tracking import lineage
from shelfrank.tracking.history import compute_metric_deltas
from shelfrank.tracking.ledger import RunTracker
from shelfrank.tracking.registry import (
    PRODUCTION,
    STAGING,
    ModelRegistry,
    filter_by_experiment,
)

_OPTIONS: dict[str, dict[str, Any]] = {
    "--sources": {
        "required": True,
        "help": "folder of the source tables, as <name>.parquet",
    },
    "--exports": {
        "required": True,
        "help": "folder of the four exports, as <name>.csv",
    },
    "--params": {
        "help": "YAML or JSON file with the model type, its settings, the split and k"
    },
    "--experiment": {
        "type": int,
        "help": "experiment of the runs; default 0, to promote all",
    },
    "--alias": {
        "default": PRODUCTION,
        "help": "registry alias of the model; default production",
    },
    "--fallback": {"help": "location of a popularity model for users without a list"},
    "--force": {
        "action": "store_true",
        "help": "rebuild the event snapshot even if it is current",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any invalid row, and write nothing",
    },
    "--single-line": {
        "nargs": "*",
        "choices": list(EXPORT_SCHEMAS),
        "help": "split the files of these exports, or of all: no value holds a line break",
    },
    "--scorer": {
        "required": True,
        "help": "location of a neural model that orders the candidates",
    },
    "--candidates": {
        "type": int,
        "default": NUM_CANDIDATES,
        "help": "items to retrieve for each user",
    },
    "--only": {
        "choices": stages.STAGES,
        "action": "append",
        "help": "run just this stage",
    },
    "--stage": {
        "choices": (STAGING, PRODUCTION),
        "required": True,
        "help": "the alias to move",
    },
    "--model-type": {"help": "kind of model; by default that of the parameter file"},
    "--promotion-id": {
        "help": "repeat an id to resume; by default the ledger's last commit"
    },
    "--every": {"help": "keep running with a batch this often, such as '1 minute'"},
    **{
        f"--{name}": {
            "help": f"location of the {name}; by default within the workspace"
        }
        for name in (
            "snapshot",
            "interactions",
            "model",
            "metrics",
            "ledger",
            "registry",
            "output",
        )
    },
    "location": {"help": "the output of a job, such as a model or a stream's table"},
    "kind": {"choices": ("baselines", "neural", "grid", "scaling")},
    "table": {"choices": ("interactions", "prices", "days", "weeks", "answers")},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_TRACKING_OPTIONS = "--ledger --experiment"
_SAVED_MODEL_OPTIONS = f"--model --alias --registry {_TRACKING_OPTIONS}"


@dataclass(frozen=True)
class _CommandContext:
    """The Spark session and parsed arguments, with accessors for the resources they specify."""

    spark: SparkSession
    args: argparse.Namespace

    def workspace(self) -> stages.Workspace:
        return stages.Workspace(self.args.workspace)

    def location(self, name: str) -> str:
        return getattr(self.args, name, None) or getattr(self.workspace(), name)

    def output(self, default_name: str) -> str:
        return self.args.output or f"{self.args.workspace}/{default_name}"

    def shop(self) -> ShopSource:
        return ShopSource(self.spark, self.args.sources)

    def parameters(self) -> PipelineParameters:
        return (
            read_parameters(self.spark, self.args.params)
            if self.args.params
            else PipelineParameters()
        )

    def model_type(self) -> str:
        return self.args.model_type or self.parameters().model_type

    def ledger(self) -> RunTracker:
        return RunTracker(
            self.spark, self.location("ledger"), self.args.experiment or 0
        )

    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.location("registry"))

    def model(self) -> Model:
        """Load the model from ``--model`` if given, otherwise by its registry alias."""
        if self.args.model:
            return load_model(self.spark, self.args.model)
        return release.load_model_by_alias(
            self.registry(), self.ledger(), self.args.alias
        )

    def interactions(self) -> TableStore:
        return TableStore(self.spark, self.location("interactions"))

    def splits(self) -> Splits:
        return get_or_create_splits(self.interactions(), self.parameters().split)


# A command returns a small DataFrame to display, the TableStore it wrote to, or None.
_Command = Callable[[_CommandContext], DataFrame | TableStore | None]
_COMMANDS: dict[str, tuple[_Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[_Command], _Command]:
    def register(command: _Command) -> _Command:
        _COMMANDS[name] = command, options.split()
        return command

    return register


@_register_command("load", "--exports --sources --single-line")
def _load(call: _CommandContext) -> DataFrame:
    """Convert the CSV exports to the Parquet sources that all other commands read."""
    export_names = call.args.single_line
    single_line = () if export_names is None else export_names or EXPORT_SCHEMAS
    csv_source = CsvShopSource(call.spark, call.args.exports, single_line)
    return exchange.compute_reconciliation_counts(
        exchange.convert_exports_to_parquet(csv_source, call.args.sources)
    )


@_register_command("validate", "--sources --output --strict")
def _validate(call: _CommandContext) -> DataFrame:
    """Validate the clickstream against its data contract and quarantine invalid rows."""
    return validate(
        call.shop().events(),
        RAW_EVENTS_CONTRACT,
        call.output("checked"),
        call.args.strict,
    )


@_register_command("audit-prices", "--sources --strict")
def _audit_prices(call: _CommandContext) -> DataFrame:
    """Count the raw price values that are missing, unparseable, non-positive or valid."""
    return audit_prices(call.shop().properties(), call.args.strict)


@_register_command("explore", "--sources --output")
def _explore(call: _CommandContext) -> TableStore:
    """Publish all exploratory data analysis tables."""
    return report.publish_exploration(call.shop(), call.output("exploration"))


@_register_command("export", "--sources --output")
def _export(call: _CommandContext) -> None:
    """Write the analysts' event-level dataset as CSV."""
    exchange.export_scored_events(call.shop(), call.output("export"))


@_register_command("preprocess", "--sources --snapshot --interactions --force --strict")
def _preprocess(call: _CommandContext) -> TableStore:
    """Turn events and item properties into weighted user-item interactions."""
    paths = call.location("interactions"), call.location("snapshot")
    return preprocess(
        call.shop(), *paths, force=call.args.force, strict=call.args.strict
    )


@_register_command("ingest", "--sources --output")
def _ingest(call: _CommandContext) -> TableStore:
    """Parse newly delivered event files into a typed table and a quarantine table."""
    lines_df = call.shop().table(DELIVERIES_TABLE)
    return deliveries.ingest_deliveries(lines_df, call.output("ingested"))


@_register_command("merge", "--sources --interactions")
def _merge(call: _CommandContext) -> TableStore:
    """Merge newly delivered event files into the stored interactions."""
    lines_df = call.shop().table(DELIVERIES_TABLE)
    prices_df = get_latest_valid_prices(call.shop().properties())
    return deliveries.merge_deliveries(
        lines_df, prices_df, call.location("interactions")
    )


@_register_command("train", f"--params --interactions --model {_TRACKING_OPTIONS}")
def _train(call: _CommandContext) -> TableStore:
    """Fit a model on the train split, save it and record the run."""
    paths = call.location("interactions"), call.location("model")
    return train(call.spark, *paths, call.ledger(), call.parameters()).store


@_register_command(
    "evaluate", f"--params --model --interactions --metrics {_TRACKING_OPTIONS}"
)
def _evaluate(call: _CommandContext) -> DataFrame:
    """Evaluate the saved model on the test split."""
    paths = map(call.location, ("model", "interactions", "metrics"))
    return evaluate(call.spark, *paths, call.parameters().k, call.ledger()).read(
        "metrics"
    )


@_register_command("reproduce", "--sources --params --only --experiment")
def _reproduce(call: _CommandContext) -> None:
    """Run preprocess, train and evaluate, skipping stages that are up to date."""
    selected_stages = call.args.only or stages.STAGES
    experiment_id = call.args.experiment or 0
    stages.reproduce(
        call.shop(), call.workspace(), call.parameters(), selected_stages, experiment_id
    )


@_register_command(
    "experiment", f"kind --sources --params --model-type {_TRACKING_OPTIONS}"
)
def _experiment(call: _CommandContext) -> DataFrame:
    """Compare baselines, score scalings, or a neural and the best logged model; or grid search."""
    stages.reproduce(call.shop(), call.workspace(), call.parameters(), ["preprocess"])
    catalog_size = experiments.count_items(call.interactions().read("interactions"))
    experiment = experiments.Experiment(
        call.splits(), call.ledger(), catalog_size, call.parameters().k
    )
    if call.args.kind == "baselines":
        return experiments.compare_baselines(experiment)
    if call.args.kind == "neural":
        return experiments.challenge_with_neural(
            experiment, release.get_best_logged_recommender(experiment.ledger)
        )
    if call.args.kind == "scaling":
        return experiments.compare_score_scalings(experiment)
    if call.parameters().grids and not call.args.model_type:
        return experiments.tune_grids(experiment, call.parameters().grids)
    return experiments.tune(experiment, call.model_type())


@_register_command("deltas", f"--params {_TRACKING_OPTIONS}")
def _show_metric_deltas(call: _CommandContext) -> DataFrame:
    """Show metric deltas between consecutive production runs at the configured k."""
    tracker = call.ledger()
    evaluations_df = tracker.evaluations().filter(F.col("k") == call.parameters().k)
    metrics_df = tracker.metrics().join(
        evaluations_df, ["run_id", "logged_at"], "left_semi"
    )
    return compute_metric_deltas(tracker.own_runs(), metrics_df)


@_register_command("retrain", f"--params --interactions {_TRACKING_OPTIONS}")
def _retrain(call: _CommandContext) -> DataFrame:
    """Train and evaluate a new run, and compare each run with the previous run at the same k."""
    tracker = call.ledger()
    stages.retrain(
        call.location("interactions"), call.workspace(), tracker, call.parameters()
    )
    return lineage.compare_evaluations(tracker).orderBy(F.desc("run_no"))


@_register_command("lineage", f"--registry {_TRACKING_OPTIONS}")
def _show_lineage(call: _CommandContext) -> DataFrame:
    """Trace each model in production to its run and its metrics."""
    tracker = call.ledger()
    alias_history_df = call.registry().store.read("aliases")
    lineage_df = lineage.production_lineage(
        alias_history_df, tracker.runs(), tracker.metrics()
    )
    return filter_by_experiment(lineage_df, call.args.experiment)


@_register_command(
    "promote",
    f"--stage --params --model-type --promotion-id --registry {_TRACKING_OPTIONS}",
)
def _promote(call: _CommandContext) -> DataFrame:
    """Promote the latest production run to staging, or the staging version to production."""
    if call.args.stage == PRODUCTION:
        return call.registry().promote_to_production(call.args.experiment)
    tracker = call.ledger()
    promotion_id = call.args.promotion_id or tracker.store.require("ledger").commit_id
    return call.registry().promote_to_staging(
        tracker.runs(), call.model_type(), promotion_id, call.args.experiment
    )


@_register_command("review", f"--params {_SAVED_MODEL_OPTIONS}")
def _review(call: _CommandContext) -> DataFrame:
    """Show recommendations for a sample of known users, for manual review before promotion."""
    return review_lists(call.model(), k=call.parameters().k).orderBy("sample_no")


@_register_command("compare", f"--params --interactions --registry {_TRACKING_OPTIONS}")
def _compare(call: _CommandContext) -> DataFrame:
    """Compare the staging model with the production model on the validation split."""
    k = call.parameters().k
    return release.compare_aliases(call.registry(), call.ledger(), call.splits(), k)


@_register_command("recommend", f"--params --output {_SAVED_MODEL_OPTIONS}")
def _recommend(call: _CommandContext) -> TableStore:
    """Write recommendations for every user known to the model."""
    return publish_lists(call.model(), call.output("lists"), k=call.parameters().k)


@_register_command(
    "serve", f"--sources --params --output --fallback {_SAVED_MODEL_OPTIONS}"
)
def _serve(call: _CommandContext) -> TableStore:
    """Serve the table of recommendation requests, using the production model by default."""
    fallback_model = (
        load_model(call.spark, call.args.fallback) if call.args.fallback else None
    )
    requests_df = call.shop().table(REQUESTS_TABLE)
    output_path = call.output("served")
    options = call.parameters().k, fallback_model
    if call.args.model:
        return serve_requests(requests_df, call.model(), output_path, *options)
    return serve_alias(
        requests_df,
        call.registry(),
        call.ledger(),
        output_path,
        call.args.alias,
        *options,
    )


@_register_command("rerank", "--model --scorer --candidates --params --output")
def _rerank(call: _CommandContext) -> TableStore:
    """Retrieve candidates from a saved model and rerank them with a saved neural scorer."""
    paths = call.location("model"), call.args.scorer, call.output("reranked")
    return publish_reranked(
        call.spark, *paths, call.args.candidates, call.parameters().k
    )


@_register_command("stream", f"table --sources --output --every {_SAVED_MODEL_OPTIONS}")
def _stream(call: _CommandContext) -> TableStore:
    """Incrementally update a table from files arriving in the source directories."""
    source = ShopStreamSource(call.shop())
    output_path = call.output(f"streams/{call.args.table}")
    trigger = {"processingTime": call.args.every} if call.args.every else AVAILABLE_NOW
    match call.args.table:
        case "interactions":
            prices_df = get_latest_valid_prices(call.shop().properties())
            await_all(
                tables.keep_interactions(
                    source.events(), prices_df, output_path, trigger
                ),
                tables.start_quarantine_stream(
                    source.events(), f"{output_path}/quarantine", trigger
                ),
            )
        case "prices":
            await_all(
                tables.keep_latest_prices(source.properties(), output_path, trigger)
            )
        case "days":
            await_all(tables.keep_daily_counts(source.events(), output_path, trigger))
        case "weeks":
            await_all(
                tables.keep_weekly_popularity(source.events(), output_path, trigger)
            )
        case "answers":
            await_all(
                tables.keep_answering(
                    source.requests(), call.model(), output_path, trigger
                )
            )
    return TableStore(call.spark, output_path)


@_register_command("expired", f"location --registry {_TRACKING_OPTIONS}")
def _list_expired_versions(call: _CommandContext) -> None:
    """List an output's expired version directories, which a retention policy may remove."""
    store = TableStore(call.spark, call.args.location).require("output")
    for version_dir in release.expired_folders(store, call.registry(), call.ledger()):
        print(version_dir)


@_register_command("query", "name --sources --output")
def _query(call: _CommandContext) -> TableStore:
    """Run a named query against the raw sources and store its result."""
    result_df = get_named_queries()[call.args.name](call.spark, call.args.sources)
    return TableStore(call.spark, call.output(call.args.name)).publish(
        result=Replace(result_df)
    )


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(
        "shelfrank", description="Recommendation analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--workspace", default="workspace", help="folder for all outputs"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session and print its result."""
    command, _ = _COMMANDS[args.command]
    require_shared_path(spark, args.workspace)
    with scratch_scope(spark):
        result = command(_CommandContext(spark, args))
        if isinstance(result, DataFrame):
            result.show(100, truncate=False)
        elif isinstance(result, TableStore):
            print(
                f"{result.location} holds the tables: {', '.join(result.table_names)}"
            )


def main() -> None:
    """Entry point for ``python -m shelfrank`` and ``spark-submit``."""
    args = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        except (FileNotFoundError, ValueError) as error:
            raise SystemExit(f"shelfrank {args.command}: {error}") from error
