"""Model registry that tracks model versions and their aliases for each experiment."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.time import timestamp_ntz_literal
from shelfrank.operators.frames import create_local_df, union_all
from shelfrank.operators.ordering import with_row_number
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.store import Append, Replace, TableStore, Upsert
from shelfrank.tracking.history import find_missing_experiments, get_latest_runs
from shelfrank.tracking.ledger import PRODUCTION_SOURCE, utc_now

logger = logging.getLogger(__name__)

STAGING = "staging"
PRODUCTION = "production"
ALIAS_HISTORY_SCHEMA = (
    "move_id bigint, experiment_id bigint, alias_name string, model_version bigint, "
    "run_id string, moved_at timestamp_ntz"
)
_ALIAS_KEY_COLUMNS = ["experiment_id", "alias_name"]
_TARGET_COLUMNS = ["experiment_id", "run_id", "model_version"]


def get_current_aliases(history: DataFrame) -> DataFrame:
    """Return the latest history record for each alias, breaking ties by highest ``move_id``."""
    return top_k_per_group(
        history, _ALIAS_KEY_COLUMNS, [F.desc("moved_at"), F.desc("move_id")], 1
    ).drop("rank")


def filter_by_experiment(df: DataFrame, experiment_id: int | None) -> DataFrame:
    """Filter to one experiment, or return all rows if `experiment_id` is None."""
    return (
        df
        if experiment_id is None
        else df.filter(F.col("experiment_id") == experiment_id)
    )


class ModelRegistry:
    """Registry backed by the ``moves`` (alias history) and ``aliases`` (current state) tables.

    A promotion updates both in a single commit, along with the ``skipped`` table, which lists
    the experiments that had nothing to promote.
    """

    def __init__(
        self, spark: SparkSession, location: str, history: DataFrame | None = None
    ) -> None:
        """Open the registry, creating it if needed and seeding it from `history` if given."""
        self.store = TableStore(spark, location)
        if not self.store.is_complete:
            initial_history = (
                create_local_df(spark, [], ALIAS_HISTORY_SCHEMA)
                if history is None
                else history
            )
            self.store.publish(
                moves=Replace(initial_history),
                aliases=Replace(get_current_aliases(initial_history)),
            )

    def alias(self, name: str) -> DataFrame:
        """Return the current target of the named alias in each experiment that has it."""
        return self._aliases().filter(F.col("alias_name") == name)

    def promote_to_staging(
        self,
        runs: DataFrame,
        model_type: str,
        promotion_id: str,
        experiment_id: int | None = None,
    ) -> DataFrame:
        """Register the latest production run of `model_type` and point the staging alias at it.

        Applies to all experiments unless `experiment_id` is given. Every promotion creates new
        versions, even for runs that are already registered. Calls are idempotent: retrying with
        the same `promotion_id` (e.g. after an interruption) returns the original result,
        regardless of any promotions in between.
        """
        idempotency_key = json.dumps([promotion_id, model_type, experiment_id])
        applied_promotions = self.store.notes.get("applied", {})
        if idempotency_key not in applied_promotions:
            matching_runs = filter_by_experiment(runs, experiment_id).filter(
                (F.col("tags.source") == PRODUCTION_SOURCE)
                & (F.col("tags.model_type") == model_type)
            )
            new_versions = self._next_versions(
                get_latest_runs(matching_runs, ["experiment_id"])
            )
            known_experiments = union_all(
                df.select("experiment_id") for df in (runs, self._aliases())
            )
            skipped = find_missing_experiments(
                filter_by_experiment(known_experiments, experiment_id), matching_runs
            )
            applied_promotions = applied_promotions | {
                idempotency_key: self.store.next_version
            }
            self._promote(
                STAGING, new_versions, skipped, {"applied": applied_promotions}
            )
        snapshot = TableStore(
            self.store.spark, self.store.location, applied_promotions[idempotency_key]
        )
        return snapshot.read(f"promoted_to_{STAGING}")

    def promote_to_production(self, experiment_id: int | None = None) -> DataFrame:
        """Point the production alias at the staging version.

        Applies to all experiments unless `experiment_id` is given. Returns all aliases with an
        ``outcome`` column: inserted, updated or unchanged.
        """
        target = F.struct("model_version", "run_id")
        staging = filter_by_experiment(self.alias(STAGING), experiment_id)
        production = self.alias(PRODUCTION).select(
            "experiment_id", target.alias("before")
        )
        outcome = (
            F.when(F.isnull("before"), "inserted").otherwise("updated").alias("outcome")
        )
        changed = (
            staging.join(production, "experiment_id", "left")
            .filter(~target.eqNullSafe(F.col("before")))
            .select(*_TARGET_COLUMNS, F.lit(PRODUCTION).alias("alias_name"), outcome)
        )
        skipped = find_missing_experiments(
            filter_by_experiment(self._aliases(), experiment_id), staging
        )
        self._promote(PRODUCTION, changed, skipped, {})

        outcomes = self.store.read(f"promoted_to_{PRODUCTION}").select(
            *_ALIAS_KEY_COLUMNS, "outcome"
        )
        return (
            self._aliases()
            .join(outcomes, _ALIAS_KEY_COLUMNS, "left")
            .fillna("unchanged", "outcome")
            .select(*_ALIAS_KEY_COLUMNS, "model_version", "run_id", "outcome")
        )

    def _aliases(self) -> DataFrame:
        return self.store.read("aliases")

    def _next_versions(self, runs: DataFrame) -> DataFrame:
        """Return each run with its experiment's next model version and current staging version."""
        history = self.store.read("moves")
        max_versions = history.groupBy("experiment_id").agg(
            F.max("model_version").alias("highest")
        )
        staging_versions = self.alias(STAGING).select(
            "experiment_id", F.col("model_version").alias("previous_version")
        )
        return (
            runs.join(max_versions, "experiment_id", "left")
            .join(staging_versions, "experiment_id", "left")
            .withColumn("model_version", F.zeroifnull("highest") + 1)
            .select(*_TARGET_COLUMNS, "previous_version")
        )

    def _promote(
        self,
        alias: str,
        targets: DataFrame,
        skipped: DataFrame,
        metadata: Mapping[str, str],
    ) -> None:
        """Point `alias` at each target's version and run in a single commit."""
        with scratch_scope(self.store.spark):
            numbered_targets = with_row_number(targets, ["experiment_id"], "number")
            max_move_id = (
                self.store.read("moves").agg(F.zeroifnull(F.max("move_id"))).first()[0]
            )
            current_aliases = self.alias(alias).select("experiment_id", "moved_at")
            alias_updates = numbered_targets.join(
                current_aliases, "experiment_id", "left"
            ).select(
                *_TARGET_COLUMNS,
                (F.col("number") + max_move_id).alias("move_id"),
                F.lit(alias).alias("alias_name"),
                # Guard against clock skew: an update must never predate the record it replaces.
                F.greatest("moved_at", timestamp_ntz_literal(utc_now())).alias(
                    "moved_at"
                ),
            )
            self.store.commit(
                metadata,
                moves=Append(alias_updates),
                aliases=Upsert(alias_updates, _ALIAS_KEY_COLUMNS),
                skipped=Replace(skipped),
                **{f"promoted_to_{alias}": Replace(numbered_targets.drop("number"))},
            )
        if skipped_count := self.store.rows_written("skipped"):
            logger.warning(
                "%d experiments have nothing to promote to %s", skipped_count, alias
            )
