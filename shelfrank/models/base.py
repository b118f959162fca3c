"""Base classes for recommenders: hyperparameters are a dataclass, a fitted model is a set of tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, fields
from numbers import Integral, Real
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.numbers import is_finite
from shelfrank.operators.joins import lookup_join
from shelfrank.settings import DEFAULT_TOP_K
from shelfrank.sources.scratch import new_scratch_dir, scratch_scope
from shelfrank.sources.store import Replace, TableStore

CONCURRENT_FITS = 4
_ZERO_ALLOWED_PARAMS = ("random_state", "regularization", "reg_all", "log_scores")


@dataclass(frozen=True)
class FitResult:
    """The tables produced by a fit, plus scalar metadata to report with the hyperparameters."""

    tables: dict[str, DataFrame]
    facts: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Recommender(ABC):
    """Base class for a recommendation algorithm and its hyperparameters."""

    model_type: ClassVar[str]
    # Any k up to this value costs about the same, so such requests are ranked in one batch.
    shortest_band: ClassVar[int] = 10

    def __post_init__(self) -> None:
        for param in fields(self):
            value = getattr(self, param.name)
            expected_type = Real if isinstance(param.default, float) else Integral
            for number in value if isinstance(value, tuple) else [value]:
                is_allowed_zero = number == 0 and param.name in _ZERO_ALLOWED_PARAMS
                if not (
                    isinstance(number, expected_type)
                    and (number > 0 or is_allowed_zero)
                ):
                    raise ValueError(
                        f"{self.model_type}: {param.name} can't be {value!r}"
                    )

    def fit(self, train: DataFrame, location: str | None = None) -> Model:
        """Fit on interactions with raw scores, save the model, and return the reloaded model.

        `location` defaults to the shared checkpoint directory. `train` is read several times, so
        pass a materialized table.
        """
        location = location or new_scratch_dir(train.sparkSession, "model").path
        with scratch_scope(train.sparkSession):
            return self._save(train, self.learn(train), location)

    @classmethod
    def fit_each(cls, variants: Sequence[Self], train: DataFrame) -> list[Model]:
        """Fit one model per hyperparameter variant, sharing computation where possible."""
        spark = train.sparkSession
        models_dir = new_scratch_dir(spark, "models").path
        with scratch_scope(spark):
            fit_results = cls.learn_each(variants, train)

            def save_variant(index: int) -> Model:
                return variants[index]._save(
                    train, fit_results[index], f"{models_dir}/{index}"
                )

            return map_concurrently(spark, save_variant, range(len(variants)))

    def derive_from(self, model: Model) -> Model | None:
        """Derive the model that `fit` would produce on the training data of `model`.

        Returns None if a refit is required. The result is saved as the next version at the
        location of `model`, which remains usable.
        """
        return None

    @abstractmethod
    def learn(self, train: DataFrame) -> FitResult:
        """Compute the model's tables."""

    @classmethod
    def learn_each(cls, variants: Sequence[Self], train: DataFrame) -> list[FitResult]:
        """Run `learn` for each variant. Override this if variants can share computation."""
        return map_concurrently(
            train.sparkSession,
            lambda variant: variant.learn(train),
            variants,
            CONCURRENT_FITS,
        )

    @abstractmethod
    def rank(self, model: Model, users: DataFrame | None, k: int) -> DataFrame:
        """Compute the top-k recommendations returned by `Model.recommend`."""

    @classmethod
    def prepare_ranking(
        cls, models: Sequence[Model], users: DataFrame
    ) -> dict[str, Any]:
        """Precompute `rank` kwargs for `users`, shared by models with the same training data."""
        return {}

    def _save(self, train: DataFrame, fit_result: FitResult, location: str) -> Model:
        user_stats = train.groupBy("user_id").agg(
            F.min("timestamp").alias("first_seen"), F.count("*").alias("history_length")
        )
        store = TableStore(train.sparkSession, location).publish(
            {
                "model_type": self.model_type,
                "config": asdict(self),
                "facts": fit_result.facts,
            },
            users=Replace(
                user_stats, measures={"longest_history": F.max("history_length")}
            ),
            **{
                name: Replace(df, measures=_build_divergence_check(df))
                for name, df in fit_result.tables.items()
            },
        )
        return Model(self, store)


def _build_divergence_check(df: DataFrame) -> dict[str, Column]:
    """Build an aggregate that flags NaN or infinite values, if `df` is a vector table."""
    if "factors" not in df.columns:
        return {}
    # NaN sorts above all numbers, so checking the min and max is sufficient.
    extremes = [F.array_min("factors"), F.array_max("factors")]
    checked_cols = [*extremes, F.col("bias")] if "bias" in df.columns else extremes
    return {"diverged": F.bool_or(~F.least(*map(is_finite, checked_cols)))}


@dataclass(frozen=True)
class Model:
    """A fitted recommender, backed by its saved tables."""

    recommender: Recommender
    store: TableStore

    @property
    def params(self) -> dict[str, Any]:
        """The model type, hyperparameters and fit metadata."""
        hyperparams = asdict(self.recommender)
        return {
            "model": self.recommender.model_type,
            **hyperparams,
            **self.store.notes["facts"],
        }

    @property
    def diverged(self) -> bool:
        """Whether training produced a NaN or infinite factor or bias."""
        return any(
            self.store.measured(table).get("diverged")
            for table in self.store.table_names
        )

    @property
    def loss_curve(self) -> DataFrame | None:
        """The per-epoch losses, or None if they were not tracked during training."""
        return self.table("loss_curve") if "loss_curve" in self.store else None

    def table(self, name: str, users: DataFrame | None = None) -> DataFrame:
        """Read one of the model's tables, optionally filtered to `users`."""
        df = self.store.read(name)
        return df if users is None else lookup_join(df, users, "user_id", "left_semi")

    def size(self, table: str) -> int:
        """Return the row count of one of the model's tables."""
        return self.store.rows_written(table)

    def recommend(
        self, users: DataFrame | None = None, k: int = DEFAULT_TOP_K, **rank_kwargs: Any
    ) -> DataFrame:
        """Return up to `k` items per distinct user as ``(user_id, rank, item_id, score)``.

        `users` defaults to all users in the training data. `rank_kwargs` is the result of
        `Recommender.prepare_ranking` for the same users.
        """
        if k < 1:
            raise ValueError("The list length k must be at least 1")
        target_users = (
            None if users is None else users.select("user_id").dropna().distinct()
        )
        recommendations = self.recommender.rank(self, target_users, k, **rank_kwargs)
        return recommendations.select("user_id", "rank", "item_id", "score")
