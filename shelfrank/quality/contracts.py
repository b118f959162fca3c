"""Data contracts: a table's required schema and row-level validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.events import is_known_event
from shelfrank.functions.time import is_valid_event_time


class ContractError(ValueError):
    """Raised on a missing column, a type mismatch or a rule violation."""


@dataclass(frozen=True)
class DataContract:
    """A required schema and a set of named validation rules.

    `rules` returns a mapping from rule name to a condition that is true for violating rows.
    Methods that take a DataFrame validate its schema before reading any rows. Extra columns are
    allowed and passed through.
    """

    name: str
    schema: str
    rules: Callable[[], dict[str, Column]]

    def check_columns(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise `ContractError` on a missing column or type mismatch."""
        actual_types = dict(df.dtypes)
        schema_errors = [
            f"{field.name} must be {expected_type} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(self.schema)
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if schema_errors:
            raise ContractError(f"Invalid {self.name}: {'; '.join(schema_errors)}")
        return df

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true where a row violates any rule."""
        return F.coalesce(reduce(or_, self.rules().values()), F.lit(False))

    def reasons(self) -> Column:
        """Return an array column with the names of the rules each row violates."""
        violated_rules = [
            F.when(is_violated, name) for name, is_violated in self.rules().items()
        ]
        return F.array_compact(F.array(*violated_rules))

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass all rules."""
        return self.check_columns(df).filter(~self.is_broken())

    def quarantined(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, with the violated rules listed in ``reasons``."""
        invalid_df = self.check_columns(df).filter(self.is_broken())
        return invalid_df.withColumn("reasons", self.reasons())

    def report(self, df: DataFrame) -> DataFrame:
        """Return ``(rule, violations, rows_checked, passed)`` per rule and overall (``any``)."""
        rules = {**self.rules(), "any": self.is_broken()}
        counts = self.check_columns(df).agg(
            F.count("*").alias("rows_checked"),
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            ),
        )
        return counts.unpivot("rows_checked", list(rules), "rule", "violations").select(
            "rule",
            "violations",
            "rows_checked",
            (F.col("violations") == 0).alias("passed"),
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Validate `df` eagerly, raising `ContractError` with a violation count per failed rule."""
        failed_rules = self.report(df).filter("NOT passed AND rule != 'any'").collect()
        if failed_rules:
            summary = ", ".join(
                f"{row.rule} in {row.violations} rows" for row in failed_rules
            )
            raise ContractError(f"Invalid {self.name}: {summary}")
        return df

    def guard(self, df: DataFrame) -> DataFrame:
        """Validate rows lazily, so that an invalid row fails the downstream write.

        Unlike `enforce`, this does not trigger an extra scan.
        """
        first_col = self.check_columns(df).columns[0]
        violated_rules = [
            F.when(is_violated, name) for name, is_violated in self.rules().items()
        ]
        error_expr = F.raise_error(
            F.concat_ws(" ", F.lit(f"Invalid {self.name}:"), *violated_rules)
        )
        return df.withColumn(
            first_col, F.when(self.is_broken(), error_expr).otherwise(F.col(first_col))
        )


def _not_null_rules(*columns: str) -> dict[str, Column]:
    return {f"{column}_null": F.isnull(column) for column in columns}


RAW_EVENTS_CONTRACT = DataContract(
    "raw events",
    "timestamp bigint, visitorid bigint, event string, itemid bigint",
    lambda: {
        **_not_null_rules("visitorid", "itemid", "event", "timestamp"),
        "event_unknown": ~is_known_event(F.col("event")),
        "timestamp_range": ~is_valid_event_time(F.col("timestamp")),
    },
)

CONSOLIDATED_EVENTS_CONTRACT = DataContract(
    "consolidated events",
    "user_id bigint, item_id bigint, event string, value double, timestamp timestamp_ntz",
    lambda: {
        **_not_null_rules("user_id", "item_id", "event", "value", "timestamp"),
        "event_unknown": ~is_known_event(F.col("event")),
        "value_negative": F.col("value") < 0,
    },
)

INTERACTIONS_CONTRACT = DataContract(
    "interactions",
    "user_id bigint, item_id bigint, score bigint, value double, timestamp timestamp_ntz",
    lambda: {
        **_not_null_rules("user_id", "item_id", "score", "timestamp"),
        "score_not_positive": F.col("score") <= 0,
        "value_negative": F.col("value") < 0,
    },
)

REQUESTS_CONTRACT = DataContract(
    "recommendation requests",
    "user_id bigint, k int",
    lambda: {**_not_null_rules("user_id"), "k_not_positive": F.col("k") < 1},
)
