"""Validate a table against a data contract and quarantine its invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.quality.contracts import DataContract
from shelfrank.sources.store import Replace, TableStore


def validate(
    df: DataFrame, contract: DataContract, location: str, strict: bool = False
) -> DataFrame:
    """Write each row to either ``valid`` or ``quarantine``, and return the violations per rule.

    With `strict`, any violation raises an error and nothing is written.
    """
    if strict:
        contract.enforce(df)
    store = TableStore(df.sparkSession, location).publish(
        valid=Replace(contract.valid(df)), quarantine=Replace(contract.quarantined(df))
    )
    # The quarantine table holds every violation, so the report avoids rescanning the full input.
    rows_checked = store.rows_written("valid") + store.rows_written("quarantine")
    report = contract.report(store.read("quarantine"))
    return report.withColumn("rows_checked", F.lit(rows_checked).cast("long"))
