"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.operators.frames import create_local_df
from shelfrank.quality.contracts import INTERACTIONS_CONTRACT
from shelfrank.sources import files

START_TIME = datetime(2024, 1, 1)
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def get_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day_timestamp(day_offset: float) -> datetime:
    return START_TIME + timedelta(days=day_offset)


def day_epoch_ms(day_offset: float) -> int:
    """Return `day_timestamp(day_offset)` as epoch milliseconds."""
    return (day_timestamp(day_offset) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def make_interactions(
    spark: SparkSession, triples: Iterable[Sequence[int]]
) -> DataFrame:
    """Build one interaction per day from ``(user, item, score)``, with ``abs(item)`` as its value."""
    rows = [
        (u, i, score, float(abs(i)), day_timestamp(n))
        for n, (u, i, score) in enumerate(triples)
    ]
    return create_local_df(spark, rows, INTERACTIONS_CONTRACT.schema)


def append_parquet_file(
    data_dir: Path, table: str, rows: Iterable[Sequence[Any]], schema: str
) -> None:
    """Append the rows to a source table as a new Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), table_dir / file_name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(location: Path | str, after_commit: bool = False) -> Iterator[None]:
    """Simulate a killed job by interrupting the block at its first commit to `location`."""
    original_create_text = files.create_text

    def create_text_or_raise(spark: SparkSession, path: str, text: str) -> None:
        is_target_path = path.startswith(str(location))
        if after_commit or not is_target_path:
            original_create_text(spark, path, text)
        if is_target_path:
            raise InterruptedError("stopped by the test")

    with patch.object(files, "create_text", create_text_or_raise):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def collect_ranked_lists(ranked_df: DataFrame) -> dict[int, list[int]]:
    """Return each user's items in rank order, asserting that ranks are consecutive from 1."""
    items_by_user: dict[int, list[int]] = {}
    for user, rank, item in rows_of(ranked_df.select("user_id", "rank", "item_id")):
        items_by_user.setdefault(user, []).append(item)
        assert rank == len(items_by_user[user])
    return items_by_user


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def _sort_key(row: Sequence[Any]) -> tuple:
    """Sort by non-float values first so that floating-point error can't change the order."""
    non_float_keys = [(v is None, v) for v in row if not isinstance(v, float)]
    return (
        [isinstance(v, float) for v in row],
        non_float_keys,
        [v for v in row if isinstance(v, float)],
    )


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = connection.execute(f"DESCRIBE ({sql})").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in expected_schema
    ]
    assert_same_rows(df.collect(), expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
