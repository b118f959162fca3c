"""DataFrame helpers for running the text operators' Arrow kernels and joining results back."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.kernels.text import BATCH_BYTES, to_binary_array, limit_batch_bytes

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Maximum row count for broadcasting a table of a few fixed-width columns (tens of megabytes).
BROADCAST_ROWS = 1_000_000

# Computed keys and keys read from storage share this type, so joining them needs no extra shuffle.
ROW_KEY_TYPE = "struct<unnumbered: boolean, id: long, digest: long>"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_NUM_SEGMENTS = 128
_FAN_IN = 256


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(sanitized_text()).alias("digest"),
    ).cast(ROW_KEY_TYPE)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as text, modulo `num_folds`, is `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table with a small row count. Larger tables are shuffled."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Batches], Iterator[Columns | pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `kernel` once per non-empty partition. It must yield the columns of `schema` by name."""
    _limit_arrow_batch_size(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(batches: Batches) -> Batches:
        for first_batch in batches:
            for columns in kernel(chain([first_batch], batches)):
                yield _to_record_batch(columns, fields)

    return rows.mapInArrow(run_kernel, schema)


def with_kernel_columns(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns of `schema`, which `kernel` computes row by row from batches of `inputs`.

    `inputs` defaults to the sanitised text. Only the inputs leave the JVM, and there is no shuffle.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, structs):
            for sub_batch in (
                limit_batch_bytes([batch]) if "text" in batch.schema.names else [batch]
            ):
                yield _to_record_batch(kernel(sub_batch), fields).to_struct_array()

    result_col = unique_column_name(rows, "_result")
    udf_result = F.arrow_udf(run_kernel, schema)(
        F.struct(*(inputs or [sanitized_text()]))
    )
    new_columns = {name: F.col(result_col)[name] for name in fields.names}
    return (
        rows.withColumn(result_col, udf_result)
        .withColumns(new_columns)
        .drop(result_col)
    )


def tree_sum(
    rows: DataFrame, kernel: Callable[[Batches], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum the arrays of a fixed `shape` that `kernel` returns, one per partition.

    The arrays are split into segments and summed in a two-level tree aggregation, so the driver
    collects only one array regardless of the number of partitions.
    """

    def emit_segments(batches: Batches) -> Iterator[Columns]:
        values = kernel(batches).astype(np.float64).ravel()
        starts = np.arange(0, len(values), -(-len(values) // _NUM_SEGMENTS))
        yield {
            "start": starts,
            "team": np.full(len(starts), TaskContext.get().partitionId() // _FAN_IN),
            "values": to_binary_array(
                values, values.itemsize * np.append(starts, len(values))
            ),
        }

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(segment.as_buffer()) for segment in batch["values"]
            )
        yield batch.slice(0, 1).set_column(2, "values", pa.array([total.tobytes()]))

    schema = "start long, team int, values binary"
    partial_sums_df = (
        map_batches(rows, emit_segments, schema)
        .groupBy("start", "team")
        .applyInArrow(sum_segments, schema)
    )
    result = np.zeros(shape)
    for start, _, values in (
        partial_sums_df.groupBy("start").applyInArrow(sum_segments, schema).collect()
    ):
        result.reshape(-1)[start : start + len(values) // result.itemsize] = (
            np.frombuffer(values)
        )
    return result


def _to_record_batch(
    columns: Columns | pa.RecordBatch, fields: pa.Schema
) -> pa.RecordBatch:
    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in fields], fields
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the kernels' batch size, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
