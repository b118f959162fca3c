"""Read and write CSV files with a header and an explicit schema, preserving strings exactly."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank.sources import files
from shelfrank.sources.shop import EXPORT_SCHEMAS, ShopSource

# RFC 4180: quotes are escaped by doubling, and backslashes and spaces are literal characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


class RowCountError(ValueError):
    """Raised when the number of rows read back differs from the number written."""


def write_csv(df: DataFrame, path: str) -> int:
    """Write `df` to a new directory, one file per task, and return the number of rows written."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("row_count"))
    observed_df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)
    return observation.get["row_count"]


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read the columns in `schema`, matched by name, from a CSV file or directory.

    A missing file or column raises immediately, while a value of the wrong type fails the first
    job that reads it. Extra columns are ignored. Disable `multiline` when no value can contain a
    line break: only then can Spark split a large file across tasks.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The source file is missing: {path}")
    declared_schema = StructType.fromDDL(schema)
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    missing_cols = [name for name in declared_schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")

    options = {**_CSV_OPTIONS, "multiLine": multiline}
    if multiline:
        options["lineSep"] = _detect_line_separator(spark, path, header)
    file_schema = StructType(
        [
            (
                declared_schema[n]
                if n in declared_schema.names
                else StructField(n, StringType())
            )
            for n in header
        ]
    )
    reader = spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
    return reader.schema(file_schema).csv(path).select(*declared_schema.names)


def _detect_line_separator(spark: SparkSession, path: str, header: list[str]) -> str:
    """Detect the line separator from the header lines.

    Without an explicit separator, the CSV parser normalizes line breaks inside values.
    """
    line = F.col("value")
    header_lines = spark.read.text(path, lineSep="\n").filter(
        line.contains(header[-1])
        & (F.translate(line, '\ufeff"\r', "") == ",".join(header))
    )
    crlf_flags = {
        row[0] for row in header_lines.select(line.endswith("\r")).distinct().collect()
    }
    if len(crlf_flags) > 1:
        raise ValueError(
            f"Some files of {path} end their lines with CR LF and others with LF"
        )
    return "\r\n" if True in crlf_flags else "\n"


def check_row_count(dataset_name: str, rows_written: int, rows_read: int) -> None:
    """Raise `RowCountError` if the written and read row counts differ."""
    if rows_written != rows_read:
        raise RowCountError(
            f"{dataset_name}: {rows_written} rows were written, but {rows_read} were read"
        )


@dataclass(frozen=True)
class CsvShopSource(ShopSource):
    """A directory containing the shop's four exports as ``<name>.csv``; see `read_csv`.

    Exports listed in `single_line` have no line breaks in their values, so Spark can split their
    files across tasks.
    """

    single_line: Collection[str] = ()

    def path(self, name: str) -> str:
        """Return the CSV path for the named export."""
        return f"{str(self.folder).rstrip('/')}/{name}.csv"

    def table(self, name: str) -> DataFrame:
        """Read the named export with its declared schema."""
        return read_csv(
            self.spark,
            self.path(name),
            EXPORT_SCHEMAS[name],
            name not in self.single_line,
        )
