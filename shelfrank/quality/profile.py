"""Data profiling with exact null, distinct value and duplicate row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column in a single scan.

    ``distinct_values`` excludes nulls. ``total_chars`` is the total length of the values in a
    string column, and null for other types.
    """

    def build_stats_struct(col_name: str, data_type: str) -> Column:
        total_chars = F.coalesce(F.sum(F.length(col_name)), F.lit(0))
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(col_name)).alias("null_count"),
            F.count_distinct(col_name).alias("distinct_values"),
            (total_chars if data_type == "string" else F.lit(None))
            .cast("long")
            .alias("total_chars"),
        )

    column_stats = F.array(
        *(build_stats_struct(col_name, data_type) for col_name, data_type in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count (null counts as a value) and uniqueness."""
    distinct_count = F.col("distinct_values") + (F.col("null_count") > 0).cast("long")
    return compute_column_stats(df).select(
        "column_name",
        "row_count",
        "null_count",
        distinct_count.alias("distinct_values"),
        (distinct_count == F.col("row_count")).alias("is_unique"),
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count rows, columns and duplicate rows (occurrences after the first)."""
    row_count = F.coalesce(F.sum("copies"), F.lit(0))
    return count_row_occurrences(df).agg(
        row_count.alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        (row_count - F.count("*")).alias("duplicate_rows"),
    )
