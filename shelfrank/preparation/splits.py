"""Chronological train, validation and test splits that prevent temporal leakage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.time import timestamp_ntz_literal
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.selection import (
    compute_histogram,
    find_keys_at_positions,
    sorts_before,
)
from shelfrank.preparation.kcore import find_kcore
from shelfrank.settings import SplitSettings

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class Splits:
    """Interactions of training users with a ``split`` column, and the training item count."""

    rows: DataFrame
    catalog_size: int

    def part(self, split: str) -> DataFrame:
        """Return the interactions in the given split."""
        return self.rows.filter(F.col("split") == split).drop("split")

    @property
    def train(self) -> DataFrame:
        """The interactions in the training split."""
        return self.part("train")


def _cumulative_split_fractions(settings: SplitSettings) -> tuple[Fraction, Fraction]:
    """Return the cumulative fractions at which the train and validation splits end.

    Exact fractions avoid floating-point error: with floats, 1 - 0.2 - 0.2 != 0.6.
    """
    validation_end = 1 - Fraction(str(settings.test_share))
    return validation_end - Fraction(str(settings.validation_share)), validation_end


def split_by_time(
    interactions: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a ``split`` column, splitting at exact row counts ordered by timestamp, user and item.

    The two boundary keys are found without a global sort, and each row is labelled by comparison
    with them. `interactions` is scanned several times, so pass a materialized table.
    """
    sort_keys = interactions.select("timestamp", "user_id", "item_id")
    daily_histogram = compute_histogram(sort_keys, F.col("timestamp").cast("date"))
    row_count = sum(bucket.row_count for bucket in daily_histogram)
    split_positions = [
        int(row_count * fraction) for fraction in _cumulative_split_fractions(settings)
    ]
    boundary_keys = find_keys_at_positions(sort_keys, split_positions, daily_histogram)

    def is_before(position: int) -> Column:
        sort_cols = list(map(F.col, sort_keys.columns))
        return (
            sorts_before(sort_cols, boundary_keys[position])
            if position < row_count
            else F.lit(True)
        )

    split = (
        F.when(is_before(split_positions[0]), "train")
        .when(is_before(split_positions[1]), "val")
        .otherwise("test")
    )
    return interactions.withColumn("split", split)


def filter_to_train_users(split_df: DataFrame) -> Splits:
    """Filter all splits to users in the training split. Items are not filtered."""
    train = split_df.filter("split = 'train'")
    train_user_rows = lookup_join(
        split_df, train.select("user_id").distinct(), "user_id", "left_semi"
    )
    return Splits(train_user_rows, train.select("item_id").distinct().count())


def filter_to_kcore(
    split_df: DataFrame, settings: SplitSettings = SplitSettings()
) -> Splits:
    """Filter all splits to the users and items in the k-core of the training split.

    Validation and test rows never count towards the thresholds.
    """
    train = split_df.filter("split = 'train'")
    kcore = find_kcore(train, settings.min_user_rows, settings.min_item_rows)
    return Splits(kcore.restrict(split_df), kcore.item_count)


def compute_approx_cutoffs(
    interactions: DataFrame,
    settings: SplitSettings = SplitSettings(),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate split cutoff timestamps and the cumulative row count at each.

    Each cutoff is within ``1 / accuracy`` of its target quantile.
    """
    quantiles = [float(fraction) for fraction in _cumulative_split_fractions(settings)]
    approx_percentiles = F.percentile_approx("timestamp", quantiles, accuracy)
    cutoffs = interactions.agg(approx_percentiles).first()[0] or [None, None]

    def build_boundary_stats(name: str, cutoff_time: datetime | None) -> Column:
        cutoff = timestamp_ntz_literal(cutoff_time)
        return F.struct(
            F.lit(name).alias("boundary"),
            cutoff.alias("cutoff"),
            F.count_if(F.col("timestamp") <= cutoff).alias("rows_through"),
            F.count("*").alias("total_rows"),
        )

    boundaries = F.array(*map(build_boundary_stats, ("train_end", "val_end"), cutoffs))
    return interactions.agg(boundaries.alias("boundaries")).select(
        F.inline("boundaries")
    )
