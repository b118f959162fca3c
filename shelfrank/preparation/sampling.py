"""Deterministic holdout and negative sampling for training.

Every sample is derived from a hash of the seed and the row's IDs. Results are therefore independent
of row order and partitioning, and a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import with_row_number
from shelfrank.operators.selection import KeyRange, find_keys_at_positions, sorts_before
from shelfrank.preparation.interactions import USER_ITEM_KEY
from shelfrank.settings import SEED
from shelfrank.sources.scratch import stage

MAX_RESAMPLE_ATTEMPTS = 10
_SAMPLE_KEY_COLUMNS = ("user_id", "positive_item_id", "draw")


def with_holdout_role(
    train: DataFrame, holdout_fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Add ``role``: ``holdout`` for an exact, uniformly sampled fraction of rows, else ``fit``."""
    row_hash = F.xxhash64(F.lit(seed), F.lit("holdout"), *USER_ITEM_KEY)
    row_count = train.count()
    fit_count = int(row_count * (1 - Fraction(str(holdout_fraction))))
    if fit_count >= row_count:
        return train.withColumn("role", F.lit("fit"))

    sort_keys = train.select(row_hash.alias("lot"), *USER_ITEM_KEY)
    first_holdout_key = find_keys_at_positions(
        sort_keys, [fit_count], [KeyRange(row_count, -(2**63), 2**63 - 1)]
    )[fit_count]
    is_fit = sorts_before([row_hash, *map(F.col, USER_ITEM_KEY)], first_holdout_key)
    return train.withColumn("role", F.when(is_fit, "fit").otherwise("holdout"))


def add_negative_samples(
    train: DataFrame,
    num_negatives: int = 4,
    seed: int = SEED,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each training pair (draw 0, label 1) plus `num_negatives` negative samples (label 0).

    Negatives are sampled uniformly. Items the user has already seen are resampled up to
    `MAX_RESAMPLE_ATTEMPTS` times, and the final attempt is kept even if seen. `passthrough_cols`
    are copied from each training pair to all of its examples.
    """
    catalog = with_row_number(train.select("item_id").distinct(), ["item_id"], "number")
    catalog_size = max(catalog.count(), 1)
    seen_pairs = train.select(*USER_ITEM_KEY, F.lit(True).alias("seen"))
    example_cols = [*_SAMPLE_KEY_COLUMNS, *passthrough_cols]

    def sample_items(attempts: DataFrame) -> DataFrame:
        item_number = (
            F.pmod(
                F.xxhash64(F.lit(seed), *_SAMPLE_KEY_COLUMNS, "attempt"),
                F.lit(catalog_size),
            )
            + 1
        )
        sampled = lookup_join(
            attempts.withColumn("number", item_number), catalog, "number", "left"
        )
        return sampled.join(seen_pairs, list(USER_ITEM_KEY), "left")

    positives = train.select(
        "user_id", F.col("item_id").alias("positive_item_id"), *passthrough_cols
    )
    draws = positives.withColumns(
        {"draw": _explode_sequence(num_negatives), "attempt": F.lit(0)}
    )
    initial_samples = stage(
        sample_items(draws).select(*example_cols, "item_id", "seen")
    ).rows

    # Few initial samples are rejected, so generate all retries at once and keep the first valid one.
    resampled = (
        sample_items(
            initial_samples.filter("seen").select(
                *example_cols, _explode_sequence(MAX_RESAMPLE_ATTEMPTS).alias("attempt")
            )
        )
        .filter(F.isnull("seen") | (F.col("attempt") == MAX_RESAMPLE_ATTEMPTS))
        .groupBy(*example_cols)
        .agg(F.min_by("item_id", "attempt").alias("item_id"))
    )
    return (
        positives.withColumns({"draw": F.lit(0), "item_id": F.col("positive_item_id")})
        .unionByName(initial_samples.filter("seen IS NULL").drop("seen"))
        .unionByName(resampled)
        .withColumn("label", (F.col("draw") == 0).cast("int"))
    )


def _explode_sequence(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(stop), F.lit(1)))
