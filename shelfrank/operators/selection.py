"""Exact order statistics without sorting or shuffling the rows.

To find the row at a position, build a histogram of the sort key with a few thousand buckets, keep
the bucket that contains the position, and recurse into it. Each step takes one scan for all
positions and shuffles only the bucket counts. Once the selected buckets hold a small fraction of
the rows, they are staged and later steps scan the staged copy. Spark's built-in ``percentile``
would gather every distinct value in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.time import timestamp_ntz_literal, to_micros
from shelfrank.sources.scratch import scratch_scope, stage

_BUCKET_BITS = 11
# Approximate limit on the rows (bucket counts or keys) collected per position in each step.
_STEP_ROWS = 1 << _BUCKET_BITS
# Staging up to this fraction of the keys is cheaper than another full scan.
_COPY_FRACTION = 0.1

Value = int | float | datetime
Key = tuple[Value, ...]


class KeyRange(NamedTuple):
    """A row count with the minimum and maximum of those rows' leading key column."""

    row_count: int
    low: Value | None
    high: Value | None


def compute_histogram(keys_df: DataFrame, bucket: Column) -> list[KeyRange]:
    """Return each `bucket`'s key range, in order. Buckets must be ranges of the first column."""
    leading_col = keys_df.columns[0]
    bucket_stats_df = keys_df.groupBy(bucket).agg(
        F.count("*"), F.min(leading_col), F.max(leading_col)
    )
    return [KeyRange(*row[1:]) for row in sorted(bucket_stats_df.collect())]


def find_keys_at_positions(
    keys_df: DataFrame, positions: Iterable[int], histogram: Sequence[KeyRange]
) -> dict[int, Key]:
    """Return the rows at the given zero-based positions, as if `keys_df` were sorted by all columns.

    Columns must hold finite numbers or timestamps, with no nulls. `histogram` is any
    `compute_histogram` result for the keys, even a single bucket. Out-of-range positions are omitted.
    """
    positions, start = set(positions), 0
    # Ranges are searched together. Rows tied on the leading value may need a separate search.
    selected_ranges = []
    range_offsets = {}
    searches = []
    for key_range in histogram:
        offsets = {
            p: p - start for p in positions if 0 <= p - start < key_range.row_count
        }
        if offsets and _is_tie(keys_df, key_range):
            searches.append((offsets, [key_range]))
        elif offsets:
            range_offsets |= {
                p: _total_row_count(selected_ranges) + offset
                for p, offset in offsets.items()
            }
            selected_ranges.append(key_range)
        start += key_range.row_count
    if selected_ranges:
        searches.append((range_offsets, selected_ranges))

    def run_search(search: tuple[dict[int, int], list[KeyRange]]) -> dict[int, Key]:
        search_offsets, search_ranges = search
        keys_by_offset = _find_keys_in_ranges(
            keys_df,
            list(search_offsets.values()),
            search_ranges,
            _total_row_count(histogram),
        )
        return {
            position: keys_by_offset[offset]
            for position, offset in search_offsets.items()
        }

    results = map_concurrently(keys_df.sparkSession, run_search, searches)
    return {position: key for result in results for position, key in result.items()}


def _total_row_count(key_ranges: Sequence[KeyRange]) -> int:
    return sum(key_range.row_count for key_range in key_ranges)


def _is_tie(keys_df: DataFrame, key_range: KeyRange) -> bool:
    """Check if a range has a single leading value that is the whole key or too common to collect."""
    return key_range.low == key_range.high and (
        len(keys_df.columns) == 1 or key_range.row_count > _STEP_ROWS
    )


def _find_keys_in_ranges(
    keys_df: DataFrame,
    positions: list[int],
    key_ranges: Sequence[KeyRange],
    key_count: int,
) -> dict[int, Key]:
    """Like `find_keys_at_positions`, counting only rows in `key_ranges` (ranges or a single tie)."""
    leading_col, *other_cols = keys_df.columns
    is_tie = _is_tie(keys_df, key_ranges[0])
    min_value = key_ranges[0].low
    if is_tie and not other_cols:
        return dict.fromkeys(positions, (min_value,))

    range_filters = [
        F.col(leading_col).between(_to_literal(low), _to_literal(high))
        for _, low, high in key_ranges
    ]
    filtered_df = keys_df.filter(reduce(or_, range_filters))
    if all(key_range.row_count <= _STEP_ROWS for key_range in key_ranges):
        sorted_keys = sorted(map(tuple, filtered_df.collect()))
        return {position: sorted_keys[position] for position in positions}

    with scratch_scope(keys_df.sparkSession):
        if _total_row_count(key_ranges) <= _COPY_FRACTION * key_count:
            filtered_df = stage(filtered_df).rows
        if is_tie:
            tie_breakers_df = filtered_df.drop(leading_col)
            key_suffixes = find_keys_at_positions(
                tie_breakers_df,
                positions,
                compute_histogram(tie_breakers_df, F.lit(True)),
            )
            return {
                position: (min_value, *suffix)
                for position, suffix in key_suffixes.items()
            }
        buckets = [
            F.when(
                in_range,
                F.struct(
                    F.lit(range_index),
                    _bucket_index(F.col(leading_col), low, high).cast("long"),
                ),
            )
            for range_index, (in_range, (_, low, high)) in enumerate(
                zip(range_filters, key_ranges, strict=True)
            )
        ]
        return find_keys_at_positions(
            filtered_df, positions, compute_histogram(filtered_df, F.coalesce(*buckets))
        )


def _to_literal(value: Value) -> Column:
    return timestamp_ntz_literal(value) if isinstance(value, datetime) else F.lit(value)


def _bucket_index(key: Column, low: Value, high: Value) -> Column:
    """Return a bucket index that is non-decreasing in `key` and separates `low` from `high`."""
    if low == high:
        return F.lit(0)
    if isinstance(low, datetime):
        return _bucket_index(to_micros(key), 0, (high - low) // datetime.resolution)
    if isinstance(low, int):
        return F.shiftright(key, max(0, (high - low).bit_length() - _BUCKET_BITS))
    scale = max(abs(low), abs(high))
    return F.floor(
        (key / scale - low / scale) / (high / scale - low / scale) * _STEP_ROWS
    )


def sorts_before(columns: Sequence[Column], key: Key) -> Column:
    """Return a condition that is true where `columns` precede `key` in lexicographic order."""
    leading_value = _to_literal(key[0])
    if len(columns) == 1:
        return columns[0] < leading_value
    return (columns[0] < leading_value) | (
        (columns[0] == leading_value) & sorts_before(columns[1:], key[1:])
    )


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[float], key_range: KeyRange
) -> list[float | None]:
    """Return quantiles of a one-column table, linearly interpolated at position ``(n - 1) * p``."""
    if key_range.row_count == 0:
        return [None] * len(probabilities)
    last_index = key_range.row_count - 1
    fractional_positions = [
        divmod(last_index * Fraction(str(p)), 1) for p in probabilities
    ]
    positions = [
        lower + offset
        for lower, fraction in fractional_positions
        for offset in range(2 if fraction else 1)
    ]
    order_stats = {
        position: key[0]
        for position, key in find_keys_at_positions(
            values, positions, [key_range]
        ).items()
    }
    return [
        (
            order_stats[lower]
            + (order_stats[lower + 1] - order_stats[lower]) * float(fraction)
            if fraction
            else order_stats[lower]
        )
        for lower, fraction in fractional_positions
    ]
