"""Strict numeric parsing of string columns.

Spark's casts are too lenient for dirty exports: they accept ``36d``, ``NaN``, ``0x1p3`` and
surrounding tabs. These parsers validate the format first and return null for malformed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string, with an optional sign and exponent, as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse a string of ASCII digits, with an optional sign, as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_price(coded: Column) -> Column:
    """Parse an encoded price such as ``n149.900`` by removing every ``n``, then trimming spaces."""
    return parse_decimal(F.trim(F.replace(coded, F.lit("n"), F.lit(""))))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def score_sort_key(score: Column) -> Column:
    """Return a sort key with six-decimal precision, so summation order doesn't affect ranking."""
    return F.rint(score * 1e6)
