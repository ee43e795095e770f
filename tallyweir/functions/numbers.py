"""Numeric parsing and rounding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    regexp_extract,
    rint,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

_DECIMAL_PATTERN = (
    r"(?i)\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity) *+\z"
)
_INTEGER_PART_PATTERN = r"\A *+([+-]?\d++)(?:\.\d*+)? *+\z"


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity, ignoring surrounding spaces. Return null for any other text.

    A plain Spark cast would also accept Java literals such as `470f` and `0x1p3`.
    """
    # A signed lowercase NaN is the only input that matches the pattern but fails the cast.
    return when(
        text.rlike(_DECIMAL_PATTERN),
        coalesce(text.try_cast("double"), lit(float("nan"))),
    )


def parse_whole_part(text: Column) -> Column:
    """Parse the integer part of a decimal string (`3.7` gives 3). Return null on invalid input or overflow."""
    return regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast("int")


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def round_exact(value: Column, places: int = 2) -> Column:
    """Round the exact binary value of a double, ties to even: 2.675 gives 2.67, 0.125 gives 0.12.

    Spark's `round` and `bround` use the decimal string representation instead, and give 2.68. Scaling
    can only change the result when the product is an exact tie. In that case Dekker's split recovers
    the multiplication's rounding error, whose sign determines the rounding direction.
    """
    if not 0 <= places <= 11:
        raise ValueError("places must be between 0 and 11")
    scale = 10.0**places
    scaled = value * scale
    split = value * (2.0**27 + 1)
    high = split - (split - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled))
    return when(F.abs(scaled) < 2.0**53, rounded / scale).otherwise(value)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from one string literal, so it stays a single plan node at any length."""
    return F.split(lit(",".join(str(int(value)) for value in values)), ",").cast(
        "array<bigint>"
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample from [0, 1) determined only by `seed` and `keys`. Strings are treated as literals.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    hash_value = xxhash64(lit(seed).cast("bigint"), *[lit(key) for key in keys])
    return shiftrightunsigned(hash_value, 11) / 2.0**53
