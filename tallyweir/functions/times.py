"""Helpers for timezone-naive ISO timestamps. They assume a UTC session; see `session.set_utc_timezone`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d++)?\z"
)


def parse_time(text: Column) -> Column:
    """Parse a `YYYY-MM-DD[T ]HH:MM:SS` timestamp with optional fractional seconds. Return null if invalid.

    Fractions are truncated to microseconds. A plain Spark cast would also accept bare dates and time zones.
    """
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_seconds(timestamp: Column) -> Column:
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss")


def format_iso_microseconds(timestamp: Column) -> Column:
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def to_epoch_minute(timestamp: Column) -> Column:
    """Convert a minute-aligned timestamp to minutes since the Unix epoch."""
    return (unix_seconds(timestamp) / 60).cast("bigint")


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp. Inverse of `to_epoch_minute`."""
    return timestamp_seconds(epoch_minute * 60)


def microseconds_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
