"""Multi-column predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any column is null. Unlike `dropna`, the negated predicate is pushed down to Parquet scans."""
    return any_of(col(name).isNull() for name in columns)
