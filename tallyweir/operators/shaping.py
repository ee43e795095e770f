"""Helpers that control the query plan and partitioning without changing the data."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

# Minimum number of rows that justifies the overhead of a separate task.
_MIN_TASK_ROWS = 10_000


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column that downstream filters read instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    predicate, which would parse the same JSON or CSV text repeatedly. Wrapping the expression in a
    generator blocks this predicate pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Scans over a few megabytes per core are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def rows_per_core(df: DataFrame) -> int:
    """Return the number of rows to write per file so that all cores can read the output in parallel."""
    return max(
        math.ceil(df.count() / df.sparkSession.sparkContext.defaultParallelism),
        _MIN_TASK_ROWS,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
