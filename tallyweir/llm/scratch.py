"""Helpers that limit scratch disk and memory usage in corpus-scale jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyweir.session import materialize, settings, temporary_tables

_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never reread once a step is materialized, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size: Python workers are reused across steps and retain the memory used by their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Enter a context that deletes shuffle files after each step and intermediate tables on exit."""
    with temporary_tables(spark), settings(spark, _LOW_DISK_SETTINGS):
        yield


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly in a `workspace`, keeping only its materialized result.

    The operator's first argument must be its input DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with workspace(df.sparkSession):
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper
