"""Hot key detection and salting for skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyweir.functions.numbers import long_array
from tallyweir.session import get_shuffle_partition_count

HOT_ROWS_SETTING = "spark.tallyweir.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
_BUCKETS_PER_TASK = 64
_MAX_BUCKETS = 65_536


def compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key (usually 1), or None if there are no hot keys.

    Rows are counted per hash bucket rather than per key, so this pass shuffles and collects at most
    65,536 counts at any scale. A bucket is hot when it exceeds the median row count by more than the
    target rows per task. Other keys in a hot bucket are salted too, which adds a little overhead
    but does not affect results.
    """
    bucket_counts = df.groupBy(key_bucket(df.sparkSession, keys)).count().collect()
    return salt_counts_from_buckets(df.sparkSession, keys, dict(bucket_counts))


def _bucket_count(spark: SparkSession) -> int:
    return min(_BUCKETS_PER_TASK * get_shuffle_partition_count(spark), _MAX_BUCKETS)


def key_bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the hash bucket expression that `compute_salt_counts` groups by."""
    return pmod(xxhash64(*keys), lit(_bucket_count(spark))).cast("int")


def salt_counts_from_buckets(
    spark: SparkSession, keys: Sequence[str], bucket_counts: Mapping[int, int]
) -> Column | None:
    """Compute salt counts as in `compute_salt_counts`, using precomputed row counts per `key_bucket`."""
    num_partitions = get_shuffle_partition_count(spark)
    bucket = key_bucket(spark, keys)
    row_counts = np.zeros(_bucket_count(spark))
    row_counts[list(bucket_counts)] = list(bucket_counts.values())
    rows_per_salt = max(
        int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))),
        row_counts.sum() / num_partitions / 2,
        1,
    )
    salt_counts = np.maximum(
        np.ceil((row_counts - np.median(row_counts)) / rows_per_salt), 1
    )
    return get(long_array(salt_counts), bucket) if salt_counts.max() > 1 else None


def with_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    """Add a `_salt` column with values from 0 to `salt_count - 1`."""
    # Hashing the partition id spreads even identical rows, and a retried task produces the same salts.
    return df.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *df.columns), salt_count)
    )


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, salting hot keys to spread them across several partitions."""
    salt_count = compute_salt_counts(df, keys)
    if salt_count is None:
        return df.hint("rebalance", *keys)
    return with_salt(df, salt_count).hint("rebalance", *keys, "_salt").drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_count: Column | None,
    how: str,
) -> DataFrame:
    """Salt `df` using the result of `compute_salt_counts` and join it to `lookup_df`, replicated per salt."""
    if salt_count is None:
        return df.join(lookup_df, list(join_keys), how)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        with_salt(df, salt_count)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )
