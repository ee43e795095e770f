"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, spark_partition_id, when, xxhash64

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14
_MERGE_SALT_BUCKETS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def merge_salt() -> Column:
    """Return a salt key for a partial sketch merge, so no single task receives a sketch from every partition."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("_merge_group")
