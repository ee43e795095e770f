"""Assign consecutive row numbers in sort order without moving a table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallyweir.functions.numbers import long_array
from tallyweir.operators.lookup import LookupTable
from tallyweir.session import materialize

# Number of low bits in which `monotonically_increasing_id` stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_index(
    df: DataFrame, order_by: Sequence[str], index_col: str = "index"
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`; tied rows get consecutive indices.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the per-partition
    row counts are collected, to compute each partition's starting offset.
    """
    # Break ties by source partition so that many rows with equal sort keys can still span several partitions.
    ranged_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    sorted_df = materialize(
        ranged_df.sortWithinPartitions(*order_by).select(
            *df.columns, monotonically_increasing_id().alias("_place")
        )
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    start_offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    row_offset = col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        index_col, get(long_array(start_offsets), partition_id) + row_offset
    ).drop("_place")


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `group_index`, the dense rank of the non-null `keys`, and `position` within the group, both zero-based."""
    indexed_df = with_index(df, [*keys, *order_by], "_index")
    groups_df = with_index(
        indexed_df.groupBy(*keys).agg(F.min("_index").alias("_start")),
        keys,
        "group_index",
    )
    joined_df = LookupTable(groups_df, keys, stored=True).join(indexed_df, "inner")
    return joined_df.withColumn("position", col("_index") - col("_start")).drop(
        "_index", "_start"
    )
