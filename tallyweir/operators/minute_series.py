"""Per-minute time series: totals, gap detection, gap filling and moving means.

All window functions run after aggregation to one row per key and minute. This bounds each key's
partition at 1,440 rows per day, however skewed the raw data is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_trunc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyweir.functions.numbers import nan_to_null
from tallyweir.functions.times import from_epoch_minute, to_epoch_minute
from tallyweir.session import get_shuffle_partition_count

# Long gaps are split into one-day chunks so that tasks can fill them in parallel.
_CHUNK_MINUTES = 1440


def value_totals(value: Column) -> list[Column]:
    """Return the aggregates `n_rows`, `n_values` and `total`. The last two ignore null and NaN values.

    Unlike means, these partial aggregates can be merged.
    """
    value = nan_to_null(value)
    return [
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        F.sum(value).alias("total"),
    ]


def aggregate_by_minute(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Compute `value_totals` for each key and `minute` that has data."""
    return df.groupBy(*keys, date_trunc("minute", time_col).alias("minute")).agg(
        *value_totals(col(value_col))
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial `aggregate_by_minute` results by key and minute."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_values", "total")]
    return totals.groupBy(*keys, "minute").agg(*sums)


def mean_from_totals() -> Column:
    """Return the mean as `total / n_values`, or null if there are no values."""
    return try_divide("total", "n_values")


def _with_interval_bounds(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_at`, the row's epoch minute, and `_until`, the last minute before the key's next row."""
    next_minute = lead("_at").over(Window.partitionBy(*keys).orderBy("_at"))
    epoch_minute_df = series.withColumn("_at", to_epoch_minute(col("minute")))
    return epoch_minute_df.withColumn("_until", coalesce(next_minute - 1, col("_at")))


def _explode_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    start: Column,
    length: int,
) -> DataFrame:
    """Explode each interval into up to `length` minutes from `start`. Values are null except at the original minute."""
    minutes = sequence(start, least(start + (length - 1), col("_until")))
    return df.withColumn("_number", explode(minutes)).select(
        *keys,
        from_epoch_minute(col("_number")).alias("minute"),
        *[
            when(col("_number") == col("_at"), col(name)).alias(name)
            for name in value_cols
        ],
    )


def fill_missing_minutes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every missing minute between a key's first and last minute.

    The result is sorted by key and minute. Sorting happens before the minutes are exploded, so the added
    rows are never shuffled, and a multi-year gap is distributed across tasks.
    """
    value_cols = [name for name in series.columns if name not in (*keys, "minute")]
    chunks_df = (
        _with_interval_bounds(series, keys)
        .withColumn("_start", explode(sequence("_at", "_until", lit(_CHUNK_MINUTES))))
        .repartitionByRange(
            get_shuffle_partition_count(series.sparkSession), *keys, "_start"
        )
        .sortWithinPartitions(*keys, "_start")
    )
    return _explode_intervals(
        chunks_df, keys, value_cols, col("_start"), _CHUNK_MINUTES
    )


def build_daily_intervals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per `day` in each key's date range, with that day's sorted intervals in `stretches`.

    An interval spans epoch minutes `first` to `last`. Its values apply to its first minute, and are null
    if it only continues a gap. Row size is independent of gap length, and days are distributed across tasks.
    """
    value_cols = [name for name in series.columns if name not in (*keys, "minute")]
    days = sequence(
        floor(col("_at") / _CHUNK_MINUTES), floor(col("_until") / _CHUNK_MINUTES)
    )
    first_minute = greatest("_at", col("day") * _CHUNK_MINUTES)
    interval = struct(
        first_minute.alias("first"),
        least("_until", (col("day") + 1) * _CHUNK_MINUTES - 1).alias("last"),
        *[
            when(first_minute == col("_at"), col(name)).alias(name)
            for name in value_cols
        ],
    )
    by_day = _with_interval_bounds(series, keys).withColumn("day", explode(days))
    by_day = by_day.repartition(
        get_shuffle_partition_count(series.sparkSession), *keys, "day"
    ).groupBy(*keys, "day")
    daily_df = by_day.agg(sort_array(collect_list(interval)).alias("stretches"))
    return daily_df.withColumn("day", date_from_unix_date(col("day").cast("int")))


def find_minute_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each run of missing minutes between consecutive rows of a key."""
    before_gap_df = _with_interval_bounds(series, keys).filter(
        col("_until") > col("_at")
    )
    return before_gap_df.select(
        *keys,
        from_epoch_minute(col("_at") + 1).alias("gap_start"),
        from_epoch_minute(col("_until")).alias("gap_end"),
        (col("_until") - col("_at")).alias("gap_minutes"),
    )


def moving_means(
    totals: DataFrame, keys: Sequence[str], span_minutes: int
) -> DataFrame:
    """Compute `n_values` and `moving_mean` per key and minute over a trailing time window of `span_minutes`."""
    if span_minutes < 1:
        raise ValueError("span_minutes must be at least 1")
    # Run the window function only on minutes whose frame contains data; the rest are gap-filled afterwards.
    padded_df = _explode_intervals(
        _with_interval_bounds(totals, keys),
        keys,
        ["n_values", "total"],
        col("_at"),
        span_minutes,
    )
    window = Window.partitionBy(*keys).orderBy("_at").rangeBetween(1 - span_minutes, 0)
    sums = [F.sum(name).over(window).alias(name) for name in ("n_values", "total")]
    moving_totals_df = padded_df.withColumn(
        "_at", to_epoch_minute(col("minute"))
    ).select(*keys, "minute", *sums)
    return fill_missing_minutes(moving_totals_df, keys).select(
        *keys,
        "minute",
        coalesce("n_values", lit(0)).alias("n_values"),
        mean_from_totals().alias("moving_mean"),
    )
