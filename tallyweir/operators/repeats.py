"""Deduplicate rows by key, either globally or within a time horizon."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, struct, unix_micros, xxhash64
from pyspark.sql.types import StructType

from tallyweir.functions.times import to_microseconds
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.skew import compute_salt_counts
from tallyweir.session import ship_package

# Hot keys are bucketed by phase (offset within the horizon), first finely and then coarsely. With a one-hour horizon,
# a bucket has at most 60,000 distinct timestamps per period, and about 500 rows per period remain after both passes.
_PHASE_COUNTS = (60_000, 240)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Partial aggregation runs before the shuffle, so a heavily duplicated key cannot overload a single task.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped_df = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *other_cols)).alias("_first")
    )
    return grouped_df.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns]
    )


@dataclass(frozen=True)
class DeduplicationRule:
    """Treats a row as a duplicate if a retained row with the same `keys` occurred less than `horizon` earlier.

    Key comparison is null-safe. The `identity` columns must uniquely identify each row; they break timestamp ties.
    Duplicates do not extend the horizon, so each result depends on the previous one and no window
    frame can express the rule. It requires one shuffle by key and a sequential scan of the sorted rows,
    one batch at a time.

    Methods that accept `census` use it for hot key detection; it can be any superset of the input that is
    cheaper to scan. Rows whose boolean `undecided` column is false were retained earlier and are never dropped.
    """

    keys: Sequence[str]
    time: str
    identity: Sequence[str]
    horizon: timedelta
    undecided: str | None = None

    def __post_init__(self) -> None:
        if self.horizon <= timedelta(0):
            raise ValueError("horizon must be positive")

    def drop(self, df: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Return `df` with duplicates removed."""
        return self.drop_split(
            df, compute_salt_counts(df if census is None else census, self.keys)
        )

    def drop_split(self, df: DataFrame, salt_counts: Column | None) -> DataFrame:
        """Remove duplicates like `drop`, using a precomputed `compute_salt_counts` result."""
        regular_df, hot_df = self._split(df, salt_counts)
        deduped_df = self._kept(regular_df, self.keys)
        return (
            deduped_df
            if hot_df is None
            else deduped_df.unionByName(self._kept_of_hot_keys(hot_df))
        )

    def flag(self, df: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Return all rows, with an `is_repeat` column that flags duplicates."""
        regular_df, hot_df = self._split(
            df, compute_salt_counts(df if census is None else census, self.keys)
        )
        flagged_df = self._walk(regular_df, self.keys)
        if hot_df is None:
            return flagged_df
        retained_df = self._kept_of_hot_keys(hot_df).select(
            *self.identity, lit(False).alias("is_repeat")
        )
        joined_df = LookupTable(retained_df, self.identity).join(
            hot_df, unique_keys=True
        )
        return flagged_df.unionByName(joined_df.fillna({"is_repeat": True}))

    def _split(
        self, df: DataFrame, salt_counts: Column | None
    ) -> tuple[DataFrame, DataFrame | None]:
        return (
            (df, None)
            if salt_counts is None
            else (df.filter(salt_counts == 1), df.filter(salt_counts > 1))
        )

    def _kept_of_hot_keys(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot keys, pruning candidates in parallel before the sequential scan.

        Time is divided into periods of one horizon, and each period into phases. A retained row is either the
        first row of its period and phase, or the first row a full horizon after a retained row *of the same
        phase*. Each phase can therefore find its few candidate rows independently, and scanning only
        those candidates gives exactly the same result.
        """
        horizon_us = to_microseconds(self.horizon)
        period_fraction = pmod(unix_micros(self.time), lit(horizon_us)) / horizon_us
        candidates_df = first_per_key(df, [self.time, *self.keys], self.identity)
        for n_phases in _PHASE_COUNTS:
            bucketed_df = candidates_df.withColumn(
                "_phase", floor(period_fraction * n_phases)
            )
            candidates_df = self._kept(
                bucketed_df, [*self.keys, "_phase"], restart_each_period=True
            ).drop("_phase")
        return self._kept(candidates_df, self.keys)

    def _kept(
        self, df: DataFrame, keys: Sequence[str], restart_each_period: bool = False
    ) -> DataFrame:
        return (
            self._walk(df, keys, restart_each_period)
            .filter(~col("is_repeat"))
            .drop("is_repeat")
        )

    def _walk(
        self, df: DataFrame, keys: Sequence[str], restart_each_period: bool = False
    ) -> DataFrame:
        time_col = self.time
        horizon_us = to_microseconds(self.horizon)
        undecided_col = self.undecided

        def flag_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The only state needed from earlier batches is the rows retained within the last horizon.
            carryover = None
            for batch in batches:
                combined = (
                    batch
                    if carryover is None
                    else pa.concat_batches([carryover, batch])
                )
                n_carryover = combined.num_rows - batch.num_rows
                times = combined[time_col].cast(pa.int64()).to_numpy()
                must_keep = _key_changes(combined, keys)
                if undecided_col:
                    must_keep |= ~combined[undecided_col].to_numpy(zero_copy_only=False)
                # Build one monotonic timeline for all keys; a must-keep row or a long gap advances it by one horizon.
                deltas = np.where(
                    must_keep,
                    horizon_us,
                    np.minimum(np.diff(times, prepend=times[:1]), horizon_us),
                )
                timeline = np.cumsum(deltas)
                is_chain_start = deltas == horizon_us
                is_chain_start[:n_carryover] = True
                if restart_each_period:
                    is_chain_start[1:] |= np.diff(times // horizon_us) != 0
                keep_mask = _follow_chains(timeline, is_chain_start, horizon_us)
                yield batch.append_column(
                    "is_repeat", pa.array(~keep_mask[n_carryover:])
                )
                carryover = combined.filter(
                    keep_mask & (timeline > timeline[-1:] - horizon_us)
                )

        ship_package(df.sparkSession)
        # Sort by hash first so that most comparisons use one integer instead of strings with common prefixes.
        sorted_df = df.repartition(*keys).sortWithinPartitions(
            xxhash64(*keys), *keys, time_col, *self.identity
        )
        return sorted_df.mapInArrow(
            flag_duplicates, StructType([*df.schema]).add("is_repeat", "boolean")
        )


def _key_changes(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask that is true for each row whose keys differ from the previous row's."""
    is_new_key = np.zeros(batch.num_rows, dtype=bool)
    is_new_key[:1] = True
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_new_key[1:] |= differs.to_numpy(zero_copy_only=False)
    return is_new_key


def _follow_chains(
    timeline: np.ndarray, is_chain_start: np.ndarray, horizon_us: int
) -> np.ndarray:
    """Mark chain starts, then the first row at least `horizon_us` after each marked row, vectorized across chains."""
    keep_mask = is_chain_start.copy()
    frontier = np.flatnonzero(keep_mask)
    while len(frontier):
        next_indices = np.searchsorted(timeline, timeline[frontier] + horizon_us)
        next_indices = next_indices[next_indices < len(timeline)]
        frontier = next_indices[~keep_mask[next_indices]]
        keep_mask[frontier] = True
    return keep_mask
