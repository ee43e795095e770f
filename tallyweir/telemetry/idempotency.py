"""Deduplicate payloads across successive batches of readings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tallyweir.functions.times import to_microseconds
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.repeats import DeduplicationRule
from tallyweir.operators.skew import key_bucket, salt_counts_from_buckets
from tallyweir.sources import storage
from tallyweir.sources.outputs import BatchLog
from tallyweir.telemetry.readings import PAYLOAD_COLUMNS, READING_COLUMNS, DEDUP_HORIZON

_DAY = to_microseconds(timedelta(days=1))
# With more history batches than this, the new batch is far smaller than the history, so prefilter the history.
_MANY_BATCHES = 3

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def compute_batch_stats(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute `n_rows` and the `first` and `last` event time per day and payload bucket, for `PayloadDeduplicator`.

    Rows are also grouped by `extra_keys`, so that the caller can reuse the same scan.
    """
    ts_micros = unix_micros("ts")
    day = call_function("div", ts_micros - pmod(ts_micros, lit(_DAY)), lit(_DAY)).alias(
        "day"
    )
    groups = readings.groupBy(
        day,
        key_bucket(readings.sparkSession, PAYLOAD_COLUMNS).alias("bucket"),
        *extra_keys,
    )
    return groups.agg(
        count("*").alias("n_rows"),
        F.min(ts_micros).alias("first"),
        F.max(ts_micros).alias("last"),
    )


def _prefilter_history(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Reduce the shuffle by semi-joining `history` to the batch's payload hashes, if those can be broadcast."""
    payload_hash = xxhash64(*PAYLOAD_COLUMNS).alias("_payload")
    batch_hashes = LookupTable(readings.select(payload_hash).distinct(), ["_payload"])
    return (
        batch_hashes.join(history.select("*", payload_hash), "left_semi")
        if batch_hashes.fits_in_memory
        else history
    )


@dataclass(frozen=True)
class PayloadDeduplicator:
    """Appends a reading to a log unless the log has the same payload less than `horizon` earlier.

    Only event time is used, so batches may overlap or arrive late, and clock skew affects no other
    payload. Accepted readings are never retracted, even if a late reading turns out to precede them.

    The log doubles as the deduplication state, so output and state are committed together and stay
    consistent after a crash. Each batch indexes its time ranges under `_days`, and a new batch reads only
    the batches it overlaps. Spark's state store is not used because it would shuffle all copies of a stuck
    sensor's payload to one task, and its built-in deduplication expires keys only approximately.
    """

    log: BatchLog
    horizon: timedelta = DEDUP_HORIZON

    def admit(
        self,
        batch: int,
        readings: DataFrame,
        screen: Transform = _identity,
        enrich: Transform = _identity,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Filter the readings with `screen`, deduplicate them, apply `enrich`, then store and return the result.

        `counted` is the result of `compute_batch_stats` for the readings, if the caller already has it.
        """
        if not self.log.has(batch):
            counted = compute_batch_stats(readings) if counted is None else counted
            totals = counted.groupingSets([["day"], ["bucket"]], "day", "bucket")
            totals = totals.agg(
                F.sum("n_rows"), F.min("first"), F.max("last")
            ).collect()
            time_ranges = {
                day: (first, last)
                for day, _, _, first, last in totals
                if day is not None
            }
            bucket_counts = {
                bucket: n_rows
                for _, bucket, n_rows, _, _ in totals
                if bucket is not None
            }
            df = screen(readings).select(*READING_COLUMNS, lit(True).alias("is_new"))
            if (history := self._remembered(readings, time_ranges)) is not None:
                df = df.union(history.select(*READING_COLUMNS, lit(False)))
            rule = DeduplicationRule(
                PAYLOAD_COLUMNS,
                "ts",
                ["is_new", "reading_id"],
                self.horizon,
                undecided="is_new",
            )
            deduplicated = rule.drop_split(
                df,
                salt_counts_from_buckets(
                    readings.sparkSession, PAYLOAD_COLUMNS, bucket_counts
                ),
            ).filter("is_new")
            for day, (first, last) in time_ranges.items():
                storage.make_folder(
                    self.log.spark,
                    f"{self.log.folder}/_days/{day}/{batch}_{first}_{last}",
                )
            self.log.append(batch, enrich(deduplicated.select(*READING_COLUMNS)))
        return self.log.read([batch])

    def batches_before(self, first: int, last: int) -> set[str]:
        """Return the stored batches to deduplicate against for event times from `first` to `last`, in microseconds."""
        cutoff, index_entries = first - to_microseconds(self.horizon), []
        for day in range(cutoff // _DAY, last // _DAY + 1):
            index_entries += [
                name.split("_")
                for name in storage.list_child_names(
                    self.log.spark, f"{self.log.folder}/_days/{day}"
                )
            ]
        return {
            name
            for name, start, end in index_entries
            if int(start) <= last and int(end) > cutoff and self.log.has(name)
        }

    def _remembered(
        self, readings: DataFrame, time_ranges: Mapping[int, tuple[int, int]]
    ) -> DataFrame | None:
        batches = {
            name
            for time_range in time_ranges.values()
            for name in self.batches_before(*time_range)
        }
        if not batches:
            return None
        cutoff = timestamp_micros(
            lit(min(time_ranges.values())[0] - to_microseconds(self.horizon))
        )
        history = self.log.read(sorted(batches)).filter(col("ts") > cutoff)
        return (
            _prefilter_history(readings, history)
            if len(batches) > _MANY_BATCHES
            else history
        )
