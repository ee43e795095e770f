"""A persistent table of per-minute means, updated incrementally across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_trunc, lit

from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.minute_series import aggregate_by_minute
from tallyweir.session import materialize, set_utc_timezone
from tallyweir.sources import storage
from tallyweir.sources.outputs import BatchLog, DailyTable
from tallyweir.telemetry.messages import decode, deduplicate_deliveries
from tallyweir.telemetry.reports import TOTALS_SCHEMA, is_reportable

_KEYS = ["location_id", "minute"]
_DELIVERY_SCHEMA = "message_id bigint, delivered_at timestamp, location_id string, event_time timestamp, temperature double"


class MinuteTable:
    """Stores per-minute sums and counts for every run, so late-arriving and on-time messages have equal weight.

    Each message is counted once, in the `run` (clock hour) of its earliest delivery in the first merge containing it.
    New messages are logged under `deliveries` before aggregation, so an interrupted merge is
    completed by the next one. Merges are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        set_utc_timezone(spark)
        self._spark, self._folder = spark, folder
        self._deliveries = BatchLog(spark, f"{folder}/deliveries", _DELIVERY_SCHEMA)
        schema = f"run timestamp, {TOTALS_SCHEMA}, batch int"
        self._totals = DailyTable(
            spark, f"{folder}/totals", schema, [*_KEYS, "run", "batch"], "minute"
        )

    def merge(self, messages: DataFrame) -> None:
        """Merge raw queue deliveries from any full or partial runs, rewriting only the affected daily partitions."""
        batch_id = len(self._deliveries.batches())
        decoded = decode(messages).select(
            "message_id", "delivered_at", "location_id", "event_time", "temperature"
        )
        new_messages = deduplicate_deliveries(decoded)
        if batch_id:
            self._add_up(batch_id - 1)
            new_messages = materialize(new_messages)
            incoming_ids = LookupTable(
                new_messages.select("message_id"), ["message_id"], stored=True
            )
            existing_ids = incoming_ids.join(
                self._deliveries.read().select("message_id"),
                "left_semi",
                unique_keys=True,
            )
            new_messages = new_messages.join(existing_ids, "message_id", "left_anti")
        self._deliveries.append(batch_id, new_messages)
        self._add_up(batch_id)

    def _add_up(self, batch_id: int) -> None:
        marker_path = f"{self._folder}/_added/{batch_id}"
        if not storage.exists(self._spark, marker_path):
            measurements = self._deliveries.read([batch_id]).filter(
                is_reportable() & col("temperature").isNotNull()
            )
            with_run = measurements.withColumn(
                "run", date_trunc("hour", "delivered_at")
            )
            totals = aggregate_by_minute(
                with_run, ["run", "location_id"], "event_time", "temperature"
            )
            self._totals.upsert(totals.withColumn("batch", lit(batch_id)))
            storage.make_folder(self._spark, marker_path)

    def means(self) -> DataFrame:
        """Return the unrounded mean `temperature` per location and minute, with `n_values` and `n_runs`."""
        return (
            self._totals.read()
            .groupBy(*_KEYS)
            .agg(
                (F.sum("total") / F.sum("n_values")).alias("temperature"),
                F.sum("n_values").alias("n_values"),
                count_distinct("run").alias("n_runs"),
            )
        )
