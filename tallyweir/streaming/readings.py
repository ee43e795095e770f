"""Streaming jobs for sensor readings. Each takes a streaming DataFrame from any source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.sources.outputs import BatchLog
from tallyweir.streaming.runner import require_checkpoint, start
from tallyweir.telemetry.events import parse_events
from tallyweir.telemetry.idempotency import PayloadDeduplicator
from tallyweir.telemetry.ingest import SensorIngest
from tallyweir.telemetry.readings import READING_COLUMNS, READING_SCHEMA, DEDUP_HORIZON
from tallyweir.telemetry.registry import (
    open_registry,
    get_observed_sensors,
    upsert_changes,
)


def start_ingest(
    readings: DataFrame, registry: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Run `SensorIngest` on every micro-batch. Results match the batch job if input arrives in event-time order."""
    job = SensorIngest(readings.sparkSession, registry, output)
    require_checkpoint(job.measurements, output)
    return start(readings.select(*READING_COLUMNS), job.process, output, every)


def start_event_ingest(
    lines_df: DataFrame, registry: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Like `start_ingest`, but for JSON events from `read_text_lines`. IDs and timestamps are assigned on arrival."""
    job = SensorIngest(lines_df.sparkSession, registry, output)
    require_checkpoint(job.measurements, output)
    return start(
        lines_df,
        lambda df, batch_id: job.process(parse_events(df, batch_id), batch_id),
        output,
        every,
    )


def open_deduplicated_readings(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/readings", READING_SCHEMA)


def start_deduplication(
    readings: DataFrame,
    output: str,
    horizon: timedelta = DEDUP_HORIZON,
    every: str | None = None,
) -> StreamingQuery:
    """Append to the deduplicated readings log, dropping payloads already accepted less than `horizon` earlier."""
    deduplicator = PayloadDeduplicator(
        open_deduplicated_readings(readings.sparkSession, output), horizon
    )
    return start(
        readings.select(*READING_COLUMNS),
        lambda df, batch_id: deduplicator.admit(batch_id, df),
        output,
        every,
    )


def start_registry_updates(
    readings: DataFrame, registry: str, every: str | None = None
) -> StreamingQuery:
    """Update the stored registry from readings, which may arrive out of order.

    The state is one timestamp per sensor. There is no watermark, so state never expires and late
    readings are never dropped.
    """
    table = open_registry(readings.sparkSession, registry)
    observed_df = get_observed_sensors(readings)
    return start(
        observed_df,
        lambda updates_df, _batch_id: upsert_changes(table, updates_df),
        registry,
        every,
        mode="update",
    )
