"""Sensor ingestion job: turn readings into measurements, messages and alerts, and update the registry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from tallyweir.session import materialize, run_concurrently, set_utc_timezone
from tallyweir.sources.outputs import BatchLog
from tallyweir.sources.tables import read_with_schema
from tallyweir.telemetry import messages, readings
from tallyweir.telemetry.idempotency import PayloadDeduplicator, compute_batch_stats
from tallyweir.telemetry.readings import (
    MEASUREMENT_COLUMNS,
    READING_COLUMNS,
    READING_SCHEMA,
    DEDUP_HORIZON,
)
from tallyweir.telemetry.registry import (
    get_first_failure_times,
    open_registry,
    upsert_changes,
)

ALERT_SCHEMA = (
    "reading_id bigint, ts timestamp, sensor_id string, location_id string, temperature double, "
    "subject string, message string"
)


class SensorIngest:
    """Processes numbered batches of readings, from either scheduled runs or streaming micro-batches.

    Writes `measurements`, `messages` (JSON lines), `alerts` and `quarantine` under `output`.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: str,
        output: str,
        horizon: timedelta = DEDUP_HORIZON,
        calibration: DataFrame | None = None,
    ):
        set_utc_timezone(spark)
        self.spark = spark
        self.calibration = calibration
        self.registry = open_registry(spark, registry)
        self.measurements = BatchLog(
            spark,
            f"{output}/measurements",
            f"{READING_SCHEMA}, temperature double, status string",
        )
        self.messages = BatchLog(
            spark, f"{output}/messages", "body string", format="text"
        )
        self.alerts = BatchLog(spark, f"{output}/alerts", ALERT_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{output}/quarantine", f"{READING_SCHEMA}, verdict string"
        )
        self.gate = PayloadDeduplicator(self.measurements, horizon)

    def process(self, batch_readings: DataFrame, batch: int) -> None:
        """Process one batch idempotently. After an interruption, retry with the same batch number.

        The readings are scanned twice: once to compute stats and extract the few invalid ones, once to deduplicate.
        """
        invalid_struct = when(
            col("verdict") != "in_range", struct(*READING_COLUMNS, "verdict")
        ).alias("flaw")
        batch_stats = materialize(
            compute_batch_stats(readings.validate(batch_readings), invalid_struct)
        )
        copy_index = explode(sequence(lit(1), "n_rows"))
        invalid_readings = (
            batch_stats.dropna(subset="flaw")
            .select("flaw", copy_index)
            .select("flaw.*")
        )
        measurements = self.gate.admit(
            batch,
            batch_readings,
            screen=lambda df: readings.filter_trusted_readings(
                df,
                readings.compute_sensor_cutoffs(invalid_readings, self.registry.read()),
            ),
            enrich=lambda df: readings.with_temperature(df, self.calibration),
            counted=batch_stats,
        ).select(*MEASUREMENT_COLUMNS)
        message_bodies = measurements.select(
            messages.message_body(col("ts")).alias("body")
        )
        # A new sensor's first usable reading is either accepted or out of range, so the input need not be rescanned.
        observed_sensors = measurements.select("sensor_id").unionByName(
            readings.filter_out_of_range(invalid_readings).select(
                "sensor_id", col("ts").alias("bad_at")
            ),
            allowMissingColumns=True,
        )
        # Update the registry only after the measurements are stored. Otherwise a retry would treat
        # this batch's sensor failures as pre-existing and drop the readings that preceded them.
        run_concurrently(
            self.spark,
            [
                lambda: self.messages.append(batch, message_bodies),
                lambda: self.alerts.append(
                    batch, messages.alerts(measurements).drop("status")
                ),
                lambda: self.quarantine.append(
                    batch, readings.filter_unusable(invalid_readings)
                ),
                lambda: upsert_changes(
                    self.registry, get_first_failure_times(observed_sensors)
                ),
            ],
        )


def ingest_readings(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    batch: int,
    calibration: DataFrame | None = None,
) -> SensorIngest:
    """Ingest the Parquet readings at `source` and return the job, which exposes its outputs."""
    job = SensorIngest(spark, registry, output, calibration=calibration)
    job.process(read_with_schema(spark, source, "sensor_readings"), batch)
    return job
