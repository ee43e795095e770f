"""Pipelines over the `sensor_readings` and `sensor_registry` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyweir.functions.numbers import is_finite
from tallyweir.functions.thermistor import in_range
from tallyweir.session import new_scratch_path
from tallyweir.sources.outputs import KeyedTable, overwrite_table
from tallyweir.sources.tables import read_table, table_path
from tallyweir.streaming import minutes as minute_streams
from tallyweir.streaming import readings as reading_streams
from tallyweir.streaming.runner import Stage, replay
from tallyweir.telemetry import messages, readings, registry, statistics
from tallyweir.telemetry.calibration import calibrate
from tallyweir.telemetry.ingest import SensorIngest, ingest_readings
from tallyweir.telemetry.readings import (
    MEASUREMENT_COLUMNS,
    PAYLOAD_COLUMNS,
    READING_COLUMNS,
)
from tallyweir.telemetry.reports import ingest_and_report


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_registry")


def _create_registry_copy(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a writable copy of the registry, since the data directory is treated as read-only."""
    return registry.open_registry(
        spark, new_scratch_path(spark, "registry"), _load_registry(spark, data_dir)
    )


def _load_in_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.with_resistance(_load_readings(spark, data_dir)).filter(
        in_range(col("resistance"))
    )


def _replay_readings(spark: SparkSession, data_dir: str, *stages: Stage) -> None:
    replay(_load_readings(spark, data_dir).select(*READING_COLUMNS), "ts", *stages)


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor ingestion job and return the accepted measurements."""
    source_path = table_path(data_dir, "sensor_readings")
    registry_table = _create_registry_copy(spark, data_dir)
    job = ingest_readings(
        spark,
        source_path,
        registry_table.folder,
        new_scratch_path(spark, "ingest"),
        batch=0,
    )
    return job.measurements.read().select(*MEASUREMENT_COLUMNS)


def readings_to_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per location and minute, excluding sensors from the time they fail."""
    source_path = table_path(data_dir, "sensor_readings")
    registry_table = _create_registry_copy(spark, data_dir)
    return ingest_and_report(
        spark,
        source_path,
        registry_table.folder,
        new_scratch_path(spark, "telemetry"),
        batch=0,
    )


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's resistance (if finite) and validation result; write unusable ones to a rejects table."""
    validated_df = readings.validate(_load_readings(spark, data_dir))
    overwrite_table(
        readings.filter_unusable(validated_df), new_scratch_path(spark, "rejects")
    )
    resistance = when(is_finite(col("resistance")), col("resistance"))
    return validated_df.select("reading_id", resistance.alias("resistance"), "verdict")


def reading_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and status of each in-range reading, regardless of sensor state."""
    return readings.with_temperature(_load_in_range_readings(spark, data_dir)).select(
        "reading_id", "temperature", "status"
    )


def reading_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by payload, returning the earliest of each with its occurrence count."""
    return readings.deduplicate_by_payload(_load_readings(spark, data_dir))


def reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each reading, so that every input row is accounted for."""
    outcomes_df = readings.classify_outcomes(
        _load_readings(spark, data_dir), _load_registry(spark, data_dir)
    )
    return outcomes_df.select("reading_id", "outcome", "status_code")


def reading_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response for each reading that gets one: 200 with the measurement as JSON, or 204 with no body."""
    return messages.build_responses(
        readings.classify_outcomes(
            _load_readings(spark, data_dir), _load_registry(spark, data_dir)
        )
    )


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return an alert for every accepted reading at a critical temperature."""
    critical_df = readings.get_critical_measurements(
        _load_readings(spark, data_dir), _load_registry(spark, data_dir)
    )
    alerts_df = messages.alerts(critical_df).drop("status")
    return overwrite_table(alerts_df, new_scratch_path(spark, "alerts")).drop("subject")


def registry_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from sensors that are not marked as broken in the registry."""
    return registry.filter_by_registry(
        _load_readings(spark, data_dir).select("reading_id", *PAYLOAD_COLUMNS),
        _load_registry(spark, data_dir),
    )


def register_new_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert previously unseen sensors into the registry and return them."""
    return registry.register_new(
        _load_readings(spark, data_dir), _create_registry_copy(spark, data_dir)
    )


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensor state from the readings into the registry and return it with each sensor's change type."""
    return registry.merge_and_overwrite(
        _create_registry_copy(spark, data_dir), _load_readings(spark, data_dir)
    ).drop("failed_at")


def sensor_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading that marked each sensor as failed and the count of valid readings suppressed after it."""
    return registry.find_sensor_failures(
        _load_readings(spark, data_dir), _load_registry(spark, data_dir)
    )


def fleet_health_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the working, newly failed, previously broken and new sensors at each location."""
    return registry.summarize_fleet_health(
        _load_readings(spark, data_dir), _load_registry(spark, data_dir)
    )


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly and cumulative distinct sensor counts for each location."""
    return statistics.estimate_active_sensors(_load_readings(spark, data_dir))


def thermistor_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and return the thermistor coefficients for each location."""
    return overwrite_table(
        calibrate(_load_readings(spark, data_dir)),
        new_scratch_path(spark, "calibration"),
    )


def calibrated_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert in-range readings using each location's fitted coefficients, keeping the default status for comparison."""
    uncalibrated_df = readings.with_temperature(
        _load_in_range_readings(spark, data_dir)
    )
    readings_df = uncalibrated_df.select(
        "reading_id", "location_id", "value", col("status").alias("default_status")
    )
    calibrated_df = readings.with_temperature(
        readings_df, thermistor_calibration_fit(spark, data_dir)
    )
    return calibrated_df.select(
        "reading_id", "location_id", "temperature", "status", "default_status"
    )


def sensor_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings through the streaming ingestion job and return its measurements."""
    registry_dir = _create_registry_copy(spark, data_dir).folder
    output_dir = new_scratch_path(spark, "ingest")
    _replay_readings(
        spark,
        data_dir,
        lambda stream_df: reading_streams.start_ingest(
            stream_df, registry_dir, output_dir
        ),
    )
    return (
        SensorIngest(spark, registry_dir, output_dir)
        .measurements.read()
        .select(*MEASUREMENT_COLUMNS)
    )


def readings_to_minute_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings through chained ingestion and aggregation streams and return the minute report."""
    ingest_dir = new_scratch_path(spark, "ingest")
    report_dir = new_scratch_path(spark, "report")
    registry_dir = _create_registry_copy(spark, data_dir).folder
    messages_dir = SensorIngest(spark, registry_dir, ingest_dir).messages.folder
    _replay_readings(
        spark,
        data_dir,
        lambda stream_df: reading_streams.start_ingest(
            stream_df, registry_dir, ingest_dir
        ),
        lambda _: minute_streams.start_message_totals(spark, messages_dir, report_dir),
    )
    return minute_streams.publish_report(spark, report_dir)


def reading_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and deduplicate the readings, dropping any whose payload was already emitted in the previous hour."""
    output_dir = new_scratch_path(spark, "deduplicated")
    _replay_readings(
        spark,
        data_dir,
        lambda stream_df: reading_streams.start_deduplication(stream_df, output_dir),
    )
    return (
        reading_streams.open_deduplicated_readings(spark, output_dir)
        .read()
        .select(*READING_COLUMNS)
    )


def registry_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings as streaming upserts and return the registry with each sensor's failure time."""
    registry_table = _create_registry_copy(spark, data_dir)
    _replay_readings(
        spark,
        data_dir,
        lambda stream_df: reading_streams.start_registry_updates(
            stream_df, registry_table.folder
        ),
    )
    return registry_table.read()
