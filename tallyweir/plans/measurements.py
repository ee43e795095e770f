"""Pipelines over the `queue_messages` and `measurements` tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.minute_series import (
    find_minute_gaps,
    aggregate_by_minute,
    moving_means,
)
from tallyweir.operators.shaping import repartition_small_scan
from tallyweir.session import new_scratch_path
from tallyweir.sources.tables import read_table, table_path
from tallyweir.streaming import minutes as minute_streams
from tallyweir.streaming import queue as queue_streams
from tallyweir.streaming.runner import replay, split_by_time
from tallyweir.telemetry import dumps, messages, statistics
from tallyweir.telemetry.minute_table import MinuteTable
from tallyweir.telemetry.receiver import export, read_source, receive
from tallyweir.telemetry.reports import (
    LOCATION_KEYS,
    build_daily_reports,
    is_reportable,
    report_export,
    write_report,
)


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def _replay_queue(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Replay the deliveries through a streaming job in order and return its output directory."""
    output_dir = new_scratch_path(spark, "output")
    replay(
        _deliveries(spark, data_dir).drop("sent_at"),
        "delivered_at",
        lambda stream_df: start_job(stream_df, output_dir),
    )
    return output_dir


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the body of each delivery into typed columns."""
    decoded_df = messages.decode(repartition_small_scan(_deliveries(spark, data_dir)))
    return decoded_df.select(
        "message_id", "delivered_at", "is_object", *messages.DECODED_FIELDS
    )


def measurement_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the measurements as JSON Lines and return them with their serialized message bodies."""
    return messages.write_messages(
        _read_measurements(spark, data_dir), new_scratch_path(spark, "messages")
    )


def retention_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message was delivered within the dev and prod queue retention periods."""
    return messages.evaluate_retention(_deliveries(spark, data_dir))


def location_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the receiver job on the queue and return its batches."""
    return receive(
        spark,
        "queue",
        table_path(data_dir, "queue_messages"),
        new_scratch_path(spark, "receiver"),
    ).batches


def location_report_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate queue messages into a map from minute to mean temperature for each location and day."""
    measurements_df = read_source(
        spark, "queue", table_path(data_dir, "queue_messages")
    ).filter(is_reportable())
    return build_daily_reports(
        aggregate_by_minute(measurements_df, LOCATION_KEYS, "event_time", "temperature")
    )


def location_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each location's measurements as CSV and read them back."""
    export_dir = new_scratch_path(spark, "export")
    dumps.export_locations(_read_measurements(spark, data_dir), export_dir)
    return dumps.read_export(spark, export_dir)


def minute_report_from_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled minute report from all deliveries."""
    return write_report(
        spark,
        "queue",
        table_path(data_dir, "queue_messages"),
        new_scratch_path(spark, "report"),
    )


def minute_report_within_retention(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Build the minute report from deliveries within the environment's queue retention period."""
    queue_path = table_path(data_dir, "queue_messages")
    output_dir = new_scratch_path(spark, "report")
    return write_report(
        spark,
        "queue",
        queue_path,
        output_dir,
        retention=messages.RETENTION[environment],
    )


def minute_report_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the queue as CSV per location and build the report from the export; intended for large payloads."""
    export_dir = new_scratch_path(spark, "export")
    export(spark, "queue", table_path(data_dir, "queue_messages"), export_dir)
    return report_export(spark, export_dir, new_scratch_path(spark, "report"))


def minute_report_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled minute report from CSV dumps of the measurements."""
    dump_dir = dumps.write_dumps(
        _read_measurements(spark, data_dir), new_scratch_path(spark, "dumps")
    )
    return write_report(
        spark, "csv", dump_dir, new_scratch_path(spark, "report"), multiline=True
    )


def minute_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-minute means of the earlier hourly runs, merge in the later ones, and return the table."""
    table = MinuteTable(spark, new_scratch_path(spark, "minutes"))
    for deliveries_df in split_by_time(_deliveries(spark, data_dir), "delivered_at", 2):
        table.merge(repartition_small_scan(deliveries_df))
    return table.means()


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's reported time range and the number of minutes with data."""
    return statistics.coverage(_read_measurements(spark, data_dir))


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals with no measurements, which the minute report fills with zeros."""
    return find_minute_gaps(
        statistics.location_minute_totals(_read_measurements(spark, data_dir)),
        LOCATION_KEYS,
    )


def location_moving_average(
    spark: SparkSession, data_dir: str, span_minutes: int = 5
) -> DataFrame:
    """Compute the trailing moving average of temperature over `span_minutes` for each location and minute."""
    return moving_means(
        statistics.location_minute_totals(_read_measurements(spark, data_dir)),
        LOCATION_KEYS,
        span_minutes,
    )


def sensor_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's per-minute means alongside those of its location."""
    return statistics.sensor_minutes(_read_measurements(spark, data_dir))


def location_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the measurements by location and status band."""
    return statistics.status_summary(_read_measurements(spark, data_dir))


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper temperature quantiles for each location."""
    return statistics.temperature_quantiles(_read_measurements(spark, data_dir))


def queue_drain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue in incremental runs and return the stored measurements."""
    output_dir = _replay_queue(spark, data_dir, queue_streams.start_drain)
    return queue_streams.open_measurement_log(spark, output_dir).read()


def critical_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the queue through the alert stream and return one alert per critical message."""
    output_dir = _replay_queue(spark, data_dir, queue_streams.start_alerts)
    return (
        queue_streams.open_alert_log(spark, output_dir)
        .read()
        .drop("delivered_at", "subject")
    )


def minute_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute means in a stream that accepts messages up to one hour late."""
    return minute_streams.minute_means(
        spark, _replay_queue(spark, data_dir, minute_streams.start_minute_means)
    )


def scheduled_minute_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly run's report, covering the messages delivered since the previous run."""
    return minute_streams.open_run_reports(
        spark, _replay_queue(spark, data_dir, minute_streams.start_hourly_reports)
    ).read()
