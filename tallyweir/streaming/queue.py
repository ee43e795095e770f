"""Streaming ingestion and alerting for queued measurement messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.thermistor import CRITICAL
from tallyweir.sources.outputs import BatchLog
from tallyweir.streaming.once import start_deduplicated_stream
from tallyweir.telemetry.messages import DECODED_FIELDS, alerts, decode

_DELIVERY_COLUMNS = ("message_id", "delivered_at")
_DELIVERY_SCHEMA = "message_id bigint, delivered_at timestamp"
_MEASUREMENT_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, sensor_id string, location_id string, temperature double"
)


def open_measurement_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/measurements",
        f"{_MEASUREMENT_SCHEMA}, status string, event_time timestamp",
    )


def open_quarantine_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/quarantine", f"{_DELIVERY_SCHEMA}, body string")


def open_alert_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/alerts",
        f"{_MEASUREMENT_SCHEMA}, subject string, message string",
    )


def start_drain(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated messages to the measurement log, quarantining those that are not JSON objects."""
    spark = deliveries.sparkSession
    measurement_log = open_measurement_log(spark, output)
    quarantine_log = open_quarantine_log(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        measurement_log.append(
            batch_id,
            batch_df.filter("is_object").select(*_DELIVERY_COLUMNS, *DECODED_FIELDS),
        )
        quarantine_log.append(
            batch_id,
            batch_df.filter(~col("is_object")).select(*_DELIVERY_COLUMNS, "body"),
        )

    def parse_messages(df: DataFrame) -> DataFrame:
        malformed_body = when(~col("is_object"), col("body")).alias("body")
        return decode(df).select(
            *_DELIVERY_COLUMNS, "is_object", *DECODED_FIELDS, malformed_body
        )

    return start_deduplicated_stream(
        deliveries,
        "message_id",
        "delivered_at",
        write_batch,
        output,
        every,
        parse_messages,
    )


def start_alerts(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append to the alert log for each message whose first delivery has a critical status."""
    alert_log = open_alert_log(deliveries.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert_log.append(batch_id, alerts(batch_df).drop("status"))

    def parse_messages(df: DataFrame) -> DataFrame:
        # A critical message must contain the literal status or an escape sequence, so skip parsing all others.
        body = col("body")
        candidates_df = df.withColumn(
            "body", when(body.contains(CRITICAL) | body.contains("\\"), body)
        )
        return decode(candidates_df).select(
            *_DELIVERY_COLUMNS, "sensor_id", "location_id", "temperature", "status"
        )

    return start_deduplicated_stream(
        deliveries,
        "message_id",
        "delivered_at",
        write_batch,
        output,
        every,
        parse_messages,
    )
