"""Streaming per-minute means and reports over measurement messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, least, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.numbers import round_exact
from tallyweir.functions.times import to_microseconds, microseconds_between
from tallyweir.operators.minute_series import (
    mean_from_totals,
    merge_totals,
    aggregate_by_minute,
    value_totals,
)
from tallyweir.session import set_utc_timezone
from tallyweir.sources.outputs import BatchLog, DailyTable, overwrite_table
from tallyweir.streaming.runner import start
from tallyweir.telemetry.messages import decode
from tallyweir.telemetry.reports import (
    LOCATION_KEYS,
    TOTALS_SCHEMA,
    is_reportable,
    build_minute_report,
)

ALLOWED_LATENESS = timedelta(hours=1)
_RUN_KEYS = ("run_at", "location_id")


def _open_window_totals(spark: SparkSession, output: str) -> DailyTable:
    schema = f"{TOTALS_SCHEMA}, window_start timestamp"
    return DailyTable(
        spark,
        f"{output}/minutes",
        schema,
        ["location_id", "minute", "window_start"],
        "window_start",
    )


def _decode_reportable_messages(messages_df: DataFrame) -> DataFrame:
    set_utc_timezone(messages_df.sparkSession)
    return decode(messages_df).filter(is_reportable())


def start_minute_means(
    deliveries: DataFrame,
    output: str,
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `minute_means` from messages delivered at most `lateness` after their event time.

    Each micro-batch upserts the changed minutes, and the watermark evicts state for closed windows.
    The watermark uses event time capped at delivery time, so a sensor with future-dated timestamps
    cannot advance it and prematurely close the windows of other sensors.
    """
    is_on_time = microseconds_between(
        col("event_time"), col("delivered_at")
    ) <= to_microseconds(lateness)
    minute = date_trunc("minute", "event_time")
    watermark_time = least("event_time", "delivered_at")
    totals_df = (
        _decode_reportable_messages(deliveries)
        .filter(is_on_time & col("temperature").isNotNull())
        .select(
            "location_id",
            "temperature",
            minute.alias("minute"),
            watermark_time.alias("clock"),
        )
        .withWatermark("clock", f"{to_microseconds(lateness)} microseconds")
        .groupBy("location_id", "minute", window("clock", "1 minute"))
        .agg(*value_totals(col("temperature")))
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    table = _open_window_totals(deliveries.sparkSession, output)
    return start(
        totals_df,
        lambda updates_df, _batch_id: table.upsert(updates_df),
        output,
        every,
        mode="update",
    )


def minute_means(spark: SparkSession, output: str) -> DataFrame:
    """Return the rounded mean `temperature` and `n_values` per location and minute, including open windows."""
    totals_df = merge_totals(
        _open_window_totals(spark, output).read(), LOCATION_KEYS
    ).withColumn("mean", mean_from_totals())
    return totals_df.select(
        "location_id",
        "minute",
        round_exact(col("mean")).alias("temperature"),
        "n_values",
    )


def _open_message_totals(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/message_totals", TOTALS_SCHEMA)


def start_message_totals(
    spark: SparkSession, messages_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate the sensor job's JSON lines in `messages_dir` into per-minute totals for `publish_report`.

    Micro-batch totals are additive, so no watermark is needed and late messages are never dropped.
    """
    totals_log = _open_message_totals(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.append(
            batch_id,
            aggregate_by_minute(batch_df, LOCATION_KEYS, "event_time", "temperature"),
        )

    lines_df = spark.readStream.text(messages_dir, recursiveFileLookup=True).toDF(
        "body"
    )
    return start(
        _decode_reportable_messages(lines_df).select(
            "location_id", "event_time", "temperature"
        ),
        write_batch,
        output,
        every,
    )


def publish_report(spark: SparkSession, output: str) -> DataFrame:
    """Write the gap-filled report from all totals so far. The stream itself emits no rows for empty minutes."""
    report_df = build_minute_report(
        merge_totals(_open_message_totals(spark, output).read(), LOCATION_KEYS)
    )
    return overwrite_table(
        report_df.withColumnRenamed("n_rows", "n_readings"), f"{output}/report"
    )


def open_run_reports(spark: SparkSession, output: str) -> DailyTable:
    schema = "run_at timestamp, location_id string, minute timestamp, temperature double, n_rows bigint"
    return DailyTable(
        spark, f"{output}/reports", schema, [*_RUN_KEYS, "minute"], "run_at"
    )


def start_hourly_reports(deliveries: DataFrame, output: str) -> StreamingQuery:
    """Update the `open_run_reports` table with messages received since the last checkpoint, then stop.

    Each message is assigned to the run at the next full hour after its delivery. A late invocation
    backfills multiple runs; an early one leaves a partial run that the next invocation completes.
    """
    spark = deliveries.sparkSession
    schema = f"run_at timestamp, {TOTALS_SCHEMA}, batch bigint"
    totals_table = DailyTable(
        spark, f"{output}/totals", schema, [*_RUN_KEYS, "minute", "batch"], "run_at"
    )
    reports_table = open_run_reports(spark, output)

    def update_reports(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate_by_minute(
            batch_df, _RUN_KEYS, "event_time", "temperature"
        )
        if days := totals_table.upsert(
            totals_df.withColumn("batch", lit(batch_id).cast("bigint"))
        ):
            reports_table.upsert(
                build_minute_report(
                    merge_totals(totals_table.read(days), _RUN_KEYS), _RUN_KEYS
                )
            )

    run_at = date_trunc("hour", "delivered_at") + lit(timedelta(hours=1))
    reportable_df = _decode_reportable_messages(deliveries).select(
        run_at.alias("run_at"), "location_id", "event_time", "temperature"
    )
    return start(reportable_df, update_reports, output)
