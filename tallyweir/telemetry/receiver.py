"""Receiver job: group pending measurements into one ordered batch per location."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, floor, sort_array, struct, when

from tallyweir.functions.times import parse_time
from tallyweir.operators.numbering import with_group_positions
from tallyweir.operators.shaping import evaluate_once, repartition_small_scan
from tallyweir.session import cached
from tallyweir.sources.outputs import overwrite_table
from tallyweir.sources.tables import read_with_schema
from tallyweir.telemetry.dumps import export_locations, read_dumps
from tallyweir.telemetry.messages import decode, is_delivered_within

# Sort columns for each source type. CSV rows have no delivery timestamp.
SORT_COLUMNS_BY_SOURCE = {
    "queue": ("delivered_at", "message_id"),
    "csv": ("measured_at", "temperature"),
}
RECORDS_PER_LIST = 2_000


class ReceiveResult(NamedTuple):
    """Result of `receive`. `status_code` is 204 if there was nothing to batch, otherwise 200."""

    status_code: int
    batches: DataFrame


def read_source(
    spark: SparkSession,
    source: str,
    path: str,
    multiline: bool = False,
    retention: timedelta | None = None,
) -> DataFrame:
    """Read measurements from Parquet queue messages or CSV dumps, depending on `source`.

    Both sources provide `location_id`, `temperature`, `measured_at`, `event_time`, and the `original`
    row for quarantining. If `retention` is set, deliveries with a higher latency are filtered out,
    since they would have expired in a queue with that retention period.
    """
    if source not in SORT_COLUMNS_BY_SOURCE:
        raise ValueError(
            f"Unknown source {source!r}; expected one of {', '.join(SORT_COLUMNS_BY_SOURCE)}"
        )
    if source == "queue":
        raw = repartition_small_scan(read_with_schema(spark, path, "queue_messages"))
        parsed = decode(
            raw if retention is None else raw.filter(is_delivered_within(retention))
        )
    elif retention is not None:
        raise ValueError("Only queue messages have a retention limit")
    else:
        raw = read_dumps(spark, [path], multiline)
        parsed = evaluate_once(raw, "event_time", parse_time(col("measured_at")))
    return parsed.withColumn("original", struct(*raw.columns))


def receive(
    spark: SparkSession,
    source: str,
    path: str,
    output_dir: str,
    multiline: bool = False,
) -> ReceiveResult:
    """Write `batches` under `output_dir`, routing rows without a location to `quarantine`.

    Each batch is stored as rows numbered by `position` rather than one array, so its size is not limited.
    """
    measurements = read_source(spark, source, path, multiline)
    sort_columns = SORT_COLUMNS_BY_SOURCE[source]
    has_location = col("location_id").isNotNull()
    selected_columns = dict.fromkeys(
        ["location_id", "temperature", "measured_at", *sort_columns]
    )
    with cached(
        measurements.select(
            *selected_columns, when(~has_location, col("original")).alias("original")
        )
    ) as parsed:
        overwrite_table(
            parsed.filter(~has_location).select("original.*"),
            f"{output_dir}/quarantine",
        )
        numbered = with_group_positions(
            parsed.filter(has_location).drop("original"), ["location_id"], sort_columns
        )
    batch_index = col("group_index").cast("int").alias("batch_index")
    batch_rows = numbered.select(
        "location_id", "position", batch_index, "temperature", "measured_at"
    )
    batches = overwrite_table(batch_rows, f"{output_dir}/batches")
    return ReceiveResult(204 if batches.isEmpty() else 200, batches)


def export(
    spark: SparkSession,
    source: str,
    path: str,
    output_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Parse the source once and run `dumps.export_locations`. Replaces `receive` for payloads too large to inline."""
    measurements = read_source(spark, source, path, multiline).select(
        "location_id", "temperature", "measured_at"
    )
    with cached(measurements):
        return export_locations(measurements, output_dir)


def to_record_lists(
    batches: DataFrame, records_per_list: int = RECORDS_PER_LIST
) -> DataFrame:
    """Convert `ReceiveResult.batches` to the inline input format of `reports.report_batches`.

    Each row has a `location_id` and an ordered `records` array. Large batches are split across rows.
    """
    record = struct("position", "temperature", col("measured_at").alias("timestamp"))
    chunks = batches.groupBy("location_id", floor(col("position") / records_per_list))
    return chunks.agg(sort_array(collect_list(record)).alias("records")).select(
        "location_id", "records"
    )
