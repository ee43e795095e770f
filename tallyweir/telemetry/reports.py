"""Report each location's mean temperature per minute, from its first to its last observed minute."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from tallyweir.functions.numbers import round_exact
from tallyweir.functions.times import format_iso_seconds, from_epoch_minute, parse_time
from tallyweir.operators.minute_series import (
    build_daily_intervals,
    fill_missing_minutes,
    mean_from_totals,
    merge_totals,
    aggregate_by_minute,
)
from tallyweir.operators.shaping import evaluate_once
from tallyweir.session import materialize, set_utc_timezone
from tallyweir.sources import storage
from tallyweir.sources.folders import parent_folder
from tallyweir.sources.outputs import BatchLog, overwrite_table
from tallyweir.telemetry.dumps import read_dumps, read_export
from tallyweir.telemetry.ingest import ingest_readings
from tallyweir.telemetry.receiver import read_source

LOCATION_KEYS = ("location_id",)
TOTALS_SCHEMA = (
    "location_id string, minute timestamp, n_rows bigint, n_values bigint, total double"
)
BATCH_SOURCES = ("inline", "csv")


def is_reportable() -> Column:
    """Return whether a measurement has the location and valid event time required for reporting."""
    return col("location_id").isNotNull() & col("event_time").isNotNull()


def with_event_time(measurements: DataFrame) -> DataFrame:
    """Parse `measured_at` into `event_time`, dropping rows without a valid timestamp."""
    return evaluate_once(
        measurements, "event_time", parse_time(col("measured_at"))
    ).dropna(subset="event_time")


def build_minute_report(
    totals: DataFrame,
    keys: Sequence[str] = LOCATION_KEYS,
    fill_value: float | None = 0.0,
) -> DataFrame:
    """Build a sorted, gap-filled series of rounded mean `temperature` and `n_rows` from `aggregate_by_minute` output.

    Minutes with no rows get `fill_value`. Minutes with rows but no temperature values get null.
    """
    filled = fill_missing_minutes(_compute_rounded_means(totals, keys), keys)
    temperature = when(col("n_rows").isNull(), fill_value).otherwise(col("temperature"))
    return filled.withColumns(
        {"temperature": temperature, "n_rows": coalesce("n_rows", lit(0))}
    )


def write_report(
    spark: SparkSession,
    source: str,
    path: str,
    output_dir: str,
    multiline: bool = False,
    retention: timedelta | None = None,
) -> DataFrame:
    """Run the analytics job on a `queue` or `csv` source, writing `report` and `quarantine` under `output_dir`.

    The input is parsed once and never cached. Each distinct rejected row forms its own group in the
    aggregation and is quarantined with its occurrence count, `n_copies`.
    """
    measurements = read_source(spark, source, path, multiline, retention)
    flagged = measurements.withColumn(
        "refused", when(~is_reportable(), col("original"))
    )
    totals = materialize(
        aggregate_by_minute(
            flagged, [*LOCATION_KEYS, "refused"], "event_time", "temperature"
        )
    )
    rejected = totals.filter(col("refused").isNotNull()).select(
        "refused.*", col("n_rows").alias("n_copies")
    )
    overwrite_table(rejected, f"{output_dir}/quarantine")
    return _publish_report(totals.filter(col("refused").isNull()), output_dir)


def report_export(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Write the `report` for all locations in a `dumps.export_locations` export under `output_dir`."""
    set_utc_timezone(spark)
    timestamped = with_event_time(read_export(spark, export_dir))
    return _publish_report(
        aggregate_by_minute(timestamped, LOCATION_KEYS, "event_time", "temperature"),
        output_dir,
    )


def _publish_report(totals: DataFrame, output_dir: str) -> DataFrame:
    return overwrite_table(
        build_minute_report(totals).withColumn(
            "minute", format_iso_seconds(col("minute"))
        ),
        f"{output_dir}/report",
    )


def ingest_and_report(
    spark: SparkSession, source: str, registry_path: str, output_dir: str, batch: int
) -> DataFrame:
    """Run the sensor job, then write the `report` of all measurements accepted so far under `output_dir`.

    Each batch is aggregated once into the `minute_totals` log, so earlier measurements are not reread.
    """
    measurements = ingest_readings(
        spark, source, registry_path, output_dir, batch
    ).measurements
    totals = BatchLog(spark, f"{output_dir}/minute_totals", TOTALS_SCHEMA)
    for batch_id in sorted(set(measurements.batches()) - set(totals.batches())):
        totals.append(
            batch_id,
            aggregate_by_minute(
                measurements.read([batch_id]), LOCATION_KEYS, "ts", "temperature"
            ),
        )
    report = build_minute_report(merge_totals(totals.read(), LOCATION_KEYS))
    return overwrite_table(
        report.withColumnRenamed("n_rows", "n_readings"), f"{output_dir}/report"
    )


def report_batches(
    spark: SparkSession, source: str, batches: DataFrame | Sequence[str]
) -> DataFrame:
    """Run the reporter job, building daily reports for each batch with `build_daily_reports`.

    For source `inline`, `batches` has a `records` array of (temperature, timestamp), and its other
    columns form the batch key; a large batch may span several rows. For `csv`, it is a list of paths.
    Each listed file is one `batch`, as is each directory of files under a listed directory.
    """
    if source not in BATCH_SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; expected one of {', '.join(BATCH_SOURCES)}"
        )
    set_utc_timezone(spark)
    if source == "inline":
        keys = [name for name in batches.columns if name != "records"]
        records = batches.select(*keys, inline("records")).withColumnRenamed(
            "timestamp", "measured_at"
        )
    else:
        keys = ["batch"]
        path_col = col("path")
        input_paths = [storage.qualify_path(spark, path) for path in batches]
        raw = read_dumps(spark, input_paths)
        records = raw.withColumn(
            "batch",
            when(path_col.isin(input_paths), path_col).otherwise(
                parent_folder(path_col)
            ),
        )
    return build_daily_reports(
        aggregate_by_minute(
            with_event_time(records), keys, "event_time", "temperature"
        ),
        keys,
    )


def build_daily_reports(
    totals: DataFrame, keys: Sequence[str] = LOCATION_KEYS
) -> DataFrame:
    """Build the minute report as one row per key and `day`, with `n_records` and a minute-to-mean `report` map.

    Each map has at most 1,440 entries, regardless of the key's overall time range.
    """

    def build_entries(interval: Column) -> Column:
        def build_entry(epoch_minute: Column) -> Column:
            is_observed = (epoch_minute == interval["first"]) & interval[
                "n_rows"
            ].isNotNull()
            return struct(
                format_iso_seconds(from_epoch_minute(epoch_minute)),
                when(is_observed, interval["temperature"]).otherwise(0.0),
            )

        return transform(sequence(interval["first"], interval["last"]), build_entry)

    n_records = aggregate(
        array_compact("stretches.n_rows"), lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    report = map_from_entries(flatten(transform("stretches", build_entries)))
    daily_intervals = build_daily_intervals(_compute_rounded_means(totals, keys), keys)
    return daily_intervals.select(
        *keys, "day", n_records.alias("n_records"), report.alias("report")
    )


def _compute_rounded_means(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = totals.select(
        *keys, "minute", mean_from_totals().alias("temperature"), "n_rows"
    )
    return means.withColumn("temperature", round_exact(col("temperature")))
