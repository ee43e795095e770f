"""Summary statistics for measurements by location and sensor."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_trunc,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from tallyweir.functions.numbers import is_finite
from tallyweir.functions.sketches import distinct_sketch, merge_salt
from tallyweir.functions.thermistor import status_of
from tallyweir.functions.times import to_epoch_minute
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.minute_series import (
    mean_from_totals,
    merge_totals,
    aggregate_by_minute,
)
from tallyweir.session import materialize
from tallyweir.telemetry.reports import LOCATION_KEYS, with_event_time

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Quantiles are exact for up to this many values. Beyond that, the rank error is within about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def _filter_has_location(measurements: DataFrame) -> DataFrame:
    return measurements.filter(col("location_id").isNotNull())


def _filter_finite_temperatures(measurements: DataFrame) -> DataFrame:
    return _filter_has_location(measurements).filter(is_finite(col("temperature")))


def location_minute_totals(measurements: DataFrame) -> DataFrame:
    """Aggregate dumped measurements with a valid timestamp by location and minute."""
    return aggregate_by_minute(
        with_event_time(_filter_has_location(measurements)),
        LOCATION_KEYS,
        "event_time",
        "temperature",
    )


def coverage(measurements: DataFrame) -> DataFrame:
    """Return each location's first and last minute and the number of minutes in that range with data."""
    first_minute = F.min("minute")
    last_minute = F.max("minute")
    return (
        location_minute_totals(measurements)
        .groupBy("location_id")
        .agg(
            first_minute.alias("first_minute"),
            last_minute.alias("last_minute"),
            (to_epoch_minute(last_minute) - to_epoch_minute(first_minute) + 1).alias(
                "span_minutes"
            ),
            count("*").alias("observed_minutes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def sensor_minutes(measurements: DataFrame) -> DataFrame:
    """Return each sensor's mean temperature per minute alongside the location-wide mean for that minute."""
    timestamped = with_event_time(
        _filter_has_location(measurements).dropna(subset="temperature")
    )
    by_sensor = materialize(
        aggregate_by_minute(
            timestamped, ["location_id", "sensor_id"], "event_time", "temperature"
        )
    )
    location_mean = mean_from_totals().alias("location_mean")
    by_location = merge_totals(by_sensor, LOCATION_KEYS).select(
        "location_id", "minute", location_mean
    )
    return lookup_join(
        by_sensor.filter(col("sensor_id").isNotNull()),
        by_location,
        ["location_id", "minute"],
    ).select(
        "location_id",
        "sensor_id",
        "minute",
        "n_values",
        mean_from_totals().alias("sensor_mean"),
        "location_mean",
    )


def status_summary(measurements: DataFrame) -> DataFrame:
    """Return row counts, distinct sensor counts and min/mean/max temperature per location and status."""
    return (
        _filter_finite_temperatures(measurements)
        .groupBy("location_id", status_of(col("temperature")).alias("status"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("sensor_id").alias("n_sensors"),
            F.min("temperature").alias("min_temperature"),
            avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def temperature_quantiles(
    measurements: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate the named temperature quantiles per location, using mergeable KLL sketches to avoid a sort."""
    sketch = kll_sketch_agg_double("temperature", _QUANTILE_SKETCH_SIZE)
    merged = (
        _filter_finite_temperatures(measurements)
        .groupBy("location_id", merge_salt())
        .agg(count("*").alias("n_values"), sketch.alias("sketch"))
        .groupBy("location_id")
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
    )
    quantile_columns = [
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return merged.select("location_id", "n_values", *quantile_columns)


def estimate_active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct sensor counts per location.

    The cumulative count unions the hourly HLL sketches, so the window processes only one row per hour.
    """
    hourly = (
        _filter_has_location(readings)
        .filter(col("sensor_id").isNotNull())
        .groupBy("location_id", date_trunc("hour", "ts").alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            distinct_sketch(col("sensor_id")).alias("sketch"),
        )
    )
    cumulative_window = (
        Window.partitionBy("location_id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly.select(
        "location_id",
        "hour_start",
        "n_readings",
        hll_sketch_estimate("sketch").alias("approx_sensors"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_sensors_so_far"
        ),
    )
