"""Maintain the registry of known sensors and their health status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    when,
)

from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.repeats import first_per_key
from tallyweir.session import materialize
from tallyweir.sources.outputs import KeyedTable
from tallyweir.telemetry.readings import (
    EVENT_ORDER,
    READING_COLUMNS,
    get_broken_sensors,
    numeric_event_sort_key,
    event_sort_key,
    filter_usable,
)

REGISTRY_SCHEMA = "sensor_id string, working_ok boolean, failed_at timestamp"


def open_registry(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Open the registry at `path`. A new registry is seeded from `initial` if given, and is otherwise empty."""
    registry = KeyedTable(spark, path, REGISTRY_SCHEMA, ["sensor_id"])
    if initial is not None and not registry.exists():
        registry.replace(_with_null_failed_at(initial))
    return registry


def _with_null_failed_at(sensors: DataFrame) -> DataFrame:
    return sensors.select(
        "sensor_id", "working_ok", lit(None).cast("timestamp").alias("failed_at")
    )


def filter_by_registry(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Drop readings with a null `sensor_id` or a sensor registered as broken, and add a `registered` flag."""
    sensor_status = registry.select(
        "sensor_id", col("working_ok").eqNullSafe(True).alias("works")
    )
    joined = LookupTable(sensor_status, ["sensor_id"], stored=True).join(
        readings.filter(col("sensor_id").isNotNull())
    )
    filtered = joined.filter(coalesce("works", lit(True)))
    return filtered.select(
        *readings.columns, col("works").isNotNull().alias("registered")
    )


def register_new(readings: DataFrame, registry: KeyedTable) -> DataFrame:
    """Insert unregistered sensors as working and return them with their `first_seen` time and location."""
    registered_ids = LookupTable(registry.read().select("sensor_id"), ["sensor_id"])
    unregistered = registered_ids.join(
        filter_usable(readings).select("sensor_id", "location_id", *EVENT_ORDER),
        "left_anti",
    )
    new_sensors = materialize(
        first_per_key(unregistered, ["sensor_id"], EVENT_ORDER).select(
            "sensor_id",
            col("ts").alias("first_seen"),
            "location_id",
            lit(True).alias("working_ok"),
        )
    )
    registry.upsert(_with_null_failed_at(new_sensors))
    return new_sensors


def get_first_failure_times(observations: DataFrame) -> DataFrame:
    """Return the earliest `bad_at` per `sensor_id` as `first_bad`, which is null if the sensor has no failures."""
    return observations.groupBy("sensor_id").agg(F.min("bad_at").alias("first_bad"))


def get_observed_sensors(readings: DataFrame) -> DataFrame:
    """Return each sensor with a usable reading and its first failure time, if any. Supports streaming input."""
    return get_first_failure_times(
        filter_usable(readings).withColumn("bad_at", when(~col("in_range"), col("ts")))
    )


def merge(registry: DataFrame, observed_sensors: DataFrame) -> DataFrame:
    """Merge `get_observed_sensors` output into the registry and label each row's `change`. Failures are permanent."""
    joined = registry.withColumn("listed", lit(True)).join(
        observed_sensors, "sensor_id", "full"
    )
    is_new = col("listed").isNull()
    is_new_failure = (is_new | col("working_ok").eqNullSafe(True)) & col(
        "first_bad"
    ).isNotNull()
    # A late-arriving reading can move `failed_at` earlier, but it stays null for sensors seeded as broken.
    failed_at = when(
        is_new_failure | col("failed_at").isNotNull(), least("failed_at", "first_bad")
    )
    return joined.select(
        "sensor_id",
        when(is_new_failure, False)
        .when(is_new, True)
        .otherwise(col("working_ok"))
        .alias("working_ok"),
        failed_at.alias("failed_at"),
        when(is_new, "inserted")
        .when(failed_at.eqNullSafe(col("failed_at")), "unchanged")
        .otherwise("updated")
        .alias("change"),
    )


def upsert_changes(registry: KeyedTable, observed_sensors: DataFrame) -> None:
    """Upsert only the new or changed sensors from `get_observed_sensors`. Suited to frequent, small batches."""
    observed_sensors = materialize(observed_sensors)
    observed_ids = LookupTable(
        observed_sensors.select("sensor_id"), ["sensor_id"], stored=True
    )
    existing_sensors = observed_ids.join(registry.read(), "left_semi", unique_keys=True)
    registry.upsert(
        merge(existing_sensors, observed_sensors)
        .filter(col("change") != "unchanged")
        .drop("change")
    )


def merge_and_overwrite(registry: KeyedTable, readings: DataFrame) -> DataFrame:
    """Merge a batch of readings into the registry, overwrite the stored table and return the merged rows."""
    merged = materialize(merge(registry.read(), get_observed_sensors(readings)))
    registry.replace(merged.drop("change"))
    return merged


def find_sensor_failures(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each previously working sensor's first out-of-range reading, with reading counts before and after it."""
    usable = filter_usable(readings)
    out_of_range = usable.filter(~col("in_range")).select(*READING_COLUMNS)
    first_failures = materialize(
        first_per_key(out_of_range, ["sensor_id"], EVENT_ORDER).join(
            get_broken_sensors(registry), "sensor_id", "left_anti"
        )
    )
    failure_keys = first_failures.select("sensor_id", event_sort_key().alias("failure"))
    failure_lookup = LookupTable(failure_keys, ["sensor_id"], stored=True)
    is_after_failure = event_sort_key() > col("failure")
    counts = (
        failure_lookup.join(usable, "inner")
        .groupBy("sensor_id")
        .agg(
            count_if(event_sort_key() < col("failure")).alias("n_before"),
            count_if(is_after_failure).alias("n_after"),
            count_if(is_after_failure & col("in_range")).alias("n_valid_after"),
        )
    )
    return first_failures.withColumnRenamed("ts", "failed_at").join(counts, "sensor_id")


def summarize_fleet_health(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count reporting sensors by location and health status, using each sensor's latest location."""
    sensors = (
        filter_usable(readings)
        .groupBy("sensor_id", "location_id")
        .agg(
            F.max(numeric_event_sort_key()).alias("last"),
            bool_and("in_range").alias("all_good"),
        )
        .groupBy("sensor_id")
        .agg(
            max_by("location_id", "last").alias("location_id"),
            bool_and("all_good").alias("all_good"),
        )
    )
    sensor_status = registry.select(
        "sensor_id", col("working_ok").eqNullSafe(True).alias("worked")
    )
    was_working = coalesce("worked", lit(True))
    return (
        sensors.join(sensor_status, "sensor_id", "left")
        .groupBy("location_id")
        .agg(
            count("*").alias("n_sensors"),
            count_if(~was_working).alias("n_broken_before"),
            count_if(was_working & ~col("all_good")).alias("n_failed"),
            count_if(was_working & col("all_good")).alias("n_working"),
            count_if(col("worked").isNull()).alias("n_new"),
        )
    )
