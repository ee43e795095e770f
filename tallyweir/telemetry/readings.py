"""Validate and deduplicate raw sensor readings and convert them to temperatures.

A reading has a `reading_id`, a receipt timestamp `ts`, and a payload of `sensor_id`, `location_id` and
`value` (the resistance as a string). One out-of-range resistance permanently marks its sensor as broken.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    unix_micros,
    when,
)

from tallyweir.functions.conditions import any_null
from tallyweir.functions.numbers import parse_double
from tallyweir.functions.thermistor import (
    CRITICAL,
    DEFAULT_COEFFICIENTS,
    Coefficients,
    celsius,
    in_range,
    status_of,
)
from tallyweir.operators.lookup import LookupTable, lookup_join
from tallyweir.operators.repeats import DeduplicationRule
from tallyweir.operators.shaping import evaluate_once
from tallyweir.session import materialize

PAYLOAD_COLUMNS = ("sensor_id", "location_id", "value")
EVENT_ORDER = ("ts", "reading_id")
READING_COLUMNS = ("reading_id", "ts", *PAYLOAD_COLUMNS)
READING_SCHEMA = "reading_id bigint, ts timestamp, sensor_id string, location_id string, value string"
MEASUREMENT_COLUMNS = (
    "reading_id",
    "ts",
    "sensor_id",
    "location_id",
    "temperature",
    "status",
)

# A payload resent within this window is treated as a duplicate.
DEDUP_HORIZON = timedelta(hours=1)
# Response status code by outcome. Other outcomes have no status code.
STATUS_CODES = {"accepted": 200, "muted": 204, "out_of_range": 204}
_ID_RANGE = Decimal(2**64)


def event_sort_key() -> Column:
    """Return a struct that sorts readings in event order."""
    return struct(*EVENT_ORDER)


def numeric_event_sort_key() -> Column:
    """Encode `event_sort_key` as a number for `min` and `max`, since a struct would force a sort-based aggregation."""
    return _sort_key_time_component(col("ts")) + col("reading_id")


def _sort_key_time_component(time_col: Column) -> Column:
    return unix_micros(time_col) * _ID_RANGE


def with_resistance(readings: DataFrame) -> DataFrame:
    """Add `resistance` by parsing `value` as a double. It may be NaN or infinite, and is null if parsing fails."""
    return evaluate_once(readings, "resistance", parse_double(col("value")))


def validate(readings: DataFrame) -> DataFrame:
    """Add `resistance` and a `verdict` from stateless, row-level checks."""
    verdict = (
        when(col("sensor_id").isNull(), "missing_sensor")
        .when(col("location_id").isNull(), "missing_location")
        .when(col("resistance").isNull(), "bad_value")
        .when(in_range(col("resistance")), "in_range")
        .otherwise("out_of_range")
    )
    return with_resistance(readings).withColumn("verdict", verdict)


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the few readings whose `verdict` is not `in_range`, materialized to avoid rescanning the input."""
    return materialize(
        validate(readings)
        .filter(col("verdict") != "in_range")
        .select(*READING_COLUMNS, "verdict")
    )


def filter_unusable(validated: DataFrame) -> DataFrame:
    """Return readings missing an ID or a numeric value, with their `verdict`. They do not affect sensor state."""
    return validated.filter(~col("verdict").isin("in_range", "out_of_range")).select(
        *READING_COLUMNS, "verdict"
    )


def filter_out_of_range(validated: DataFrame) -> DataFrame:
    """Return readings whose resistance is outside the valid range."""
    return validated.filter(col("verdict") == "out_of_range").select(*READING_COLUMNS)


def filter_usable(readings: DataFrame) -> DataFrame:
    """Return readings with both IDs and a numeric value, adding `resistance` and an `in_range` flag."""
    with_ids = readings.select(*READING_COLUMNS).filter(
        ~any_null(["sensor_id", "location_id"])
    )
    usable = with_resistance(with_ids).filter(col("resistance").isNotNull())
    return usable.withColumn("in_range", in_range(col("resistance")))


def get_broken_sensors(registry: DataFrame) -> DataFrame:
    """Return the IDs of registered sensors whose `working_ok` is false or null."""
    return registry.filter(~col("working_ok").eqNullSafe(True)).select("sensor_id")


def compute_sensor_cutoffs(validated: DataFrame, registry: DataFrame) -> LookupTable:
    """Build a lookup of broken sensors: `was_broken` if already broken, and the sort key of any first `failure`.

    Aggregating the rare out-of-range readings is sufficient. A running window partitioned by sensor would
    sort all readings of a high-volume sensor in a single task.
    """
    failures = filter_out_of_range(validated).select(
        "sensor_id", event_sort_key().alias("failure")
    )
    already_broken = get_broken_sensors(registry).withColumn("was_broken", lit(True))
    cutoffs = (
        failures.unionByName(already_broken, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            F.min("failure").alias("failure"), bool_or("was_broken").alias("was_broken")
        )
    )
    return LookupTable(cutoffs, ["sensor_id"])


def _flag_muted_readings(readings: DataFrame, cutoffs: LookupTable) -> DataFrame:
    """Return usable readings with `in_range` and `is_muted`, which is true if the sensor was already broken."""
    is_muted = coalesce("was_broken", event_sort_key() > col("failure"), lit(False))
    return cutoffs.join(filter_usable(readings)).select(
        *READING_COLUMNS, "in_range", is_muted.alias("is_muted")
    )


def filter_trusted_readings(readings: DataFrame, cutoffs: LookupTable) -> DataFrame:
    """Return in-range readings from sensors that had not yet failed, including duplicates.

    Deduplicating after this filter processes fewer rows and gives the same result: a sensor's first out-of-range
    reading is never a duplicate, and no trusted reading follows an untrusted one with the same payload.
    """
    return (
        _flag_muted_readings(readings, cutoffs)
        .filter(col("in_range") & ~col("is_muted"))
        .select(*READING_COLUMNS)
    )


def get_critical_measurements(
    readings: DataFrame, registry: DataFrame, horizon: timedelta = DEDUP_HORIZON
) -> DataFrame:
    """Return accepted readings with a critical temperature.

    Acceptance depends only on out-of-range readings and on a reading's duplicates, which are also
    critical. A single scan materializes those rows, so no other readings are shuffled.
    """
    is_critical = status_of(celsius(col("resistance"))) == CRITICAL
    is_relevant = (col("verdict") == "out_of_range") | (
        (col("verdict") == "in_range") & is_critical
    )
    relevant = materialize(
        validate(readings).filter(is_relevant).select(*READING_COLUMNS, "verdict")
    )
    candidates = filter_trusted_readings(
        relevant, compute_sensor_cutoffs(relevant, registry)
    )
    accepted = DeduplicationRule(PAYLOAD_COLUMNS, "ts", ["reading_id"], horizon).drop(
        candidates, census=relevant
    )
    return with_temperature(accepted).select(*MEASUREMENT_COLUMNS)


def classify_outcomes(
    readings: DataFrame, registry: DataFrame, horizon: timedelta = DEDUP_HORIZON
) -> DataFrame:
    """Label every reading with its `outcome` and response `status_code`."""
    invalid_readings = find_invalid_readings(readings)
    usable = _flag_muted_readings(
        readings, compute_sensor_cutoffs(invalid_readings, registry)
    )
    outcome = (
        when(col("is_repeat"), "duplicate")
        .when(col("is_muted"), "muted")
        .when(col("in_range"), "accepted")
        .otherwise("out_of_range")
    )
    flagged = DeduplicationRule(PAYLOAD_COLUMNS, "ts", ["reading_id"], horizon).flag(
        usable, census=readings
    )
    classified = flagged.select(*READING_COLUMNS, outcome.alias("outcome"))
    rejected = filter_unusable(invalid_readings).select(
        *READING_COLUMNS, lit("rejected").alias("outcome")
    )
    status_code = coalesce(
        *[when(col("outcome") == name, code) for name, code in STATUS_CODES.items()]
    )
    return classified.union(rejected).withColumn("status_code", status_code)


def deduplicate_by_payload(readings: DataFrame) -> DataFrame:
    """Return the first reading and `n_copies` for each distinct payload, with no time limit on duplicates."""
    first_id = (
        F.min(numeric_event_sort_key()) - _sort_key_time_component(F.min("ts"))
    ).cast("bigint")
    payloads = readings.groupBy(*PAYLOAD_COLUMNS).agg(
        first_id.alias("reading_id"),
        F.min("ts").alias("ts"),
        count("*").alias("n_copies"),
    )
    return payloads.select(*READING_COLUMNS, "n_copies")


def with_temperature(
    valid_readings: DataFrame, calibration: DataFrame | None = None
) -> DataFrame:
    """Add `temperature` in Celsius and its `status` to readings whose value is in range.

    `calibration` overrides the coefficients `a`, `b` and `c` per location; other locations use the defaults.
    """
    df = valid_readings
    coefficients = DEFAULT_COEFFICIENTS
    if calibration is not None:
        df = lookup_join(
            df,
            calibration.select("location_id", *Coefficients._fields),
            ["location_id"],
        )
        defaults = DEFAULT_COEFFICIENTS._asdict().items()
        coefficients = Coefficients(
            *[coalesce(name, lit(default)) for name, default in defaults]
        )
    temperature = celsius(col("value").try_cast("double"), coefficients)
    converted = df.select(*valid_readings.columns, temperature.alias("temperature"))
    return converted.withColumn("status", status_of(col("temperature")))
