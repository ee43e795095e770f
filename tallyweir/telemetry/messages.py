"""Encode and decode the five-field JSON measurement messages sent through the queue."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    split,
    struct,
    to_json,
    trim,
    when,
)

from tallyweir.functions.json_fields import (
    allow_duplicate_keys,
    extract_identifier,
    as_number,
    as_string,
    parse_object,
)
from tallyweir.functions.numbers import is_finite
from tallyweir.functions.thermistor import CRITICAL, status_of
from tallyweir.functions.times import (
    format_iso_microseconds,
    to_microseconds,
    microseconds_between,
    parse_time,
)
from tallyweir.operators.repeats import first_per_key
from tallyweir.operators.shaping import evaluate_once
from tallyweir.session import materialize
from tallyweir.sources.outputs import staged
from tallyweir.telemetry.readings import with_temperature

MESSAGE_SCHEMA = "sensor_id variant, location_id variant, temperature variant, status variant, timestamp variant"
DECODED_FIELDS = ("sensor_id", "location_id", "temperature", "status", "event_time")
# Alert subject and message template. The placeholders are sensor ID, temperature and location ID.
ALERT_SUBJECT = "Critical sensor temperature"
ALERT_TEMPLATE = "Sensor %s is in critical state with temperature %s at %s!"
# Queue retention period for unread messages, by environment.
RETENTION = {"dev": timedelta(seconds=60), "prod": timedelta(seconds=3600)}

# Matches a valid message in the sensor job's format: all five fields in order, with no escape sequences.
_JSON_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_SIMPLE_MESSAGE_PATTERN = (
    rf'\A\{{"sensor_id": ?{_JSON_STRING_PATTERN}, ?"location_id": ?{_JSON_STRING_PATTERN}, ?"temperature": ?{_JSON_NUMBER_PATTERN}, ?'
    rf'"status": ?{_JSON_STRING_PATTERN}, ?"timestamp": ?{_JSON_STRING_PATTERN}\}}\z'
)


def message_body(time_col: Column) -> Column:
    """Serialize the measurement in the current row to JSON."""
    timestamp = format_iso_microseconds(time_col).alias("timestamp")
    return to_json(
        struct("sensor_id", "location_id", "temperature", "status", timestamp)
    )


def build_responses(outcomes: DataFrame) -> DataFrame:
    """Build responses (`reading_id`, `status_code`, `body`) from the output of `readings.classify_outcomes`."""
    responses = with_temperature(outcomes.dropna(subset="status_code"))
    body = when(col("outcome") == "accepted", message_body(col("ts")))
    return responses.select("reading_id", "status_code", body.alias("body"))


def encode_dump(measurements: DataFrame) -> DataFrame:
    """Drop incomplete dump rows and add a message `body`, using the current time where `event_time` is null."""
    complete = measurements.dropna(subset=["sensor_id", "location_id"]).filter(
        is_finite(col("temperature"))
    )
    enriched = complete.withColumns(
        {
            "status": status_of(col("temperature")),
            "event_time": parse_time(col("measured_at")),
        }
    )
    return enriched.select(
        *DECODED_FIELDS,
        message_body(coalesce("event_time", current_timestamp())).alias("body"),
    )


def write_messages(measurements: DataFrame, output_dir: str) -> DataFrame:
    """Write the `encode_dump` messages as JSON Lines to a new `output_dir` and return the encoded rows."""
    # Materialize first, because the processing timestamp would change between evaluations.
    encoded = materialize(encode_dump(measurements))
    with staged(measurements.sparkSession, output_dir) as staging_path:
        encoded.select("body").write.text(staging_path)
    return encoded


def decode(messages: DataFrame) -> DataFrame:
    """Parse `body` into `is_object`, the `DECODED_FIELDS` and the raw timestamp string `measured_at`.

    A missing or wrongly typed field becomes null without affecting the others. Most messages match the
    simple format and take a fast path that splits on quotes; only the rest go through the JSON parser.
    """
    allow_duplicate_keys(messages.sparkSession)
    body = col("body")
    tokens = col("_pieces")
    message = col("_message")
    tokenized = evaluate_once(
        messages, "_pieces", when(body.rlike(_SIMPLE_MESSAGE_PATTERN), split(body, '"'))
    )
    parsed = evaluate_once(
        tokenized, "_message", when(tokens.isNull(), parse_object(body, MESSAGE_SCHEMA))
    )
    fields = {
        "is_object": tokens.isNotNull() | message.isNotNull(),
        "sensor_id": coalesce(
            tokens[3], extract_identifier(message, "sensor_id", body)
        ),
        "location_id": coalesce(
            tokens[7], extract_identifier(message, "location_id", body)
        ),
        "temperature": coalesce(
            trim(tokens[10], lit(":, ")).cast("double"),
            as_number(message["temperature"]),
        ),
        "status": coalesce(tokens[13], as_string(message["status"])),
        "measured_at": coalesce(tokens[17], as_string(message["timestamp"])),
    }
    decoded = parsed.withColumns(fields).drop("_pieces", "_message")
    return evaluate_once(decoded, "event_time", parse_time(col("measured_at")))


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each message."""
    return first_per_key(messages, ["message_id"], ["delivered_at"])


def alerts(measurements: DataFrame) -> DataFrame:
    """Return every complete, critical measurement with an alert `subject` and `message`, without throttling."""
    complete = measurements.dropna(subset=["sensor_id", "location_id", "temperature"])
    critical = complete.filter(col("status") == CRITICAL)
    alert_message = format_string(
        ALERT_TEMPLATE, "sensor_id", col("temperature").cast("string"), "location_id"
    )
    return critical.withColumns(
        {"subject": lit(ALERT_SUBJECT), "message": alert_message}
    )


def _delivery_latency_micros() -> Column:
    return microseconds_between(col("sent_at"), col("delivered_at"))


def is_delivered_within(retention: timedelta) -> Column:
    """Return whether the message was delivered within the `retention` period."""
    return _delivery_latency_micros() <= to_microseconds(retention)


def evaluate_retention(
    messages: DataFrame, retention_periods: Mapping[str, timedelta] = RETENTION
) -> DataFrame:
    """Return each message's first-delivery latency and a `kept_<name>` flag for each retention period."""
    first_deliveries = deduplicate_deliveries(
        messages.select("message_id", "sent_at", "delivered_at")
    )
    retained_flags = [
        is_delivered_within(period).alias(f"kept_{name}")
        for name, period in retention_periods.items()
    ]
    return first_deliveries.select(
        "message_id",
        (_delivery_latency_micros() / 1e6).alias("wait_seconds"),
        *retained_flags,
    )
