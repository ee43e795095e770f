"""Parse raw sensor events: JSON objects with no reading id or timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from tallyweir.functions.json_fields import extract_identifier, parse_object
from tallyweir.operators.shaping import evaluate_once
from tallyweir.session import set_utc_timezone
from tallyweir.sources.folders import add_line_numbers

EVENT_SCHEMA = "sensor_id variant, location_id variant, value variant"
_IDS_PER_BATCH = 10**12


def parse_events(lines: DataFrame, batch: int = 0) -> DataFrame:
    """Parse JSON events from `read_text_lines` into readings, timestamped with their file's arrival time.

    Ids and values may be strings or numbers. A line that is not a JSON object becomes a reading with
    the raw text as its value and null sensor and location ids, so the ingestion job quarantines it.
    """
    set_utc_timezone(lines.sparkSession)
    events = evaluate_once(
        add_line_numbers(lines), "event", parse_object(col("line"), EVENT_SCHEMA)
    )
    overflow_error = raise_error(
        f"A batch of over {_IDS_PER_BATCH:,} events would take the ids of the next; split it"
    )
    line_number = when(col("number") < _IDS_PER_BATCH, col("number")).otherwise(
        overflow_error
    )
    return events.select(
        (line_number + batch * _IDS_PER_BATCH).alias("reading_id"),
        col("written").alias("ts"),
        *[
            extract_identifier(col("event"), name, col("line")).alias(name)
            for name in ("sensor_id", "location_id")
        ],
        when(col("event").isNull(), col("line"))
        .otherwise(col("event.value").cast("string"))
        .alias("value"),
    )
