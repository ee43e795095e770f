"""Independent DuckDB reference queries for testing the pipelines in `measurements`."""

from tallyweir.plans.sensors_sql import STATUS_BAND

_EVENT_TIME = r"""
CASE WHEN regexp_full_match(measured_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
          AND measured_at NOT LIKE '0000%'
     THEN TRY_CAST(left(measured_at, 26) AS TIMESTAMP) END"""

TIMED_MEASUREMENTS = f"""
timed AS (
    SELECT sensor_id, location_id, CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
           date_trunc('minute', {_EVENT_TIME}) AS minute
    FROM measurements WHERE location_id IS NOT NULL AND minute IS NOT NULL
)"""

_DECODED = f"""
objects AS MATERIALIZED (
    SELECT message_id, delivered_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS j
    FROM queue_messages
),
decoded AS (
    SELECT message_id, delivered_at, j IS NOT NULL AS is_object,
           CASE WHEN json_type(j, '$.sensor_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN j ->> '$.sensor_id' END AS sensor_id,
           CASE WHEN json_type(j, '$.location_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN j ->> '$.location_id' END AS location_id,
           CASE WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (j ->> '$.temperature')::DOUBLE END AS temperature,
           CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j ->> '$.status' END AS status,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS measured_at,
           {_EVENT_TIME} AS event_time
    FROM objects
),
earliest AS (
    SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivered_at) = 1
),
timed AS (
    SELECT *, date_trunc('minute', event_time) AS minute, date_trunc('hour', delivered_at) + INTERVAL 1 HOUR AS run_at
    FROM decoded WHERE location_id IS NOT NULL AND event_time IS NOT NULL
)"""

# CTE template that builds the gap-filled minute report from `timed`, grouped by `keys`.
DENSE_MINUTES = """
means AS (SELECT {keys}, minute, avg(temperature) AS mean, count(*) AS n FROM timed GROUP BY ALL),
spine AS (
    SELECT {keys}, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM means GROUP BY {keys}
),
dense AS (
    SELECT {keys}, minute, CASE WHEN n IS NULL THEN 0 ELSE printf('%.2f', mean)::DOUBLE END AS temperature,
           coalesce(n, 0) AS n_rows
    FROM spine LEFT JOIN means USING ({keys}, minute)
)"""

_LOCATION_REPORT = f"""{DENSE_MINUTES.format(keys="location_id")}
SELECT * REPLACE (strftime(minute, '%Y-%m-%dT%H:%M:%S') AS minute) FROM dense"""

DUMP_MINUTE_REPORT = f"WITH {TIMED_MEASUREMENTS}, {_LOCATION_REPORT}"

QUEUE_MINUTE_REPORT = f"WITH {_DECODED}, {_LOCATION_REPORT}"

RETAINED_MINUTE_REPORT = f"""
WITH queue_messages AS (FROM main.queue_messages WHERE delivered_at <= sent_at + INTERVAL 60 SECOND),
{_DECODED}, {_LOCATION_REPORT}"""

LOCATION_REPORT_MAPS = f"""
SELECT location_id, left(minute, 10)::DATE AS day, sum(n_rows)::BIGINT AS n_records,
       map(list(minute ORDER BY minute), list(temperature ORDER BY minute)) AS report
FROM ({QUEUE_MINUTE_REPORT}) GROUP BY location_id, day"""

HOURLY_RUN_REPORTS = f"WITH {_DECODED}, {DENSE_MINUTES.format(keys='run_at, location_id')} SELECT * FROM dense"

DECODED_MESSAGES = f"WITH {_DECODED} SELECT * EXCLUDE (measured_at) FROM decoded"

DRAINED_MESSAGES = f"WITH {_DECODED} SELECT * EXCLUDE (measured_at, is_object) FROM earliest WHERE is_object"

CRITICAL_MESSAGE_ALERTS = f"""
WITH {_DECODED}
SELECT message_id, sensor_id, location_id, temperature,
       'Sensor ' || sensor_id || ' is in critical state with temperature ' || temperature
       || ' at ' || location_id || '!' AS message
FROM earliest WHERE status = 'TEMPERATURE_CRITICAL' AND message IS NOT NULL"""

LOCATION_BATCHES = f"""
WITH {_DECODED}
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY delivered_at, message_id) - 1 AS position,
       (dense_rank() OVER (ORDER BY location_id) - 1)::INTEGER AS batch_index, temperature, measured_at
FROM decoded WHERE location_id IS NOT NULL"""

ON_TIME_MINUTE_MEANS = f"""
WITH {_DECODED}
SELECT location_id, minute, printf('%.2f', avg(temperature))::DOUBLE AS temperature, count(*) AS n_values
FROM timed WHERE temperature IS NOT NULL AND delivered_at <= event_time + INTERVAL 1 HOUR GROUP BY ALL"""

MERGED_MINUTE_MEANS = f"""
WITH {_DECODED}
SELECT location_id, date_trunc('minute', event_time) AS minute, avg(temperature) AS temperature,
       count(*) AS n_values, count(DISTINCT date_trunc('hour', delivered_at)) AS n_runs
FROM earliest WHERE location_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL"""

MESSAGE_RETENTION = """
SELECT message_id, (epoch_us(delivered_at) - epoch_us(sent_at)) / 1e6 AS wait_seconds,
       wait_seconds <= 60 AS kept_dev, wait_seconds <= 3600 AS kept_prod
FROM queue_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivered_at) = 1"""

LOCATION_COVERAGE = f"""
WITH {TIMED_MEASUREMENTS}
SELECT location_id, min(minute) AS first_minute, max(minute) AS last_minute,
       date_diff('minute', min(minute), max(minute)) + 1 AS span_minutes,
       count(DISTINCT minute) AS observed_minutes, count(*) AS n_rows
FROM timed GROUP BY location_id"""

REPORT_GAPS = f"""
WITH {TIMED_MEASUREMENTS},
steps AS (
    SELECT location_id, minute, lead(minute) OVER (PARTITION BY location_id ORDER BY minute) AS next_minute FROM timed
)
SELECT location_id, minute + INTERVAL 1 MINUTE AS gap_start, next_minute - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', minute, next_minute) - 1 AS gap_minutes
FROM steps WHERE gap_minutes > 0"""

FIVE_MINUTE_MOVING_MEANS = f"""
WITH {TIMED_MEASUREMENTS}, {DENSE_MINUTES.format(keys="location_id")}
SELECT s.location_id, s.minute, count(t.temperature) AS n_values, avg(t.temperature) AS moving_mean
FROM spine s LEFT JOIN timed t
  ON t.location_id = s.location_id AND t.minute BETWEEN s.minute - INTERVAL 4 MINUTE AND s.minute
GROUP BY ALL"""

SENSOR_MINUTE_MEANS = f"""
WITH {TIMED_MEASUREMENTS},
beside AS (SELECT *, avg(temperature) OVER (PARTITION BY location_id, minute) AS location_mean FROM timed)
SELECT location_id, sensor_id, minute, count(*) AS n_values, avg(temperature) AS sensor_mean,
       any_value(location_mean) AS location_mean
FROM beside WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL"""

LOCATION_STATUS_SUMMARY = f"""
SELECT location_id, {STATUS_BAND} AS status, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
       min(temperature) AS min_temperature, avg(temperature) AS mean_temperature, max(temperature) AS max_temperature
FROM measurements WHERE location_id IS NOT NULL AND isfinite(temperature) GROUP BY ALL"""

EXPORTED_MEASUREMENTS = """
SELECT location_id, temperature, nullif(measured_at, '') AS measured_at
FROM measurements WHERE location_id IS NOT NULL"""
