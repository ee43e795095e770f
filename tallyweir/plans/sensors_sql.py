"""Independent DuckDB reference queries for testing the pipelines in `sensors`."""

_PARSED = r"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *')
                   THEN coalesce(TRY_CAST(trim(value, ' ') AS DOUBLE), 'nan'::DOUBLE) END AS r
    FROM sensor_readings
),
usable AS (
    SELECT *, NOT isnan(r) AND r BETWEEN 1 AND 20000 AS good
    FROM parsed WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND r IS NOT NULL
),
broken AS (SELECT sensor_id FROM sensor_registry WHERE working_ok IS NOT TRUE)"""

# Recursive CTE that scans each payload's readings in order, tracking the timestamp of the last retained one.
_DEDUPLICATED = """
numbered AS (
    SELECT reading_id, ts, dense_rank() OVER (ORDER BY sensor_id, location_id, value) AS payload,
           row_number() OVER (PARTITION BY sensor_id, location_id, value ORDER BY ts, reading_id) AS n
    FROM sensor_readings
),
walk AS (
    SELECT payload, n, reading_id, ts AS last_kept, true AS is_kept FROM numbered WHERE n = 1
    UNION ALL
    SELECT x.payload, x.n, x.reading_id,
           CASE WHEN x.ts >= w.last_kept + INTERVAL 1 HOUR THEN x.ts ELSE w.last_kept END,
           x.ts >= w.last_kept + INTERVAL 1 HOUR
    FROM walk w JOIN numbered x ON x.payload = w.payload AND x.n = w.n + 1
),
kept AS (SELECT reading_id FROM walk WHERE is_kept)"""

_CELSIUS = "1 / (1.129148e-3 + 2.34125e-4 * ln(r) + 8.76741e-8 * (ln(r) * ln(r) * ln(r))) - 273.15"

STATUS_BAND = """CASE WHEN temperature < 20 THEN 'TEMPERATURE_TOO_LOW' WHEN temperature < 100 THEN 'OK'
            WHEN temperature < 250 THEN 'TEMPERATURE_TOO_HIGH' ELSE 'TEMPERATURE_CRITICAL' END"""

_MEASUREMENT_CTES = f"""
WITH RECURSIVE {_PARSED}, {_DEDUPLICATED},
accepted AS (
    SELECT * FROM usable SEMI JOIN kept USING (reading_id) ANTI JOIN broken USING (sensor_id)
    QUALIFY bool_and(good) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id)
),
measured AS MATERIALIZED (SELECT reading_id, ts, sensor_id, location_id, {_CELSIUS} AS temperature FROM accepted)"""

ACCEPTED_MEASUREMENTS = (
    f"{_MEASUREMENT_CTES} SELECT *, {STATUS_BAND} AS status FROM measured"
)

# Omits the alert text: it includes the temperature, whose last digit depends on the engine's log implementation.
CRITICAL_MEASUREMENTS = (
    f"{_MEASUREMENT_CTES} SELECT * FROM measured WHERE temperature >= 250"
)

READINGS_MINUTE_REPORT = f"""{_MEASUREMENT_CTES},
means AS (
    SELECT location_id, date_trunc('minute', ts) AS minute, avg(temperature) AS mean, count(*) AS n
    FROM measured GROUP BY ALL
),
spine AS (
    SELECT location_id, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM means GROUP BY location_id
)
SELECT location_id, minute, coalesce(printf('%.2f', mean)::DOUBLE, 0) AS temperature, coalesce(n, 0) AS n_readings
FROM spine LEFT JOIN means USING (location_id, minute)"""

READING_VALIDATION_RESULTS = f"""
WITH {_PARSED}
SELECT reading_id, CASE WHEN isfinite(r) THEN r END AS resistance,
       CASE WHEN sensor_id IS NULL THEN 'missing_sensor' WHEN location_id IS NULL THEN 'missing_location'
            WHEN r IS NULL THEN 'bad_value' WHEN isnan(r) OR r < 1 OR r > 20000 THEN 'out_of_range'
            ELSE 'in_range' END AS verdict
FROM parsed"""

READING_TEMPERATURES = f"""
WITH {_PARSED}
SELECT reading_id, {_CELSIUS} AS temperature, {STATUS_BAND} AS status FROM parsed WHERE r BETWEEN 1 AND 20000"""

FIRST_READING_PER_PAYLOAD = """
SELECT reading_id, ts, sensor_id, location_id, value,
       count(*) OVER (PARTITION BY sensor_id, location_id, value) AS n_copies
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, location_id, value ORDER BY ts, reading_id) = 1"""

DEDUPLICATED_READINGS = f"""
WITH RECURSIVE {_DEDUPLICATED}
SELECT reading_id, ts, sensor_id, location_id, value FROM sensor_readings SEMI JOIN kept USING (reading_id)"""

READING_OUTCOMES = f"""
WITH RECURSIVE {_PARSED}, {_DEDUPLICATED},
judged AS (
    SELECT reading_id,
           CASE WHEN reading_id NOT IN (FROM kept) THEN 'duplicate'
                WHEN sensor_id IN (FROM broken) OR NOT bool_and(good) OVER (
                    PARTITION BY sensor_id ORDER BY ts, reading_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'muted'
                WHEN good THEN 'accepted' ELSE 'out_of_range' END AS verdict
    FROM usable
)
SELECT reading_id, coalesce(verdict, 'rejected') AS outcome,
       CASE WHEN verdict = 'accepted' THEN 200 WHEN verdict IN ('muted', 'out_of_range') THEN 204 END AS status_code
FROM sensor_readings LEFT JOIN judged USING (reading_id)"""

REGISTRY_FILTERED_READINGS = """
SELECT reading_id, r.sensor_id, location_id, value, g.sensor_id IS NOT NULL AS registered
FROM sensor_readings r LEFT JOIN sensor_registry g ON r.sensor_id = g.sensor_id
WHERE r.sensor_id IS NOT NULL AND (g.sensor_id IS NULL OR g.working_ok)"""

NEW_SENSORS = f"""
WITH {_PARSED}
SELECT sensor_id, ts AS first_seen, location_id, true AS working_ok
FROM usable ANTI JOIN sensor_registry USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) = 1"""

_MERGED_REGISTRY = f"""
WITH {_PARSED},
heard AS (SELECT sensor_id, min(ts) FILTER (NOT good) AS first_bad FROM usable GROUP BY sensor_id),
merged AS (
    SELECT sensor_id, first_bad IS NULL AS working_ok, first_bad AS failed_at, 'inserted' AS change
    FROM heard ANTI JOIN sensor_registry USING (sensor_id)
    UNION ALL
    SELECT sensor_id, first_bad IS NULL, first_bad, CASE WHEN first_bad IS NULL THEN 'unchanged' ELSE 'updated' END
    FROM sensor_registry LEFT JOIN heard USING (sensor_id) WHERE working_ok
    UNION ALL
    SELECT sensor_id, working_ok, NULL, 'unchanged' FROM sensor_registry WHERE working_ok IS NOT TRUE
)"""

REGISTRY_CHANGES = (
    f"{_MERGED_REGISTRY} SELECT sensor_id, working_ok, change FROM merged"
)

REGISTRY_FAILURE_TIMES = (
    f"{_MERGED_REGISTRY} SELECT sensor_id, working_ok, failed_at FROM merged"
)

SENSOR_FAILURES = f"""
WITH {_PARSED},
counted AS (
    SELECT sensor_id, reading_id, ts AS failed_at, location_id, value, good,
           row_number() OVER by_time - 1 AS n_before,
           count(*) OVER later AS n_after, count(*) FILTER (good) OVER later AS n_valid_after
    FROM usable ANTI JOIN broken USING (sensor_id)
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY ts, reading_id),
           later AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (good) FROM counted WHERE NOT good
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY n_before) = 1"""

FLEET_HEALTH = f"""
WITH {_PARSED},
sensors AS (
    SELECT location_id, bool_and(good) OVER (PARTITION BY sensor_id) AS all_good,
           sensor_id IN (FROM broken) AS was_broken,
           sensor_id NOT IN (SELECT sensor_id FROM sensor_registry) AS is_new
    FROM usable QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) = 1
)
SELECT location_id, count(*) AS n_sensors, count(*) FILTER (was_broken) AS n_broken_before,
       count(*) FILTER (NOT was_broken AND NOT all_good) AS n_failed,
       count(*) FILTER (NOT was_broken AND all_good) AS n_working, count(*) FILTER (is_new) AS n_new
FROM sensors GROUP BY location_id"""
