import json
import math
import random

import numpy as np
import pytest

from tallyweir.functions.thermistor import DEFAULT_COEFFICIENTS
from tallyweir.plans import sensors, sensors_sql
from tallyweir.sources.folders import read_text_lines
from tallyweir.sources.outputs import BatchLog
from tallyweir.sources.tables import read_table
from tallyweir.telemetry import messages, readings, registry
from tallyweir.telemetry.calibration import calibrate, select_control_points
from tallyweir.telemetry.events import parse_events
from tallyweir.telemetry.idempotency import PayloadDeduplicator
from tallyweir.telemetry.ingest import SensorIngest
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    crash_on_commit,
    create_df,
    collect_sorted_rows,
    collect_sql_rows,
    write_tables,
)

# (sensor ID, resistance, expected response status or None if there is no body, expected working_ok afterwards)
SINGLE_READINGS = [
    ("1", 2000, "OK", True),
    ("2", 1500, "OK", True),
    ("3", 1800, None, False),
    ("4", 25000, None, False),
    ("5", 25000, None, False),
    ("6", 15000, "TEMPERATURE_TOO_LOW", True),
    ("7", 500, "TEMPERATURE_TOO_HIGH", True),
    ("8", 10, "TEMPERATURE_CRITICAL", True),
]
KNOWN_SENSORS = [("2", True), ("3", False), ("5", True)]


def make_single_readings(spark):
    return create_df(
        spark,
        [
            (int(sensor_id), timestamp_at(), sensor_id, "A", str(resistance))
            for sensor_id, resistance, _, _ in SINGLE_READINGS
        ],
        "sensor_readings",
    )


def make_sensor_readings(spark, *events):
    """Build a DataFrame of readings for one sensor from (minute, value) pairs."""
    return create_df(
        spark,
        [(minute, timestamp_at(minute), "s", "A", value) for minute, value in events],
        "sensor_readings",
    )


@pytest.fixture
def job(spark, tmp_path):
    return SensorIngest(spark, str(tmp_path / "registry"), str(tmp_path))


@pytest.fixture
def known(spark, tmp_path):
    return registry.open_registry(
        spark,
        str(tmp_path / "registry"),
        create_df(spark, KNOWN_SENSORS, "sensor_registry"),
    )


def test_each_reading_type_produces_expected_message_and_registry_entry(
    spark, known, job
):
    job.process(make_single_readings(spark), 0)
    bodies = [json.loads(body) for (body,) in collect_sorted_rows(job.messages.read())]
    assert [{**body, "temperature": None} for body in bodies] == [
        {
            "sensor_id": sensor_id,
            "location_id": "A",
            "temperature": None,
            "status": status,
            "timestamp": "2025-01-01T00:00:00.000000",
        }
        for sensor_id, _, status, _ in SINGLE_READINGS
        if status
    ]
    assert collect_sorted_rows(known.read(), "sensor_id", "working_ok") == [
        (sensor_id, working_ok) for sensor_id, _, _, working_ok in SINGLE_READINGS
    ]
    expected_alert = f"Sensor 8 is in critical state with temperature {bodies[-1]['temperature']} at A!"
    assert collect_sorted_rows(job.alerts.read(), "subject", "message") == [
        (messages.ALERT_SUBJECT, expected_alert)
    ]


def test_each_reading_type_produces_expected_response(spark):
    responses_df = messages.build_responses(
        readings.classify_outcomes(
            make_single_readings(spark),
            create_df(spark, KNOWN_SENSORS, "sensor_registry"),
        )
    )
    statuses = [
        (code, body and json.loads(body)["status"])
        for _, code, body in collect_sorted_rows(responses_df)
    ]
    assert statuses == [
        (200 if status else 204, status) for _, _, status, _ in SINGLE_READINGS
    ]


@pytest.mark.parametrize("output", ["measurements", "alerts", "registry"])
def test_retry_after_crash_causes_no_duplicates_or_data_loss(
    spark, job, monkeypatch, output
):
    batch_df = make_sensor_readings(
        spark, (0, "10"), (1, "10"), (2, "ERR"), (3, "25000"), (4, "1500")
    )
    with crash_on_commit(monkeypatch, output):
        job.process(batch_df, 0)
    job.process(batch_df, 0)
    assert (
        collect_sorted_rows(job.measurements.read(), "reading_id")
        == collect_sorted_rows(job.alerts.read(), "reading_id")
        == [(0,)]
    )
    assert job.messages.read().count() == 1
    assert collect_sorted_rows(job.quarantine.read(), "reading_id", "verdict") == [
        (2, "bad_value")
    ]
    assert collect_sorted_rows(job.registry.read()) == [("s", False, timestamp_at(3))]


def test_payloads_are_deduplicated_across_batches_until_expiry(spark, job):
    for batch_id, events in {
        1: [(0, "10")],
        2: [(59, "10"), (30, "20")],
        7: [(35, "20"), (60, "10")],
    }.items():
        job.process(make_sensor_readings(spark, *events), batch_id)
    assert collect_sorted_rows(job.measurements.read(), "reading_id") == [
        (0,),
        (30,),
        (60,),
    ]
    assert job.gate.batches_before(*[int(timestamp_at(61).timestamp() * 1e6)] * 2) == {
        "2",
        "7",
    }


def test_late_readings_are_deduplicated_by_event_time(spark, job):
    job.process(make_sensor_readings(spark, (600, "20")), 0)
    job.process(
        make_sensor_readings(
            spark, (0, "10"), (120, "10"), (130, "10"), (240, "10"), (630, "10")
        ),
        1,
    )
    job.process(make_sensor_readings(spark, (250, "10")), 2)
    assert collect_sorted_rows(job.measurements.read(), "reading_id") == [
        (0,),
        (120,),
        (240,),
        (600,),
        (630,),
    ]


def test_future_timestamp_does_not_affect_other_readings(spark, job):
    job.process(
        create_df(
            spark, [(-1, timestamp_at(10**6), "other", "A", "10")], "sensor_readings"
        ),
        0,
    )
    for day in (1, 2):
        job.process(make_sensor_readings(spark, (day * 1440, "10")), day)
    assert collect_sorted_rows(job.measurements.read(), "reading_id") == [
        (-1,),
        (1440,),
        (2880,),
    ]
    assert (
        job.gate.batches_before(*[int(timestamp_at(3 * 1440).timestamp() * 1e6)] * 2)
        == set()
    )


@pytest.mark.parametrize("plans", ["spark", "large_table_plans"])
def test_out_of_order_batches_drop_only_duplicates_of_earlier_retained_readings(
    spark, request, tmp_path, plans
):
    request.getfixturevalue(plans)
    rng, expected = random.Random(1), []
    deduplicator = PayloadDeduplicator(
        BatchLog(spark, str(tmp_path), readings.READING_SCHEMA)
    )
    for batch_id in range(3):
        events = [
            (
                batch_id * 99 + n,
                timestamp_at(rng.randrange(-900, 900)),
                "s",
                "A",
                rng.choice("11112"),
            )
            for n in range(40)
        ]
        deduplicator.admit(batch_id, create_df(spark, events, "sensor_readings"))
        for event in sorted(events, key=lambda event: (event[1], event[0])):
            if not any(
                prior[4] == event[4]
                and 0 <= (event[1] - prior[1]).total_seconds() < 3600
                for prior in expected
            ):
                expected.append(event)
    assert_rows_equal(deduplicator.log.read(), expected)


def test_micro_batch_deduplication_matches_single_batch(spark, tmp_path):
    rng = random.Random(0)
    events = [
        (
            index,
            timestamp_at(index / 2),
            "s",
            rng.choice(["A", None]),
            str(rng.randrange(25)),
        )
        for index in range(180)
    ]
    deduplicator = PayloadDeduplicator(
        BatchLog(spark, str(tmp_path / "kept"), readings.READING_SCHEMA)
    )
    for batch_id, start in enumerate(range(0, len(events), 24)):
        deduplicator.admit(
            batch_id, create_df(spark, events[start : start + 24], "sensor_readings")
        )
    data_dir = write_tables(tmp_path / "all", sensor_readings=events)
    assert_matches_sql(
        deduplicator.log.read(), data_dir, sensors_sql.DEDUPLICATED_READINGS
    )


def test_deduplicate_by_payload_keeps_first_reading_for_extreme_ids_and_timestamps(
    spark,
):
    far_past = timestamp_at().replace(year=2)
    far_future = timestamp_at().replace(year=9999)
    events = [
        (2**63 - 1, far_past, "a"),
        (-5, timestamp_at(), "a"),
        (-(2**63), far_future, "b"),
        (7, far_future, "b"),
    ]
    deduplicated_df = readings.deduplicate_by_payload(
        create_df(spark, events, "sensor_readings")
    )
    assert collect_sorted_rows(deduplicated_df, "reading_id", "ts", "sensor_id") == [
        events[2],
        events[0],
    ]


def test_responses_match_outcomes_and_measurements(spark, odd_dir):
    expected_codes = {
        reading_id: code
        for reading_id, _, code in collect_sql_rows(
            odd_dir, sensors_sql.READING_OUTCOMES
        )
        if code
    }
    measurements_by_id = {
        reading_id: fields
        for reading_id, *fields in collect_sql_rows(
            odd_dir, sensors_sql.ACCEPTED_MEASUREMENTS
        )
    }
    responses = collect_sorted_rows(sensors.reading_responses(spark, odd_dir))
    assert [response[:2] for response in responses] == sorted(expected_codes.items())
    bodies = {
        reading_id: list(json.loads(body).values())
        for reading_id, _, body in responses
        if body
    }
    assert bodies == {
        reading_id: pytest.approx([*fields, f"{event_time:%Y-%m-%dT%H:%M:%S.%f}"])
        for reading_id, (event_time, *fields) in measurements_by_id.items()
    }


def test_calibrated_temperatures_use_per_location_coefficients(spark, sample_dir):
    fits = collect_sorted_rows(
        sensors.thermistor_calibration_fit(spark, sample_dir),
        "location_id",
        "a",
        "b",
        "c",
    )
    coefficients = {location_id: fit for location_id, *fit in fits}
    resistances = dict(
        collect_sql_rows(sample_dir, "SELECT reading_id, value FROM sensor_readings")
    )
    calibrated_rows = collect_sorted_rows(
        sensors.calibrated_temperatures(spark, sample_dir)
    )
    uncalibrated_rows = sorted(
        collect_sql_rows(sample_dir, sensors_sql.READING_TEMPERATURES)
    )
    for (reading_id, location_id, temperature, _, status), uncalibrated_row in zip(
        calibrated_rows, uncalibrated_rows, strict=True
    ):
        a, b, c = coefficients.get(location_id, DEFAULT_COEFFICIENTS)
        log_resistance = math.log(float(resistances[reading_id]))
        assert (reading_id, status) == (uncalibrated_row[0], uncalibrated_row[2])
        assert math.isclose(
            temperature, 1 / (a + b * log_resistance + c * log_resistance**3) - 273.15
        )


def test_json_events_are_parsed_into_readings(spark, tmp_path):
    # The last line is intentionally truncated.
    lines = [
        '{"sensor_id": 1, "location_id": "A", "value": 2000.5}',
        '{"sensor_id": "2", "value": "10"}',
        '{"sensor_id": 3',
    ]
    (tmp_path / "events.jsonl").write_text("\n".join(lines))
    expected = [
        (0, "1", "A", "2000.5"),
        (1, "2", None, "10"),
        (2, None, None, lines[2]),
    ]
    assert_rows_equal(
        parse_events(read_text_lines(spark, str(tmp_path)))
        .dropna(subset="ts")
        .drop("ts"),
        expected,
    )


def test_sensor_registration_and_registry_merge_are_idempotent(spark, known):
    assert registry.register_new(make_single_readings(spark), known).count() == 5
    assert registry.register_new(make_single_readings(spark), known).isEmpty()
    registry.merge_and_overwrite(known, make_single_readings(spark))
    rows_before = collect_sorted_rows(known.read())
    assert collect_sorted_rows(
        registry.merge_and_overwrite(known, make_single_readings(spark))
        .select("change")
        .distinct()
    ) == [("unchanged",)]
    assert collect_sorted_rows(known.read()) == rows_before


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_alerts_include_sensor_exact_temperature_and_location(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    alerts_df = sensors.critical_alerts(spark, data_dir)
    assert_matches_sql(
        alerts_df.drop("message"), data_dir, sensors_sql.CRITICAL_MEASUREMENTS
    )
    for _, _, sensor_id, location_id, temperature, message in collect_sorted_rows(
        alerts_df
    ):
        assert (
            message
            == f"Sensor {sensor_id} is in critical state with temperature {temperature} at {location_id}!"
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_active_sensor_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = collect_sql_rows(
        data_dir,
        """SELECT DISTINCT location_id, hour, count(*) OVER now, count(DISTINCT sensor_id) OVER now,
                  count(DISTINCT sensor_id) OVER (PARTITION BY location_id ORDER BY hour)
           FROM (SELECT *, date_trunc('hour', ts) AS hour FROM sensor_readings)
           WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL WINDOW now AS (PARTITION BY location_id, hour)""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(sensors.active_sensors_approx(spark, data_dir)),
        sorted(exact_rows),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3] and approx_row[3:] == pytest.approx(
            exact_row[3:], rel=0.03
        )


def least_squares_rmse(points):
    resistance, control_celsius = np.array(points).T
    design_matrix = np.column_stack(
        [np.ones(len(points)), np.log(resistance), np.log(resistance) ** 3]
    )
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, 1 / (control_celsius + 273.15))[0]
    )
    return math.sqrt(np.mean((1 / fitted - 273.15 - control_celsius) ** 2))


def test_calibration_matches_least_squares_on_sample_data(spark, sample_dir):
    points = collect_sorted_rows(
        select_control_points(read_table(spark, sample_dir, "sensor_readings"))
    )
    fits = sensors.thermistor_calibration_fit(spark, sample_dir).collect()
    assert fits
    for fit in fits:
        location_points = [point[1:] for point in points if point[0] == fit.location_id]
        assert (fit.n_points, fit.rmse) == (
            len(location_points),
            pytest.approx(least_squares_rmse(location_points), abs=1e-6),
        )


def test_calibration_handles_narrow_ranges_and_applies_to_temperature_conversion(spark):
    rng = random.Random(0)

    def resistance_to_celsius(resistance):
        return (
            1
            / (
                1.2e-3
                + 2.2e-4 * math.log(resistance)
                + 1e-7 * math.log(resistance) ** 3
            )
            - 273.15
        )

    points = [
        ("wide", resistance, resistance_to_celsius(resistance))
        for resistance in range(1, 20000, 997)
    ]
    points += [("narrow", 2000 + step * 1e-6, 60 + rng.random()) for step in range(12)]
    points += [("few", 100 + step % 9, 50.0) for step in range(30)]
    points += [
        ("wide", 500, control_celsius)
        for control_celsius in (None, math.nan, math.inf, -273.15)
    ]
    points += [("wide", 0, 5.0), (None, 5, 5.0)]
    readings_df = create_df(
        spark,
        [
            (index, timestamp_at(), "s", location_id, str(resistance), control_celsius)
            for index, (location_id, resistance, control_celsius) in enumerate(points)
        ],
        "sensor_readings",
    )
    calibration_df = calibrate(readings_df)
    narrow_fit, wide_fit = collect_sorted_rows(
        calibration_df, "location_id", "n_points", "rmse"
    )
    assert (
        wide_fit == ("wide", 21, pytest.approx(0, abs=1e-6))
        and narrow_fit[:2] == ("narrow", 12)
        and narrow_fit[2] < 0.5
    )

    new_readings_df = create_df(
        spark,
        [
            (1, timestamp_at(), "s", "wide", "2000"),
            (2, timestamp_at(), "s", "few", "2000"),
        ],
        "sensor_readings",
    )
    converted_df = readings.with_temperature(new_readings_df, calibration_df).select(
        "reading_id", "temperature"
    )
    assert_rows_equal(
        converted_df, [(1, resistance_to_celsius(2000)), (2, 66.153972)], tolerance=1e-6
    )
