"""Test that streaming results are consistent across micro-batch boundaries, restarts and crashes."""

from pathlib import Path

import pytest

from tallyweir.functions.thermistor import CRITICAL
from tallyweir.models.jobs import open_model
from tallyweir.session import materialize, run_concurrently
from tallyweir.sources import storage
from tallyweir.sources.tables import read_stream_with_schema
from tallyweir.streaming import minutes, prompts, queue, readings, runner
from tallyweir.telemetry.ingest import SensorIngest
from tallyweir.telemetry.registry import open_registry
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    crash_on_commit,
    make_delivery,
    create_df,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that write rows to a new input file and run a job on all available data."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_job_runner(table, start_job):
        def run_job(*rows):
            if rows:
                write_parquet(
                    input_dir / f"{len(list(input_dir.iterdir()))}.parquet", rows, table
                )
            query = start_job(
                read_stream_with_schema(spark, str(input_dir), table), str(tmp_path)
            )
            query.awaitTermination()
            return query

        return run_job

    return make_job_runner


def make_reading(minute, sensor, value):
    return minute, timestamp_at(minute), sensor, "A", value


def test_broken_sensor_and_deduplication_state_survives_restart(
    spark, tmp_path, feed, monkeypatch
):
    registry_path = str(tmp_path / "registry")
    run_job = feed(
        "sensor_readings",
        lambda stream, output_dir: readings.start_ingest(
            stream, registry_path, output_dir
        ),
    )
    with crash_on_commit(monkeypatch, "messages"):
        run_job(
            make_reading(0, "a", "2000"),
            make_reading(1, "a", "25000"),
            make_reading(2, "b", "10"),
        )
    run_job(
        make_reading(3, "a", "1500"),
        make_reading(61, "b", "10"),
        make_reading(62, "b", "10"),
    )
    job = SensorIngest(spark, registry_path, str(tmp_path))
    assert collect_sorted_rows(job.measurements.read(), "reading_id") == [
        (0,),
        (2,),
        (62,),
    ]
    assert (job.messages.read().count(), job.alerts.read().count()) == (3, 2)


def test_stream_rejects_existing_batch_output_without_checkpoint(spark, tmp_path, feed):
    registry_path = str(tmp_path / "registry")
    (tmp_path / "measurements/batch-0").mkdir(parents=True)
    with pytest.raises(ValueError, match="no stream checkpoint"):
        feed(
            "sensor_readings",
            lambda stream, output_dir: readings.start_ingest(
                stream, registry_path, output_dir
            ),
        )()


def test_report_includes_late_messages(spark, tmp_path):
    messages_dir = tmp_path / "messages"
    output_dir = str(tmp_path / "reported")
    messages_dir.mkdir()
    for file_index, measurements in enumerate([[(0, 1.0), (600, 5.0)], [(0, 2.0)]]):
        (messages_dir / str(file_index)).write_text(
            "\n".join(
                make_delivery(0, 0, *measurement)[-1] for measurement in measurements
            )
        )
        minutes.start_message_totals(
            spark, str(messages_dir), output_dir
        ).awaitTermination()
    report = collect_sorted_rows(minutes.publish_report(spark, output_dir))
    assert (
        report[:2] == [("A", timestamp_at(0), 1.5, 2), ("A", timestamp_at(1), 0.0, 0)]
        and len(report) == 601
    )


def test_registry_handles_out_of_order_readings(spark, tmp_path, feed):
    registry = open_registry(
        spark, str(tmp_path), create_df(spark, [("old", None)], "sensor_registry")
    )
    run_job = feed("sensor_readings", readings.start_registry_updates)
    run_job(make_reading(10**6, "a", "0"), make_reading(5, "old", "0"))
    run_job(
        make_reading(1, "a", "NaN"),
        make_reading(2, "a", "2000"),
        make_reading(3, "b", "2000"),
    )
    assert_rows_equal(
        registry.read(),
        [("a", False, timestamp_at(1)), ("b", True, None), ("old", None, None)],
    )


def test_drain_writes_earliest_delivery_exactly_once(
    spark, tmp_path, feed, monkeypatch
):
    run_job = feed("queue_messages", queue.start_drain)
    with crash_on_commit(monkeypatch, "quarantine"):
        run_job(
            make_delivery(1, 5, 0, 2.0),
            make_delivery(1, 4, 0, 1.0),
            (2, timestamp_at(), timestamp_at(), "ping"),
        )
    run_job(
        make_delivery(1, 10**6, 0, 3.0),
        make_delivery(2, 10**6, 0, 3.0),
        make_delivery(3, 10**6, 0, 4.0),
    )
    run_job()
    measurements_df = queue.open_measurement_log(spark, str(tmp_path)).read()
    assert collect_sorted_rows(measurements_df, "message_id", "temperature") == [
        (1, 1.0),
        (3, 4.0),
    ]
    assert collect_sorted_rows(
        queue.open_quarantine_log(spark, str(tmp_path)).read(), "body"
    ) == [("ping",)]


def test_minute_means_allow_one_hour_lateness_then_evict_state(spark, tmp_path, feed):
    run_job = feed("queue_messages", minutes.start_minute_means)
    run_job(
        make_delivery(1, 0, 0, 1.0),
        make_delivery(2, 60, 60, 5.0),
        make_delivery(3, 60, 10**6, 7.0),
    )
    query = run_job(
        make_delivery(4, 60, 0, 2.0),
        make_delivery(5, 61, 0, 99.0),
        make_delivery(6, 500, 500, 8.0),
    )
    expected = [
        (timestamp_at(0), 1.5, 2),
        (timestamp_at(60), 5.0, 1),
        (timestamp_at(500), 8.0, 1),
        (timestamp_at(10**6), 7.0, 1),
    ]
    assert_rows_equal(
        minutes.minute_means(spark, str(tmp_path)).drop("location_id"), expected
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_hourly_runs_are_independent_and_resume_after_interruption(
    spark, tmp_path, feed
):
    run_job = feed("queue_messages", minutes.start_hourly_reports)
    run_job(make_delivery(1, 10, 0, 1.0))
    run_job()
    run_job(make_delivery(2, 59, 2, 3.0), make_delivery(3, 60, 0, 9.0))
    expected = [(60, 0, 1.0, 1), (60, 1, 0.0, 0), (60, 2, 3.0, 1), (120, 0, 9.0, 1)]
    reports_df = minutes.open_run_reports(spark, str(tmp_path)).read()
    assert_rows_equal(
        reports_df,
        [
            (timestamp_at(run_minute), "A", timestamp_at(minute), *rest)
            for run_minute, minute, *rest in expected
        ],
    )


def test_endpoint_responds_to_each_request_exactly_once(
    spark, tmp_path, odd_dir, feed, monkeypatch
):
    model = open_model(spark, f"{odd_dir}/model_vocab.parquet", "text-classification")
    run_job = feed(
        "prompt_requests",
        lambda stream, output_dir: prompts.start_endpoint(
            stream, model, "text-classification", output_dir
        ),
    )
    with crash_on_commit(monkeypatch, "responses"):
        run_job((1, timestamp_at(9), "cat"), (1, timestamp_at(9), "cat"))
    run_job(
        (1, timestamp_at(9), "cat"),
        (2, timestamp_at(-(10**6)), "DOG"),
        (3, timestamp_at(), None),
    )
    assert collect_sorted_rows(
        prompts.read_responses(spark, str(tmp_path)), "request_id", "label"
    ) == [(1, 0), (2, 1), (3, None)]


def test_replayed_batch_does_not_duplicate_alerts(spark, tmp_path, feed):
    run_job = feed("queue_messages", queue.start_alerts)
    *metadata, body = make_delivery(2, 1, 0, 400.0, CRITICAL)
    escaped_delivery = (*metadata, body.replace("_CRITICAL", r"\u005fCRITICAL"))
    run_job(
        make_delivery(1, 0, 0, 300.0, CRITICAL),
        escaped_delivery,
        make_delivery(3, 2, 0, 1.0),
    )
    for commit_file in (tmp_path / "_checkpoint/commits").iterdir():
        commit_file.unlink()
    run_job(
        make_delivery(1, 9, 0, 300.0, CRITICAL), make_delivery(3, 9, 0, 500.0, CRITICAL)
    )
    alerts_df = queue.open_alert_log(spark, str(tmp_path)).read()
    assert collect_sorted_rows(alerts_df, "message_id", "temperature") == [
        (1, 300.0),
        (2, 400.0),
    ]


def test_micro_batch_cleans_up_only_its_own_intermediate_tables(spark, feed):
    preexisting_df = materialize(spark.range(3))
    intermediate_files = []

    def process_batch(batch_df, _batch_id):
        [materialized_df] = run_concurrently(spark, [lambda: materialize(batch_df)])
        intermediate_files.extend(materialized_df.inputFiles())

    feed(
        "sensor_readings",
        lambda stream, output_dir: runner.start(stream, process_batch, output_dir),
    )(make_reading(0, "a", "1"))
    assert intermediate_files and not any(
        storage.exists(spark, path) for path in intermediate_files
    )
    assert preexisting_df.count() == 3


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "kept")
    input_dir.mkdir()
    query = readings.start_deduplication(
        read_stream_with_schema(spark, str(input_dir), "sensor_readings"),
        output_dir,
        every="1 second",
    )
    try:
        for minute in (0, 30, 60):
            staged_path = write_parquet(
                tmp_path / f"{minute}.parquet",
                [make_reading(minute, "a", "1")],
                "sensor_readings",
            )
            Path(staged_path).rename(input_dir / f"{minute}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        readings.open_deduplicated_readings(spark, output_dir).read(), "reading_id"
    ) == [(0,), (60,)]


@pytest.mark.parametrize("count", [1, 4])
def test_split_by_time_returns_each_row_once_in_order(spark, count):
    df = create_df(
        spark,
        [*[(index, timestamp_at(index // 3)) for index in range(30)], (30, None)],
        "id int, ts timestamp",
    )
    time_slices = [
        collect_sorted_rows(slice_df, "id")
        for slice_df in runner.split_by_time(df, "ts", count)
    ]
    assert len(time_slices) == count and sum(time_slices, []) == [
        (index,) for index in range(31)
    ]
