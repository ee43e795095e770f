import json
import os

import pytest

from tallyweir import cli
from tallyweir.functions.thermistor import CRITICAL
from tallyweir.sources.outputs import read_published
from tallyweir.streaming import minutes
from tallyweir.telemetry.minute_table import MinuteTable
from tallyweir.telemetry.registry import open_registry
from tests.helpers import (
    timestamp_at,
    make_delivery,
    collect_sorted_rows,
    write_parquet,
)


def run(*args, **options):
    cli.main(
        [
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert (
        exc_info.value.code == 0
        and cli.COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out
    )


def test_builds_sensor_report_from_readings(spark, tmp_path):
    readings = [
        (1, timestamp_at(), "s", "A", "2000"),
        (2, timestamp_at(), "off", "A", "10"),
    ]
    readings_path = write_parquet(
        tmp_path / "readings.parquet", readings, "sensor_readings"
    )
    sensors_path = write_parquet(
        tmp_path / "known.parquet", [("off", False)], "sensor_registry"
    )
    run("registry-import", source=sensors_path, registry=tmp_path / "registry")
    run(
        "sensor-report",
        source=readings_path,
        registry=tmp_path / "registry",
        output=tmp_path,
        batch=0,
    )
    assert collect_sorted_rows(read_published(spark, str(tmp_path / "report"))) == [
        ("A", timestamp_at(), 66.15, 1)
    ]


def test_minute_report_applies_retention_and_export_report_includes_all_messages(
    spark, tmp_path
):
    queue_path = write_parquet(
        tmp_path / "queue",
        [make_delivery(1, 1, 0, 1.0), make_delivery(2, 2, 0, 3.0)],
        "queue_messages",
    )
    run(
        "minute-report",
        source="queue",
        path=queue_path,
        output=tmp_path,
        retention_seconds=60,
    )
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path / "report")), "temperature"
    ) == [(1.0,)]
    run("export-locations", source="queue", path=queue_path, output=tmp_path / "export")
    run("export-report", export=tmp_path / "export", output=tmp_path)
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path / "report")), "temperature"
    ) == [(2.0,)]


def test_builds_report_from_streamed_json_events(spark, tmp_path):
    events_dir = tmp_path / "events"
    output_dir = tmp_path / "ingested"
    events_dir.mkdir()
    for minute, values in enumerate([[2000, 2000, 25000, 1500], [500]]):
        path = events_dir / f"{minute}.jsonl"
        events = [
            {"sensor_id": 1, "location_id": "A", "value": value} for value in values
        ]
        path.write_text(
            "\n".join(
                map(
                    json.dumps,
                    [
                        *events,
                        {"sensor_id": 2, "location_id": "B", "value": 10 + minute},
                    ],
                )
            )
        )
        os.utime(path, (timestamp_at(minute).timestamp(),) * 2)
        run(
            "stream-sensors",
            "--json-events",
            source=events_dir,
            registry=tmp_path / "registry",
            output=output_dir,
        )
    run("stream-report", messages=output_dir / "messages", output=tmp_path)
    report_df = read_published(spark, str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == [
        ("A", timestamp_at(0), 66.15, 1),
        ("B", timestamp_at(0), 325.9, 1),
        ("B", timestamp_at(1), 317.95, 1),
    ]


def test_encodes_csv_dump_as_json_messages(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(
        "sensor_id,location_id,temperature,timestamp\n1,020,20,2025-01-01 00:00:00\n"
    )
    run("encode-messages", source=tmp_path / "dump.csv", output=tmp_path / "messages")
    messages_df = spark.read.json(str(tmp_path / "messages"))
    assert collect_sorted_rows(messages_df, "location_id", "status", "timestamp") == [
        ("020", "OK", "2025-01-01T00:00:00.000000")
    ]


def test_saved_model_imputes_new_survey(spark, tmp_path):
    training_rows = [(years, years, years - 4, "X", "School") for years in range(4, 44)]
    run(
        "survey-train",
        source=write_parquet(tmp_path / "old", training_rows, "survey_processed"),
        model=tmp_path / "model",
    )
    new_survey_path = write_parquet(
        tmp_path / "new", [(99, 20, None, "Y", "Unseen")], "survey_processed"
    )
    run(
        "survey-impute",
        source=new_survey_path,
        model=tmp_path / "model",
        output=tmp_path / "imputed",
    )
    assert collect_sorted_rows(read_published(spark, str(tmp_path / "imputed"))) == [
        (99, None, pytest.approx(16))
    ]


def output_reader(subdir):
    return lambda spark, out: spark.read.parquet(
        f"{out}/{subdir}", recursiveFileLookup=True
    )


def registry(spark, out):
    return open_registry(spark, out).read()


# Each case is (command, output reader, columns to check, expected rows) for the inputs of the test below.
COMMAND_CASES = [
    (
        "registry-merge --source {readings} --registry {out}",
        registry,
        "working_ok",
        [(False,), (True,)],
    ),
    (
        "registry-merge --only-new --source {readings} --registry {out}",
        registry,
        "working_ok",
        [(True,), (True,)],
    ),
    (
        "stream-registry --source {readings} --registry {out}",
        registry,
        "failed_at",
        [(None,), (timestamp_at(2),)],
    ),
    (
        "sensor-calibrate --source {readings} --output {out}",
        read_published,
        "location_id n_points",
        [("B", 12)],
    ),
    (
        "sensor-ingest --source {readings} --registry {out}/registry --output {out} --batch 3",
        output_reader("alerts"),
        "reading_id sensor_id",
        [(0, "s")],
    ),
    (
        "stream-deduplicate --source {readings} --output {out}",
        output_reader("readings"),
        "reading_id",
        [(reading_id,) for reading_id in range(15) if reading_id != 1],
    ),
    (
        "receive --source queue --path {queue} --output {out}",
        output_reader("batches"),
        "temperature",
        [(10,), (10,), (310,)],
    ),
    (
        "minute-merge --source {queue} --table {out}",
        lambda spark, out: MinuteTable(spark, out).means(),
        "temperature n_values",
        [(160, 2)],
    ),
    (
        "stream-drain --source {queue} --output {out}",
        output_reader("measurements"),
        "temperature",
        [(10,), (310,)],
    ),
    (
        "stream-alerts --source {queue} --output {out}",
        output_reader("alerts"),
        "message_id temperature",
        [(2, 310)],
    ),
    (
        "stream-minute-means --source {queue} --output {out}",
        minutes.minute_means,
        "temperature n_values",
        [(110, 3)],
    ),
    (
        "stream-hourly-reports --source {queue} --output {out}",
        lambda spark, out: minutes.open_run_reports(spark, out).read(),
        "run_at temperature",
        [(timestamp_at(60), 110)],
    ),
    (
        "answer --model {model} --task text-classification --source {prompts} --output {out}",
        read_published,
        "request_id label",
        [(1, 0), (2, 1)],
    ),
    (
        "stream-endpoint --model {model} --task text-classification --source {prompts} --output {out}",
        output_reader("responses"),
        "request_id label",
        [(1, 0), (2, 1)],
    ),
]


@pytest.mark.parametrize(
    ("words", "read", "columns", "expected"),
    COMMAND_CASES,
    ids=[case[0][:25] for case in COMMAND_CASES],
)
def test_command_writes_expected_rows(
    spark, odd_dir, tmp_path, words, read, columns, expected
):
    readings = [
        (0, timestamp_at(0), "s", "A", "10"),
        (1, timestamp_at(1), "s", "A", "10"),
        (2, timestamp_at(2), "s", "A", "25000"),
    ]
    readings += [
        (3 + step, timestamp_at(step), "t", "B", str(2000 + 100 * step), 60.0 - step)
        for step in range(12)
    ]
    messages = [
        make_delivery(1, 1, 0, 10.0),
        make_delivery(1, 3, 0, 10.0),
        make_delivery(2, 2, 0, 310.0, CRITICAL),
    ]
    write_parquet(tmp_path / "readings/0.parquet", readings, "sensor_readings")
    write_parquet(tmp_path / "queue/0.parquet", messages, "queue_messages")
    write_parquet(
        tmp_path / "prompts/0.parquet",
        [(1, timestamp_at(), "cat")] * 2 + [(2, timestamp_at(), "dog")],
        "prompt_requests",
    )
    paths = {
        name: str(tmp_path / name) for name in ("readings", "queue", "prompts", "out")
    }
    run(
        *[
            arg.format(**paths, model=f"{odd_dir}/model_vocab.parquet")
            for arg in words.split()
        ]
    )
    assert collect_sorted_rows(read(spark, paths["out"]), *columns.split()) == expected


def test_runs_plan_by_name(spark, odd_dir, capsys):
    run("run", plan="vector_mean_pool", data_dir=odd_dir)
    assert "n_values" in capsys.readouterr().out
