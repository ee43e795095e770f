import csv
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_max, col, map_values, size, when

from tallyweir.plans import measurements
from tallyweir.sources.outputs import read_published
from tallyweir.telemetry import dumps, messages, statistics
from tallyweir.telemetry.minute_table import MinuteTable
from tallyweir.telemetry.receiver import to_record_lists, receive
from tallyweir.telemetry.reports import report_batches, write_report
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    crash_on_commit,
    make_delivery,
    create_df,
    collect_sorted_rows,
    collect_sql_rows,
    write_parquet,
    write_tables,
)

# Each case pairs (temperature, time of day) records with the expected report.
BATCHES = [
    ([(100, "00:12:00")], {"00:12": 100}),
    ([(100, "00:12:00"), (50, "00:12:00"), (150, "00:12:00")], {"00:12": 100}),
    ([(100, "00:12:00"), (50, "00:13:00")], {"00:12": 100, "00:13": 50}),
    (
        [(50, "00:15:00"), (100, "00:12:59")],
        {"00:12": 100, "00:13": 0, "00:14": 0, "00:15": 50},
    ),
    ([(2.675, "00:12:00"), (0.125, "00:13:00")], {"00:12": 2.67, "00:13": 0.12}),
    (
        [(100, "00:12:00"), (float("nan"), "00:12:00"), (None, "00:13:00")],
        {"00:12": 100, "00:13": None},
    ),
]


@pytest.mark.parametrize("source", ["inline", "csv"])
def test_batch_reports_map_each_minute_to_its_mean(spark, tmp_path, source):
    batches = [
        [(temperature, f"2025-01-01 {time}") for temperature, time in batch]
        for batch, _ in BATCHES
    ]
    for index, batch in enumerate(batches):
        (tmp_path / str(index)).mkdir()
        with open(tmp_path / str(index) / "batch.csv", "w", newline="") as file:
            csv.writer(file).writerows([("temperature", "timestamp"), *batch])
    inline_df = create_df(
        spark,
        enumerate(batches),
        "batch int, records array<struct<temperature: double, timestamp: string>>",
    )
    reports = collect_sorted_rows(
        report_batches(
            spark, source, inline_df if source == "inline" else [str(tmp_path)]
        )
    )
    assert [(n_records, dict(report)) for _, _, n_records, report in reports] == [
        (
            len(batch),
            {f"2025-01-01T{minute}:00": mean for minute, mean in report.items()},
        )
        for batch, report in BATCHES
    ]


def test_listed_files_in_same_directory_are_separate_batches(spark, tmp_path):
    paths = [tmp_path / f"batch [{number}].csv" for number in (1, 2)]
    for index, path in enumerate(paths):
        path.write_text(f",temperature,timestamp\n0,{index},2025-01-01 00:12:00\n")
    reports = collect_sorted_rows(report_batches(spark, "csv", list(map(str, paths))))
    assert [report for *_, report in reports] == [
        [("2025-01-01T00:12:00", mean)] for mean in (0, 1)
    ]


def test_outlier_timestamp_produces_one_gap_filled_map_per_day(spark, tmp_path):
    n_days = (timestamp_at() - datetime(1970, 1, 1, tzinfo=timezone.utc)).days
    deliveries = [
        make_delivery(1, 0, 5 - n_days * 1440, 1.0),
        make_delivery(2, 0, 2, 3.0),
    ]
    daily_reports_df = measurements.location_report_maps(
        spark, write_tables(tmp_path, queue_messages=deliveries)
    )
    daily_stats = collect_sorted_rows(
        daily_reports_df,
        "day",
        "n_records",
        size("report"),
        array_max(map_values("report")),
    )
    assert [row[1:] for row in daily_stats] == [
        (1, 1435, 1.0),
        *[(0, 1440, 0.0)] * (n_days - 1),
        (1, 3, 3.0),
    ]


def test_unknown_source_type_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown source"):
        receive(spark, "pigeon", str(tmp_path), str(tmp_path))
    with pytest.raises(ValueError, match="Unknown source"):
        report_batches(spark, "pigeon", [])


def test_receiver_batches_csv_rows_and_quarantines_rows_without_location(
    spark, tmp_path
):
    (tmp_path / "dump.csv").write_text(
        "timestamp,location_id,temperature\nlater,020,2\nearlier,020,1\nx,20,n/a\nlost,,4\n"
    )
    result = receive(spark, "csv", str(tmp_path / "dump.csv"), str(tmp_path / "out"))
    assert result.status_code == 200
    assert_rows_equal(
        result.batches,
        [
            ("020", 0, 0, 1.0, "earlier"),
            ("020", 1, 0, 2.0, "later"),
            ("20", 0, 1, None, "x"),
        ],
    )
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path / "out/quarantine")), "measured_at"
    ) == [("lost",)]


@pytest.mark.parametrize(
    ("source", "n_rows", "n_locations"), [("csv", 100, 20), ("queue", 1000, 100)]
)
def test_receiver_creates_one_batch_per_location(
    spark, tmp_path, source, n_rows, n_locations
):
    rng = random.Random(n_rows)
    records = [
        {
            "sensor_id": rng.randint(1, n_locations),
            "location_id": rng.randint(1, n_locations),
            "temperature": rng.uniform(20, 250),
            "timestamp": datetime(1 + 2 * index, 1, 1).isoformat(),
        }
        for index in range(n_rows)
    ]
    pd.DataFrame(records).to_csv(tmp_path / "csv")
    deliveries = [
        (index, timestamp_at(), timestamp_at(), json.dumps(record))
        for index, record in enumerate(records)
    ]
    write_parquet(tmp_path / "queue", deliveries, "queue_messages")
    expected = defaultdict(list)
    actual = defaultdict(list)
    for record in records:
        expected[str(record["location_id"])].append(
            (record["temperature"], record["timestamp"])
        )

    result = receive(spark, source, str(tmp_path / source), str(tmp_path / "out"))
    for location_id, chunk in sorted(
        to_record_lists(result.batches, records_per_list=4).collect()
    ):
        assert len(chunk) <= 4
        actual[location_id] += [
            (record.temperature, record.timestamp) for record in chunk
        ]
    assert (result.status_code, actual) == (200, expected)


def test_fast_path_decoding_matches_json_parser(spark):
    # Most of these bodies are intentionally malformed.
    rng = random.Random(0)
    valid_body = make_delivery(1, 0, 0, -10.25)[-1]
    bodies = [
        valid_body,
        valid_body.replace(" ", ""),
        valid_body.replace("-10.25", "1" * 50),
        valid_body.replace(".25", "." + "3" * 50),
    ]
    for offset in range(len(valid_body)):
        bodies += [
            valid_body[:offset] + char + valid_body[offset + rng.randrange(2) :]
            for char in ["", *'"\\,:{} \t\n0.-eØ']
        ]

    def decode_with_prefix(prefix):
        messages_df = create_df(
            spark,
            [(index, prefix + body) for index, body in enumerate(bodies)],
            "id int, body string",
        )
        return collect_sorted_rows(messages.decode(messages_df).drop("body"))

    assert decode_with_prefix("") == decode_with_prefix(" ")


def test_empty_input_returns_204_and_empty_report(spark, tmp_path):
    queue_path = write_parquet(tmp_path / "queue.parquet", [], "queue_messages")
    (tmp_path / "dumps").mkdir()
    assert (
        receive(spark, "queue", queue_path, str(tmp_path / "received")).status_code
        == 204
    )
    assert write_report(spark, "queue", queue_path, str(tmp_path / "report")).isEmpty()
    assert write_report(
        spark, "csv", str(tmp_path / "dumps"), str(tmp_path / "report")
    ).isEmpty()


def test_stored_report_is_sorted_and_message_counts_reconcile(spark, odd_dir, tmp_path):
    write_report(spark, "queue", f"{odd_dir}/queue_messages.parquet", str(tmp_path))
    report_rows = [
        row
        for path in sorted(tmp_path.glob("report/version-*/*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    sort_keys = [(row["location_id"], row["minute"]) for row in report_rows]
    assert sort_keys == sorted(sort_keys)
    n_quarantined = sum(
        n
        for (n,) in collect_sorted_rows(
            read_published(spark, str(tmp_path / "quarantine")), "n_copies"
        )
    )
    n_reported = sum(row["n_rows"] for row in report_rows)
    assert [(n_reported + n_quarantined,)] == collect_sql_rows(
        odd_dir, "SELECT count(*) FROM queue_messages"
    )


def test_export_writes_one_directory_per_location_and_overwrites_previous_export(
    spark, tmp_path
):
    dumps.export_locations(
        create_df(spark, [("s", "old", 0.0, "t")], "measurements"), str(tmp_path)
    )
    rows = [
        ("s", "a/b", 1.5, "t1"),
        ("s", "A/b", None, "t2"),
        ("s", "x" * 999, 3.0, "t3"),
        ("s", None, 4.0, "t4"),
    ]
    csv_by_location = {}
    for location_id, path in collect_sorted_rows(
        dumps.export_locations(create_df(spark, rows, "measurements"), str(tmp_path))
    ):
        [file] = Path(path.removeprefix("file:")).glob("*.csv")
        csv_by_location[location_id] = file.read_text()
    header = "temperature,timestamp\n"
    assert csv_by_location == {
        "a/b": f"{header}1.5,t1\n",
        "A/b": f"{header},t2\n",
        "x" * 999: f"{header}3.0,t3\n",
    }
    assert dumps.read_export(spark, str(tmp_path)).count() == 3


def test_minute_table_merges_late_data_idempotently(spark, tmp_path, monkeypatch):
    on_time_rows = [
        make_delivery(1, delivered=1, measured=0, temperature=1),
        make_delivery(2, delivered=2, measured=0, temperature=2),
    ]
    late_rows = [make_delivery(3, delivered=200, measured=0, temperature=9)]
    table = MinuteTable(spark, str(tmp_path / "minutes"))
    for run_rows in (on_time_rows[:1], on_time_rows):
        table.merge(create_df(spark, run_rows, "queue_messages"))
    combined_df = create_df(spark, on_time_rows + late_rows, "queue_messages")
    with crash_on_commit(monkeypatch, "minutes"):
        table.merge(combined_df)
    assert_rows_equal(table.means(), [("A", timestamp_at(), 1.5, 2, 1)])
    table.merge(combined_df)
    table.merge(combined_df)
    assert_rows_equal(table.means(), [("A", timestamp_at(), 4.0, 3, 2)])


def test_redelivered_message_is_deduplicated_across_merges_after_crash(
    spark, tmp_path, monkeypatch
):
    table = MinuteTable(spark, str(tmp_path))
    with crash_on_commit(monkeypatch, "totals"):
        table.merge(
            create_df(
                spark,
                [make_delivery(1, 1, 0, 10), make_delivery(2, 2, 0, 40)],
                "queue_messages",
            )
        )
    table.merge(create_df(spark, [make_delivery(1, 200, 0, 10)], "queue_messages"))
    assert_rows_equal(table.means(), [("A", timestamp_at(), 25.0, 2, 1)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_encoded_messages_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    encoded_rows = collect_sorted_rows(
        measurements.measurement_messages(spark, data_dir)
    )
    valid_count_sql = "SELECT count(*) FROM measurements WHERE sensor_id || location_id IS NOT NULL AND isfinite(temperature)"
    assert [(len(encoded_rows),)] == collect_sql_rows(data_dir, valid_count_sql)
    for sensor_id, location_id, temperature, status, event_time, body in encoded_rows:
        fields = json.loads(body)
        timestamp = datetime.fromisoformat(fields.pop("timestamp")).replace(
            tzinfo=timezone.utc
        )
        assert fields == {
            "sensor_id": sensor_id,
            "location_id": location_id,
            "temperature": temperature,
            "status": status,
        }
        assert (
            timestamp == event_time
            if event_time
            else abs(timestamp - datetime.now(timezone.utc)) < timedelta(minutes=10)
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approximate_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    temperatures_by_location = defaultdict(list)
    for location_id, temperature in collect_sql_rows(
        data_dir,
        "SELECT location_id, temperature FROM measurements WHERE isfinite(temperature)",
    ):
        temperatures_by_location[location_id].append(temperature)
    estimates = collect_sorted_rows(
        measurements.temperature_quantiles_approx(spark, data_dir)
    )
    assert {row[0] for row in estimates} == set(temperatures_by_location) - {None}
    for location_id, n_values, *quantiles in estimates:
        temperatures = np.array(temperatures_by_location[location_id])
        assert n_values == len(temperatures)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                estimate in temperatures
                and np.mean(temperatures < estimate) - 0.002
                <= probability
                <= np.mean(temperatures <= estimate) + 0.002
            )


def test_quantiles_for_skewed_location_merge_across_partitions(spark):
    location_col = (
        when(col("id") < 300_000, "hot").otherwise("single").alias("location_id")
    )
    measurements_df = spark.range(300_001, numPartitions=20).select(
        location_col, col("id").cast("double").alias("temperature")
    )
    hot_row, single_row = collect_sorted_rows(
        statistics.temperature_quantiles(measurements_df)
    )
    assert hot_row[:2] == ("hot", 300_000) and hot_row[2:] == pytest.approx(
        [150_000, 285_000, 297_000], abs=600
    )
    assert single_row == ("single", 1, 300_000, 300_000, 300_000)
