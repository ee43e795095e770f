import gzip
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tallyweir import session
from tallyweir.operators.lookup import BROADCAST_BYTES_SETTING
from tallyweir.session import CHECKPOINT_SETTING, materialize, settings
from tallyweir.sources import folders, outputs, storage, versions
from tallyweir.sources.folders import (
    InputFiles,
    add_line_numbers,
    relative_to,
    read_text_lines,
    unpack_files,
)
from tallyweir.sources.outputs import (
    BatchLog,
    DailyTable,
    KeyedTable,
    overwrite_table,
    read_published,
)
from tests.helpers import (
    timestamp_at,
    crash_on_commit,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(4, numPartitions=4).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert collect_sorted_rows(log.read()) == []
    log.append(0, spark.range(1))
    with pytest.raises(Exception, match="stop"):
        log.append(1, make_failing_df(spark))
    assert collect_sorted_rows(log.read()) == [(0,)]
    log.append(1, spark.range(5, 6))
    log.append(1, spark.range(5, 6))
    assert collect_sorted_rows(log.read()) == [(0,), (5,)]


def test_batch_log_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="declared schema"):
        BatchLog(spark, str(tmp_path), "id string").append(0, spark.range(1))


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    overwrite_table(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        overwrite_table(make_failing_df(spark), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,)]
    overwrite_table(spark.range(7, 8), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(7,)]


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_CHANGE_SETS", 1)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    for changes in (
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", None)],
        [("b", 3)],
        [("d", 4)],
    ):
        table.upsert(create_df(spark, changes, table.schema))
    assert collect_sorted_rows(table.read()) == [
        ("a", None),
        ("b", 3),
        ("c", 1),
        ("d", 4),
    ]
    assert not any("version-00000000" in path for path in table.read().inputFiles())
    assert "hashpartitioning" not in get_physical_plan(table.read())


def test_small_change_sets_are_compacted_without_rewriting_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_CHANGE_SETS", 4)
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.replace(spark.range(1000).withColumn("value", lit(-1)))
    for value in range(50):
        table.upsert(create_df(spark, [(value % 3, value)], table.schema))
    assert (
        collect_sorted_rows(table.read().filter("value >= 0"))
        == [(0, 48), (1, 49), (2, 47)]
        and table.read().count() == 1000
    )
    assert (tmp_path / "version-00000000").exists() and len(
        list(tmp_path.glob("version-*"))
    ) <= 6


def test_daily_table_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    table = DailyTable(
        spark,
        str(tmp_path / "days"),
        "minute timestamp, value int",
        ["minute"],
        "minute",
    )
    table.upsert(
        create_df(
            spark,
            [(timestamp_at(-1), 0), (timestamp_at(0), 0), (timestamp_at(1), 0)],
            table.schema,
        )
    )
    previous_day_files = table.read({"2024-12-31"}).inputFiles()
    with crash_on_commit(monkeypatch, "days"):
        table.upsert(create_df(spark, [(timestamp_at(1), 99)], table.schema))
    for value in range(6):
        assert table.upsert(
            create_df(spark, [(timestamp_at(0), value)], table.schema)
        ) == {"2025-01-01"}
    assert collect_sorted_rows(table.read()) == [
        (timestamp_at(-1), 0),
        (timestamp_at(0), 5),
        (timestamp_at(1), 0),
    ]
    assert (
        table.read({"2024-12-31"}).inputFiles() == previous_day_files
        and len(list(tmp_path.glob("days/version-*"))) == 3
    )


@pytest.mark.parametrize(("n_changes", "is_broadcast"), [(10, True), (50_000, False)])
def test_daily_table_broadcasts_changes_based_on_in_memory_size(
    spark, tmp_path, monkeypatch, n_changes, is_broadcast
):
    plans = []
    original_write = DataFrameWriter.parquet

    def make_per_second_df(start_second, count, value):
        return create_df(
            spark,
            [
                (timestamp_at(seconds=start_second + offset), value)
                for offset in range(count)
            ],
            table.schema,
        )

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    table = DailyTable(
        spark, str(tmp_path / "days"), "time timestamp, value int", ["time"], "time"
    )
    table.upsert(make_per_second_df(-2, 5, 0))
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    # Measured by Parquet file size, even the large change set is below this threshold.
    with settings(
        spark,
        dict.fromkeys(
            [BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold"], "1000000"
        ),
    ):
        table.upsert(make_per_second_df(1, n_changes, 1))
    [rewrite_plan] = [plan for plan in plans if "LeftAnti" in plan]
    assert ("Broadcast" in rewrite_plan) == is_broadcast
    assert collect_sorted_rows(table.read()) == [
        (timestamp_at(seconds=offset), int(offset > 0))
        for offset in range(-2, n_changes + 1)
    ]


def test_cleanup_deletes_only_versions_written_by_current_run(spark, tmp_path):
    for name, content in {
        "version-00000000/_COMMITTED": "version-00000000\n",
        "notes/keep.txt": "mine",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    for size in range(1, 5):
        overwrite_table(spark.range(size), str(tmp_path))
    assert sorted(path.name[-1] for path in tmp_path.glob("version-*")) == [
        "0",
        "3",
        "4",
    ]
    assert (
        versions.list_obsolete_versions(spark, str(tmp_path)) == ["version-00000000"]
        and (tmp_path / "notes/keep.txt").exists()
    )
    assert (
        len(pq.read_table(tmp_path / (tmp_path / "_current").read_text().strip())) == 4
    )


def test_large_directory_tree_is_listed_in_multiple_passes(spark, tmp_path):
    files_per_folder = folders._ENTRIES_PER_TASK // 2 + 1
    for folder in ("a", "b", "c", "c/d"):
        (tmp_path / folder).mkdir()
        for index in range(files_per_folder):
            (tmp_path / folder / str(index)).touch()
    assert (
        InputFiles(spark, [str(tmp_path)]).manifest.distinct().count()
        == 4 * files_per_folder
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(300)]
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = collect_sorted_rows(
            add_line_numbers(read_text_lines(spark, str(tmp_path))),
            "number",
            "line_number",
            "line",
        )
    assert numbered_lines == list(
        zip(range(300), [*range(1, 101), *range(1, 201)], lines)
    )


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        unpack_files(
            create_df(spark, [("../../escape.csv", "x")], "survey_files"),
            str(tmp_path / "files"),
        )
    assert not list(tmp_path.rglob("escape.csv"))


def test_resolve_arrow_path_accepts_unescaped_remote_paths():
    filesystem, path = storage.resolve_arrow_path("mock:/raw files/100% [1].csv")
    assert (
        path.endswith("raw files/100% [1].csv")
        and filesystem is storage.resolve_arrow_path("mock:/other")[0]
    )


def test_materialize_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.never.set")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        materialize(spark.range(1))
