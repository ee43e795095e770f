import json

import pyarrow.parquet as pq
import pytest

from tallyweir import cli
from tallyweir.survey.normalize import denormalize
from tallyweir.survey.refresh import refresh
from tests.helpers import write_parquet

EXISTING_ROWS = [(1, 5, 2, "Peru", "School", ["Go"], ["Redis"], ["Go", "Go"], [])]
NEW_RAW_ROWS = [
    (2, 2026, "7", "3", "Chad", "School", "C;Go", "Redis", "C", "Redis"),
    (3, 2026, "NA"),
]


def read_column_with_pyarrow(table_dir, column):
    return sorted(pq.read_table(table_dir)[column].to_pylist())


def test_identical_surveys_with_different_load_names_are_both_appended(spark, tmp_path):
    source_path = write_parquet(
        tmp_path / "survey.parquet", NEW_RAW_ROWS, "survey_responses"
    )
    path_args = [
        f"--source={source_path}",
        f"--processed={tmp_path}/processed",
        f"--output={tmp_path}/output",
    ]
    for load_name in ("2026", "2027"):
        cli.main(["survey-refresh", *path_args, f"--load={load_name}"])
    assert read_column_with_pyarrow(tmp_path / "output/answers", "years_code") == [7, 7]
