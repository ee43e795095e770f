"""Helpers for comparing results and building small test inputs."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.sources import storage
from tallyweir.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def timestamp_at(minutes=0, seconds=0, microseconds=0):
    """Return the timestamp at the given offset from `BASE_TIME`."""
    return BASE_TIME + timedelta(
        minutes=minutes, seconds=seconds, microseconds=microseconds
    )


def make_delivery(message_id, delivered, measured, temperature, status="OK"):
    """Build a `queue_messages` row for location A; `delivered` and `measured` are minutes after `BASE_TIME`."""
    fields = {
        "sensor_id": "s",
        "location_id": "A",
        "temperature": temperature,
        "status": status,
    }
    return (
        message_id,
        timestamp_at(measured),
        timestamp_at(delivered),
        json.dumps({**fields, "timestamp": timestamp_at(measured).isoformat()[:19]}),
    )


def _make_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def create_df(spark, rows, schema):
    """Create a small DataFrame; `schema` is a DDL string or an input table name. Short rows are padded with nulls."""
    return spark.createDataFrame(_make_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    """Write a single Parquet file, creating its parent directory if needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write each named table's rows to a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_parquet(f"{data_dir}/{name}.parquet", rows, name)
    return str(data_dir)


def _to_tuples(table):
    def as_utc(value):
        return (
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        )

    return [
        tuple(map(as_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (
            1,
            [
                _sort_key(item)
                for item in sorted(value, key=lambda item: isinstance(item, float))
            ],
        )
    if isinstance(value, float):
        return (2, (math.isnan(value), 0 if math.isnan(value) else value))
    return (0, 0) if value is None else (3, (type(value).__name__, value))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_rows_equal(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual, expected = collect_sorted_rows(df), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _is_close(a, b, tolerance)
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}: {mismatches[:3]}"


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            columns = connection.execute(f"DESCRIBE FROM '{source}'").fetchall()
            select_exprs = [
                (
                    f'"{name}"::TIMESTAMP AS "{name}"'
                    if "TIMESTAMP" in dtype
                    else f'"{name}"'
                )
                for name, dtype, *_ in columns
            ]
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT {', '.join(select_exprs)} FROM '{source}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def _type_name(dtype):
    if pa.types.is_map(dtype):
        return f"map<{_type_name(dtype.key_type)},{_type_name(dtype.item_type)}>"
    if pa.types.is_list(dtype):
        return f"list<{_type_name(dtype.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    expected_schema = [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert [
        (field.name, _type_name(field.type)) for field in df.limit(0).toArrow().schema
    ] == expected_schema
    has_float32 = any("float" in dtype for _, dtype in expected_schema)
    assert_rows_equal(df, _to_tuples(expected), 1e-6 if has_float32 else 1e-9)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def crash_on_commit(monkeypatch, folder_name):
    """Simulate a crash just before the first commit to output directory `folder_name`; the block must raise it."""
    original_rename = storage.rename

    def failing_rename(spark, source, target):
        if f"/{folder_name}/" in target:
            raise RuntimeError("simulated crash")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(storage, "rename", failing_rename)
        yield
