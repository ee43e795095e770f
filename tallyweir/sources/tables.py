"""Schemas and readers for the input tables, each stored in a data folder as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.session import set_utc_timezone

SCHEMAS = {
    "survey_files": "file_path string, content string",
    "survey_responses": (
        "response_id bigint, survey_year int, years_code string, years_code_pro string, country string, "
        "ed_level string, language_have_worked_with string, database_have_worked_with string, "
        "language_want_to_work_with string, database_want_to_work_with string, age_band string, "
        "job_role string, work_mode string, team_size string, yearly_pay string, ai_select string, "
        "other_tools string, remarks string"
    ),
    "survey_processed": (
        "response_id bigint, years_code int, years_code_pro int, country string, ed_level string, "
        "language_have_worked_with array<string>, database_have_worked_with array<string>, "
        "language_want_to_work_with array<string>, database_want_to_work_with array<string>"
    ),
    "sensor_readings": (
        "reading_id bigint, ts timestamp, sensor_id string, location_id string, value string, "
        "reference_temp double"
    ),
    "sensor_registry": "sensor_id string, working_ok boolean",
    "queue_messages": "message_id bigint, sent_at timestamp, delivered_at timestamp, body string",
    "measurements": "sensor_id string, location_id string, temperature double, measured_at string",
    "embed_requests": "record_id bigint, file_path string, body string",
    "prompt_requests": "request_id bigint, ts timestamp, inputs string",
    "model_vocab": "token string, special boolean, weights array<float>, successors array<string>",
    "image_files": "file_path string, content binary",
    "image_pixels": "image_id bigint, height int, width int, channels int, pixels binary",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any Parquet location under the declared schema of table `name`."""
    set_utc_timezone(spark)
    return (
        spark.read.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_stream_with_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `folder`, with the schema of table `name`."""
    set_utc_timezone(spark)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with `schema`. `limit(0)` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
