"""Read and parse embedding requests: JSON lines that list sentences under `inputs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, struct, when

from tallyweir.functions.json_fields import (
    UNLIMITED_STRING_OPTIONS,
    allow_duplicate_keys,
    as_string,
    as_strings,
    parse_object,
)
from tallyweir.operators.shaping import evaluate_once
from tallyweir.sources.folders import InputFiles, add_line_numbers, read_text_lines
from tallyweir.sources.tables import SCHEMAS


def read_plain_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read files with one request per line into `record_id`, `file_path`, `line_number` and `body`.

    LF is the only line separator, since CR is whitespace in JSON. Ids number the lines from 0 in file name order.
    """
    lines = add_line_numbers(read_text_lines(spark, folder, line_end="\n"))
    return lines.select(
        col("number").alias("record_id"),
        "file_path",
        "line_number",
        col("line").alias("body"),
    )


def read_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON logs whose lines already contain `record_id`, `file_path` and `body`.

    A corrupt record has a null id, and its raw text is used as the body.
    """
    reader = spark.read.schema(f"{SCHEMAS['embed_requests']}, _corrupt_record string")
    files = InputFiles(spark, [folder])
    log_df = files.with_paths(
        reader.options(**UNLIMITED_STRING_OPTIONS).json(
            files.paths, recursiveFileLookup=True
        )
    )
    return log_df.select(
        "record_id", "file_path", coalesce("body", "_corrupt_record").alias("body")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each body and add its `sentences` and `form` (`list`, `string`, `no_inputs` or `bad_json`)."""
    allow_duplicate_keys(requests.sparkSession)
    parsed_df = evaluate_once(
        requests, "_request", parse_object(col("body"), "inputs variant")
    )
    inputs = col("_request.inputs")
    typed_inputs = struct(
        as_strings(inputs).alias("listed"), as_string(inputs).alias("bare")
    )
    inputs_df = evaluate_once(parsed_df, "_inputs", typed_inputs)
    list_input = col("_inputs.listed")
    string_input = col("_inputs.bare")
    form = (
        when(col("_request").isNull(), "bad_json")
        .when(list_input.isNotNull(), "list")
        .when(string_input.isNotNull(), "string")
        .otherwise("no_inputs")
    )
    sentences = coalesce(
        list_input, when(string_input.isNotNull(), array(string_input))
    )
    return inputs_df.select(
        *requests.columns, form.alias("form"), sentences.alias("sentences")
    )
