"""Batch inference jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyweir.models.onnx import OnnxModel
from tallyweir.models.requests import (
    parse_requests,
    read_plain_requests,
    read_request_log,
)
from tallyweir.models.runtime import ModelSpec
from tallyweir.models.tasks import GENERATIVE_TASKS, embed_records, run_task
from tallyweir.models.vocabulary import Vocabulary
from tallyweir.operators.shaping import repartition_small_scan
from tallyweir.session import cached, get_shuffle_partition_count
from tallyweir.sources.outputs import overwrite_table
from tallyweir.sources.storage import qualify_path
from tallyweir.sources.versions import new_version


def open_model(spark: SparkSession, location: str, task: str) -> ModelSpec:
    """Return the model spec for a task: a vocabulary table if `location` ends in `.parquet`, else an ONNX export."""
    model_class = Vocabulary if location.endswith(".parquet") else OnnxModel
    return ModelSpec(
        (
            partial(_load_model_and_tokenizer, model_class)
            if task in GENERATIVE_TASKS
            else model_class
        ),
        qualify_path(spark, location),
    )


def _load_model_and_tokenizer(kind: type, location: str) -> tuple:
    model = kind(location)
    return model, model


def embed_folder(
    spark: SparkSession,
    model: ModelSpec,
    input_path: str,
    output_path: str,
    logged: bool = False,
) -> DataFrame:
    """Write a mean embedding for each line under `input_path` as JSON Lines, and return the written records.

    Results go to `embeddings` under `output_path`. Lines without valid inputs get a null vector and are also written
    to `quarantine`. Each result includes its source file and line number, or only its record id if `logged` is set.
    """
    requests_df = (read_request_log if logged else read_plain_requests)(
        spark, input_path
    )
    is_invalid = col("sentences").isNull()
    lineage_columns = [] if logged else ["file_path", "line_number"]
    with cached(
        parse_requests(repartition_small_scan(requests_df)).withColumn(
            "body", when(is_invalid, col("body"))
        )
    ) as parsed_df:
        overwrite_table(
            parsed_df.filter(is_invalid).drop("sentences"), f"{output_path}/quarantine"
        )
        embeddings_df = embed_records(
            parsed_df.select("record_id", *lineage_columns, "sentences"), model
        )
        with new_version(spark, f"{output_path}/embeddings") as version:
            embeddings_df.write.json(version.path, ignoreNullFields=False)
    return spark.read.schema(embeddings_df.schema).json(version.path)


def run_inference(requests_df: DataFrame, model: ModelSpec, task: str) -> DataFrame:
    """Repartition shuffled requests and run an inference task on them.

    Spark coalesces shuffle partitions by byte size, so a few megabytes of prompts, which can take
    hours of inference, would otherwise run on a single core.
    """
    return run_task(
        requests_df.repartition(
            get_shuffle_partition_count(requests_df.sparkSession), "request_id"
        ),
        model,
        task,
    )


def run_inference_job(
    requests_df: DataFrame, model: ModelSpec, task: str, output_path: str
) -> DataFrame:
    """Write and return one result per distinct request. Rejected requests also go to `quarantine` under `output_path`."""
    with cached(
        run_inference(
            requests_df.select("request_id", "inputs").distinct(), model, task
        )
    ) as results_df:
        if task in GENERATIVE_TASKS:
            overwrite_table(
                get_rejected_requests(results_df), f"{output_path}/quarantine"
            )
        return overwrite_table(results_df.drop("refusal"), output_path)


def get_rejected_requests(results_df: DataFrame) -> DataFrame:
    """Return `request_id` and `refusal` for the prompts that a generative task rejected."""
    return results_df.select("request_id", "refusal").dropna(subset="refusal")
