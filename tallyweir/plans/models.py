"""Pipelines over the request tables, using stub models built from the `model_vocab` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.functions.text import flatten_lines
from tallyweir.models.jobs import run_inference_job, embed_folder, open_model
from tallyweir.models.requests import parse_requests, read_request_log
from tallyweir.models.runtime import ModelSpec
from tallyweir.models.tasks import embed_sentences
from tallyweir.operators.shaping import repartition_small_scan
from tallyweir.operators.vectors import mean_pool
from tallyweir.session import new_scratch_path
from tallyweir.sources.folders import unpack_lines
from tallyweir.sources.tables import read_table, table_path
from tallyweir.streaming.prompts import start_endpoint, read_responses
from tallyweir.streaming.runner import replay


def _load_model(spark: SparkSession, data_dir: str, task: str) -> ModelSpec:
    return open_model(spark, table_path(data_dir, "model_vocab"), task)


def _write_request_log(spark: SparkSession, data_dir: str) -> str:
    log_dir = new_scratch_path(spark, "requests")
    read_table(spark, data_dir, "embed_requests").write.json(log_dir)
    return log_dir


def _replay_prompts(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    model = _load_model(spark, data_dir, task)
    output_dir = new_scratch_path(spark, "endpoint")
    requests_df = read_table(spark, data_dir, "prompt_requests")
    replay(
        requests_df,
        "ts",
        lambda stream_df: start_endpoint(stream_df, model, task, output_dir),
    )
    return read_responses(spark, output_dir)


def embed_request_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse requests from JSON Lines files and return each one's sentences, or the reason it has none."""
    return parse_requests(
        repartition_small_scan(
            read_request_log(spark, _write_request_log(spark, data_dir))
        )
    ).drop("body")


def embed_batch_transform(
    spark: SparkSession, data_dir: str, model: ModelSpec | None = None
) -> DataFrame:
    """Run the embedding job and return one mean-pooled embedding per request."""
    source_dir = _write_request_log(spark, data_dir)
    output_dir = new_scratch_path(spark, "embedded")
    return embed_folder(
        spark,
        model or _load_model(spark, data_dir, "feature-extraction"),
        source_dir,
        output_dir,
        logged=True,
    )


def embed_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the embedding job on files containing only request bodies; embeddings are keyed by file and line."""
    requests_df = read_table(spark, data_dir, "embed_requests")
    model = _load_model(spark, data_dir, "feature-extraction")
    source_dir = unpack_lines(
        requests_df, "body", "record_id", new_scratch_path(spark, "requests")
    )
    return embed_folder(
        spark, model, source_dir, new_scratch_path(spark, "embedded")
    ).drop("record_id")


def sentence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one embedding per sentence."""
    parsed_df = parse_requests(
        repartition_small_scan(read_table(spark, data_dir, "embed_requests"))
    )
    return embed_sentences(
        parsed_df.select("record_id", "sentences"),
        _load_model(spark, data_dir, "feature-extraction"),
    )


def vector_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise mean of the stored embeddings for each label."""
    labelled_df = read_table(spark, data_dir, "embeddings").filter(
        col("label").isNotNull()
    )
    return mean_pool(labelled_df, ["label"], "embedding")


def citation_generation(
    spark: SparkSession, data_dir: str, model: ModelSpec | None = None
) -> DataFrame:
    """Generate, store and return a citation for every prompt."""
    model = model or _load_model(spark, data_dir, "citation")
    requests_df = read_table(spark, data_dir, "prompt_requests")
    return run_inference_job(
        requests_df, model, "citation", new_scratch_path(spark, "citations")
    )


def generated_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each assistant turn to a single line and trim surrounding whitespace."""
    turns_df = read_table(spark, data_dir, "conversations").filter(
        col("role") == "assistant"
    )
    return turns_df.select(
        "conv_id", "turn", flatten_lines(col("text")).alias("cleaned")
    )


def citation_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prompts to a citation endpoint and return its responses."""
    return _replay_prompts(spark, data_dir, "citation")


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prompts to a classification endpoint and return its predictions."""
    return _replay_prompts(spark, data_dir, "text-classification")
