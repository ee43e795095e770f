"""Streaming model inference that writes exactly one response per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.models.jobs import run_inference, get_rejected_requests
from tallyweir.models.runtime import ModelSpec
from tallyweir.models.tasks import GENERATIVE_TASKS, run_task
from tallyweir.session import cached
from tallyweir.sources.outputs import BatchLog
from tallyweir.streaming.once import start_deduplicated_stream


def start_endpoint(
    requests_df: DataFrame,
    model: ModelSpec,
    task: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run `task` on each new `request_id` with its `ts` and `inputs`, and append the results for `read_responses`."""
    requests_df = requests_df.select("request_id", "ts", "inputs")
    spark = requests_df.sparkSession
    schema = run_task(requests_df, model, task).drop("refusal").schema.toDDL()
    response_log = BatchLog(spark, f"{output}/responses", schema)
    quarantine_log = BatchLog(
        spark, f"{output}/quarantine", "request_id bigint, refusal string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(run_inference(batch_df, model, task)) as responses_df:
            if task in GENERATIVE_TASKS:
                quarantine_log.append(batch_id, get_rejected_requests(responses_df))
            response_log.append(batch_id, responses_df.drop("refusal"))

    return start_deduplicated_stream(
        requests_df, "request_id", "ts", process_batch, output, every
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/responses", recursiveFileLookup=True)
