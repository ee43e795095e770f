"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.shaping import rows_per_core
from tallyweir.session import (
    run_concurrently,
    new_scratch_path,
    settings,
    ship_package,
    get_shuffle_partition_count,
    temporary_tables,
)
from tallyweir.sources import storage
from tallyweir.sources.outputs import BatchLog

Stage = Callable[[DataFrame], StreamingQuery]

# Some state never expires, so default to RocksDB to keep it on disk rather than on the heap. Sessions can override this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ROWS_PER_PARTITION = 1_000_000


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its batch ID to `handler`, resuming from the checkpoint under `output`.

    `every` is the trigger interval, such as "1 minute". If omitted, the query processes all available
    data and stops. Spark retries the last batch after a crash, so `handler` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            handler(batch_df, batch_id)

    spark = stream_df.sparkSession
    ship_package(spark)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    with settings(
        spark,
        {
            name: spark.conf.get(name, default)
            for name, default in STATE_STORE_SETTINGS.items()
        },
    ):
        return writer.trigger(**trigger).foreachBatch(handle_batch).start()


def require_checkpoint(log: BatchLog, output: str) -> None:
    """Raise if `log` has numbered batches but no checkpoint exists, since batch IDs would restart at 0 and collide."""
    if not storage.exists(log.spark, f"{output}/_checkpoint") and any(
        name.isdigit() for name in log.batches()
    ):
        raise ValueError(
            f"{log.folder} holds batches, but there is no stream checkpoint under {output}"
        )


def split_by_time(df: DataFrame, time_column: str, n_periods: int) -> list[DataFrame]:
    """Split `df` into up to `n_periods` consecutive periods with similar row counts. Null timestamps go in the last."""
    quantiles = [index / n_periods for index in range(1, n_periods)]
    boundaries = (
        df.agg(percentile_approx(unix_micros(time_column), quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    periods = []
    for boundary in sorted(set(boundaries or [])):
        in_period = col(time_column) <= timestamp_micros(lit(boundary))
        periods.append(df.filter(in_period))
        df = df.filter(~in_period | col(time_column).isNull())
    return [*periods, df]


def replay(df: DataFrame, time_column: str, *stages: Stage, slices: int = 2) -> None:
    """Backfill streaming jobs from a stored table, ordered by `time_column`.

    Rows are fed to a file stream one period at a time. After each period, every stage resumes from
    its checkpoint and runs until it has processed all available data.
    """
    spark = df.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    n_rows_per_core = rows_per_core(df)
    writers = [
        period.write.option("maxRecordsPerFile", n_rows_per_core // slices)
        for period in split_by_time(df, time_column, slices)
    ]
    staging_paths = [
        f"{source_dir}/_waiting/period-{index}" for index in range(len(writers))
    ]
    run_concurrently(
        spark,
        [partial(writer.parquet, path) for writer, path in zip(writers, staging_paths)],
    )

    stream_df = spark.readStream.schema(df.schema).parquet(
        source_dir, recursiveFileLookup=True
    )
    # Spark never coalesces state store partitions, so limit small tables to one partition per core.
    n_partitions = min(
        spark.sparkContext.defaultParallelism
        * math.ceil(n_rows_per_core / _ROWS_PER_PARTITION),
        get_shuffle_partition_count(spark),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        for index, path in enumerate(staging_paths):
            storage.rename(spark, path, f"{source_dir}/period-{index}")
            for start_stage in stages:
                start_stage(stream_df).awaitTermination()
