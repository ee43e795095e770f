"""Streaming deduplication by ID, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tallyweir.session import cached
from tallyweir.streaming.runner import start


def start_deduplicated_stream(
    stream_df: DataFrame,
    id_column: str,
    time_column: str,
    handler: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Like `start`, but `handler` receives only the earliest row for each ID not seen in a previous batch.

    `dropDuplicates` would keep an arbitrary row within a batch and shuffle all duplicates of a hot key to one task.
    Instead, the state is a running count per ID, partially aggregated before the shuffle. An ID is new if its
    count in the batch equals its running count. `transform` may change columns but must preserve every row.
    """
    df = transform(stream_df) if transform else stream_df
    sortable_row = struct(
        time_column,
        *[name for name in df.columns if name not in (id_column, time_column)],
    )
    records_df = df.select(id_column, sortable_row.alias("row"))
    counts_df = stream_df.groupBy(id_column).agg(count("*").alias("n_so_far"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = count("row") == F.max("n_so_far")
        per_id_df = batch_df.groupBy(id_column).agg(
            F.min("row").alias("first"), is_new.alias("is_new")
        )
        with cached(
            per_id_df.filter("is_new").select(id_column, "first.*").select(*df.columns)
        ) as deduplicated_df:
            # Force evaluation: Spark commits state only if the batch is computed, which `handler` may skip on retry.
            deduplicated_df.count()
            handler(deduplicated_df, batch_id)

    return start(
        records_df.unionByName(counts_df, allowMissingColumns=True),
        process_batch,
        output,
        every,
        mode="update",
    )
