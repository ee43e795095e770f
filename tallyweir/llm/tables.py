"""Schemas and readers for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read table `name` under its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition `docs` across all cores if its estimated size is under a few megabytes per core.

    Such tables are often a single row group. Larger tables are returned unchanged.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(n_cores)
        if estimated_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else docs
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to parallelize expensive text processing."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
