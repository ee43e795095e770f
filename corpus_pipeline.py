"""Build token shards from raw documents: filter out unsuitable training data, mix sources and write ordered shards.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///shards

The data directory contains the `documents`, `labels` and `benchmark` tables. Each stage reads the full
materialized output of the previous stage. All but the last preserve their input columns and handle nulls,
empty or long texts, duplicate rows and empty tables as documented by the underlying operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyweir.llm import plans
from tallyweir.llm.decontamination import drop_contaminated
from tallyweir.llm.mixing import mix_sources
from tallyweir.llm.simhash import drop_near_duplicates
from tallyweir.llm.tables import read_corpus_table, repartition_if_small
from tallyweir.llm.toxicity import drop_toxic
from tallyweir.session import build_session, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold."""
    return drop_toxic(
        repartition_if_small(docs), plans.read_training_labels(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (SimHash of 3-word shingles, linked at Hamming distance <= 3)."""
    return drop_near_duplicates(repartition_if_small(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that each source reaches its target share of the word count."""
    return mix_sources(repartition_if_small(docs), plans.MIXTURE)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return their index, one row per training sequence."""
    return plans.write_configured_shards(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the shard index."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into token shards."
    )
    parser.add_argument("data_dir")
    parser.add_argument("shard_folder")
    args = parser.parse_args()
    spark = build_session(overrides={plans.SHARD_FOLDER_SETTING: args.shard_folder})
    print(f"Wrote {run(spark, args.data_dir).count()} sequences to {args.shard_folder}")


if __name__ == "__main__":
    main()
