"""Predefined pipelines that run the corpus operators on a directory of `<table>.parquet` files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tallyweir.llm import pii_patterns, secrets
from tallyweir.llm.decontamination import contamination
from tallyweir.llm.mixing import MixtureSettings, plan_mix
from tallyweir.llm.neighbours import quantize, top_inner_products
from tallyweir.llm.pii import find_pii
from tallyweir.llm.simhash import near_duplicate_groups
from tallyweir.llm.substrings import remove_duplicate_substrings
from tallyweir.llm.tables import read_corpus_table, read_documents
from tallyweir.llm.token_shards import write_token_shards
from tallyweir.llm.tokenizer import Vocabulary
from tallyweir.llm.toxicity import ToxicitySettings, judge_toxicity
from tallyweir.llm.urls import UrlRule, classify_urls, split_url
from tallyweir.operators.lookup import lookup_join
from tallyweir.session import new_scratch_path

SHARD_FOLDER_SETTING = "spark.tallyweir.shardFolder"
VOCABULARY_SETTING = "spark.tallyweir.vocabularyFile"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


MIXTURE = MixtureSettings(_cyclic_weights)


def is_held_out(doc_id: Column) -> Column:
    """Return whether `doc_id` is in the holdout set: the third of ids excluded from training to measure accuracy."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )


def write_configured_shards(docs: DataFrame) -> DataFrame:
    """Write token shards to the directory in the session config (default: a scratch path) and return their index."""
    spark = docs.sparkSession
    output_dir = spark.conf.get(SHARD_FOLDER_SETTING, None) or new_scratch_path(
        spark, "shards"
    )
    shard_index = write_token_shards(
        docs, output_dir, Vocabulary.load(spark.conf.get(VOCABULARY_SETTING, None))
    )
    return shard_index.withColumn("folder", lit(output_dir))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _count_spans_by_kind(spans: Column, kinds: Sequence[str]) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [count_spans(kind) for kind in kinds]


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word sequences and return each document's word counts and a hash of the remaining text."""
    # Skip single spaces when normalizing whitespace, so most of the text is copied unchanged.
    whitespace_pattern = r"[ \t\n\x0B\f\r](?:[ \t\n\x0B\f\r]+|(?<! ))"
    normalized_text = regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default (`predicted`) and per-language (`rejected`) thresholds."""
    scored_docs = judge_toxicity(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (
        (col("score") >= ToxicitySettings().default_threshold)
        .cast("int")
        .alias("predicted")
    )
    held_out = is_held_out(col("doc.doc_id")).alias("held_out")
    return scored_docs.select(
        "doc.doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a hash of the pattern matches, plus all spans as a string."""
    kinds = lit(list(pii_patterns.PII_KINDS))
    pattern_spans = col("matched")
    sortable_spans = transform(
        concat(pattern_spans, "tagged"),
        lambda span: struct(array_position(kinds, span.kind), span.alias("span")),
    )
    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *_count_spans_by_kind(pattern_spans, pii_patterns.PII_KINDS),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(sort_array(sortable_spans)["span"]).alias("spans"),
        size("tagged").cast("bigint").alias("n_tagged"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and return one row per sequence with its location."""
    return write_configured_shards(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document and return counts, a hash of the pattern matches and all spans as a string."""
    spans = col("spans")
    return secrets.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *_count_spans_by_kind(spans, list(secrets.PATTERNS)),
        sha2(
            _format_spans(F.filter(spans, lambda span: span.kind != "entropy")), 256
        ).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        *_count_spans_by_kind(spans, ["entropy"]),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words in 10-grams shared with a benchmark item and the near-matching items."""
    overlaps = contamination(
        read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        slop=2,
    )
    return overlaps.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling through 5, 2, 1 in name order."""
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan = plan_mix(read_documents(spark, data_dir), MIXTURE)
    return mix_plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "doc.source",
        "rate",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 100, return the top 10 other embeddings by inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's share of toxic or low-quality pages.

    Pages are joined to labels on the document id at the end of the URL path, e.g. 17 in `/en/17.html`.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_toxic_or_low_quality = bool_or(
        (col("toxic") == 1) | (col("quality") == 0)
    ).alias("bad")
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_toxic_or_low_quality)
    )
    url_doc_id = regexp_extract(
        split_url(col("url"))[1], r"/([0-9]+)(?:/|\.html)?\z", 1
    ).try_cast("bigint")
    labelled_urls = lookup_join(
        pages.select("url", url_doc_id.alias("doc_id")), labels, ["doc_id"], "inner"
    )
    return classify_urls(pages, labelled_urls, URL_RULES)
