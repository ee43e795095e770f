"""CLI for the corpus operators. Inputs are Parquet tables, and each run overwrites its output."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tallyweir import cli
from tallyweir.llm.decontamination import NGRAM_SIZE, drop_contaminated
from tallyweir.llm.mixing import MixtureSettings, mix_sources
from tallyweir.llm.neighbours import quantize, top_inner_products
from tallyweir.llm.pii import find_pii
from tallyweir.llm.secrets import find_secrets
from tallyweir.llm.simhash import SimHashSettings, drop_near_duplicates
from tallyweir.llm.substrings import SubstringDedupSettings, remove_duplicate_substrings
from tallyweir.llm.token_shards import ShardingSettings, write_token_shards
from tallyweir.llm.tokenizer import Vocabulary
from tallyweir.llm.toxicity import drop_toxic
from tallyweir.llm.urls import UrlRule, classify_urls
from tallyweir.sources.outputs import overwrite_table, read_published

COMMANDS: dict[str, Callable[..., None]] = {}
command = partial(cli.command, commands=COMMANDS)


@command
def cut_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    window: int = SubstringDedupSettings.window,
) -> None:
    """Remove every sequence of --window words that occurs earlier in the corpus."""
    settings = SubstringDedupSettings(
        window, min(window, SubstringDedupSettings.anchor_words)
    )
    overwrite_table(
        remove_duplicate_substrings(read_published(spark, source), settings), output
    )


@command
def filter_toxicity(spark: SparkSession, source: str, labels: str, output: str) -> None:
    """Train a classifier on a (doc_id, toxic) table and drop the documents it flags as toxic."""
    overwrite_table(
        drop_toxic(read_published(spark, source), read_published(spark, labels)), output
    )


@command
def scan_personal_data(spark: SparkSession, source: str, output: str) -> None:
    """List the PII spans in each document: email addresses, IP addresses, card numbers and phone numbers."""
    overwrite_table(find_pii(read_published(spark, source)), output)


@command
def scan_secrets(spark: SparkSession, source: str, output: str) -> None:
    """List the spans of passwords, keys and other high-entropy strings in each document."""
    overwrite_table(find_secrets(read_published(spark, source)), output)


@command
def deduplicate(
    spark: SparkSession,
    source: str,
    output: str,
    max_distance: int = SimHashSettings.max_distance,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    overwrite_table(
        drop_near_duplicates(
            read_published(spark, source), SimHashSettings(max_distance=max_distance)
        ),
        output,
    )


@command
def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    window: int = NGRAM_SIZE,
    slop: int = 0,
) -> None:
    """Drop documents containing a benchmark n-gram of --window words, each shifted by at most --slop positions."""
    overwrite_table(
        drop_contaminated(
            read_published(spark, source),
            read_published(spark, benchmark),
            window,
            slop,
        ),
        output,
    )


@command
def mix(
    spark: SparkSession, source: str, weights_file: str, output: str, seed: int = 0
) -> None:
    """Resample documents to match the source weights given in a JSON object."""
    settings = MixtureSettings(json.loads(Path(weights_file).read_text()), seed=seed)
    overwrite_table(mix_sources(read_published(spark, source), settings), output)


@command
def write_shards(
    spark: SparkSession,
    source: str,
    output: str,
    vocabulary_file: str | None = None,
    key: str = ShardingSettings.key,
    sequence_length: int = ShardingSettings.sequence_length,
) -> None:
    """Write the documents as binary token shards, in a training order determined by --key."""
    vocabulary = Vocabulary.load(vocabulary_file)
    write_token_shards(
        read_published(spark, source),
        output,
        vocabulary,
        ShardingSettings(key, sequence_length),
    )


@command
def search(
    spark: SparkSession, queries: str, source: str, output: str, k: int = 10
) -> None:
    """Find the --k embeddings with the highest inner product for each query."""
    overwrite_table(
        top_inner_products(
            *(quantize(read_published(spark, path)) for path in (queries, source)), k
        ),
        output,
    )


@command
def filter_urls(
    spark: SparkSession,
    source: str,
    outcomes: str,
    output: str,
    rules_file: str | None = None,
) -> None:
    """Classify URLs using a JSON list of [verdict, host, path] rules, falling back to a labeled (url, bad) table."""
    rules = (
        [UrlRule(*rule) for rule in json.loads(Path(rules_file).read_text())]
        if rules_file
        else []
    )
    overwrite_table(
        classify_urls(
            read_published(spark, source), read_published(spark, outcomes), rules
        ),
        output,
    )


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, COMMANDS)


if __name__ == "__main__":
    main()
