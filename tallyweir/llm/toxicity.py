"""Filter toxic documents using a convolutional classifier with per-language thresholds.

The model is trained on a bounded sample of labelled documents. Scoring and calibration run without sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
    transform,
)

from tallyweir.functions.numbers import uniform
from tallyweir.llm.batches import slice_batches
from tallyweir.llm.documents import document_key, drop_documents
from tallyweir.llm.scratch import stored
from tallyweir.llm.text_cnn import CnnSettings, TextCnn, hash_words
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.shaping import union_all
from tallyweir.session import materialize, ship_package

_THRESHOLD_GRID_SIZE = 100
_SCORING_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the toxicity filter.

    The training sample is capped at `max_texts_per_class` and `max_bytes_per_class`, and excludes texts larger
    than a sixteenth of that byte limit. A `calibration_share` fraction of the labels is held out; these and all
    other labels outside the sample calibrate the thresholds. A language with fewer than `min_examples`
    calibration examples of either class uses `default_threshold`.
    """

    network: CnnSettings = CnnSettings()
    max_texts_per_class: int = 4000
    max_bytes_per_class: int = 16 << 20
    calibration_share: float = 0.1
    min_examples: int = 10
    default_threshold: float = 0.7


@stored
def judge_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return `doc`, `score`, the language's `threshold` and a `rejected` flag for each row of `docs`.

    `labels` has doc_id and toxic (0 or 1). Null labels are ignored, and an id with conflicting labels is toxic.
    Each score is based only on the full text, with null treated as empty. A null language forms its own group,
    and the rejection threshold is inclusive. If either class has no labels, every score is 0.5. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    binary_labels_df = labels.select(
        col("doc_id").cast("bigint"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    doc_labels_df = (
        binary_labels_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    doc_labels_df = materialize(
        doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_df = materialize(_sample_labels(doc_labels_df, settings))
    scores_df = materialize(
        score_documents(docs, train_classifier(docs, sample_df, settings))
    )
    scores_df = scores_df.withColumn("language", struct("doc.lang"))
    holdout_df = doc_labels_df.join(
        broadcast(sample_df.select("doc_id")), "doc_id", "left_anti"
    )
    examples_df = (
        scores_df.select("doc.doc_id", "language", "score")
        .distinct()
        .join(holdout_df, "doc_id")
    )
    threshold = coalesce("threshold", lit(settings.default_threshold))
    return lookup_join(
        scores_df, calibrate_thresholds(examples_df, settings), ["language"]
    ).select(
        "doc",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Drop the rows that `judge_toxicity` rejects, preserving all columns."""
    return drop_documents(
        docs,
        document_key("lang"),
        judge_toxicity(docs, labels, settings).filter("rejected"),
    )


def _sample_labels(labels: DataFrame, settings: ToxicitySettings) -> DataFrame:
    candidates_df = labels.withColumn(
        "draw", uniform(settings.network.seed, col("doc_id"))
    )
    candidates_df = candidates_df.filter(col("draw") < 1 - settings.calibration_share)
    class_dfs = (
        candidates_df.filter(col("toxic") == label).orderBy("draw", "doc_id")
        for label in (0, 1)
    )
    return union_all(df.limit(settings.max_texts_per_class) for df in class_dfs)


def train_classifier(
    docs: DataFrame, sample_df: DataFrame, settings: ToxicitySettings
) -> TextCnn:
    """Train the model on the deduplicated texts of a bounded `sample_df` of (doc_id, toxic, draw)."""
    texts_df = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    texts_df = texts_df.filter(
        octet_length("text") <= settings.max_bytes_per_class // 16
    )
    by_doc = texts_df.join(broadcast(sample_df), "doc_id").groupBy(
        "doc_id", "toxic", "draw"
    )
    texts_df = materialize(by_doc.agg(F.min("text").alias("text")))
    class_bytes, draw_cutoffs = [0, 0], [-1.0, -1.0]
    for draw, label, n_bytes in sorted(
        texts_df.select("draw", "toxic", octet_length("text")).collect()
    ):
        class_bytes[label] += n_bytes
        if class_bytes[label] <= settings.max_bytes_per_class:
            draw_cutoffs[label] = draw
    train_df = texts_df.filter(col("draw") <= get(lit(draw_cutoffs), "toxic"))
    table = (
        train_df.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .toArrow()
    )
    batches = slice_batches(table.to_batches(), size=_SCORING_BATCH_BYTES)
    hashed_texts = [
        text
        for batch in batches
        for text in hash_words(batch["text"], settings.network.hash_bits)
    ]
    order = np.argsort(table["doc_id"])
    return TextCnn(settings.network).fit(
        [hashed_texts[index] for index in order], np.array(table["toxic"])[order]
    )


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return the `doc` key (including lang) and toxicity `score` for each row."""
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_SCORING_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "score": broadcast_model.value.score(batch["text"]),
                }
            )

    texts_df = docs.select(document_key("lang"), make_valid_utf8("text").alias("text"))
    return texts_df.mapInArrow(
        score_batches, texts_df.select("doc", lit(0.0).alias("score")).schema
    )


def calibrate_thresholds(
    examples_df: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `language`, given examples of (language, score, toxic).

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default. Scores are binned
    first, so each language aggregates at most 100 rows.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_GRID_SIZE), lit(_THRESHOLD_GRID_SIZE - 1)
    ).alias("step")
    class_counts = [
        F.sum("toxic").alias("toxic"),
        F.sum(1 - col("toxic")).alias("clean"),
    ]
    counts_df = examples_df.groupBy("language", score_bin).agg(*class_counts)
    totals = [F.sum("toxic").alias("n_toxic"), F.sum("clean").alias("n_clean")]
    bins = collect_list(struct("step", "toxic", "clean")).alias("steps")
    histograms_df = counts_df.groupBy("language").agg(bins, *totals)

    def evaluate_threshold(cutoff):
        rejected_bins = F.filter(
            "steps", lambda bin_counts: bin_counts["step"] >= cutoff
        )
        true_positives, false_positives = (
            aggregate(rejected_bins[name], lit(0.0), lambda acc, x: acc + x)
            for name in ("toxic", "clean")
        )
        f1 = 2 * true_positives / (true_positives + false_positives + col("n_toxic"))
        return struct(
            f1,
            -F.abs(cutoff / _THRESHOLD_GRID_SIZE - settings.default_threshold),
            (cutoff / _THRESHOLD_GRID_SIZE).alias("threshold"),
        )

    best = array_max(
        transform(sequence(lit(1), lit(_THRESHOLD_GRID_SIZE - 1)), evaluate_threshold)
    )
    return histograms_df.filter(
        least("n_toxic", "n_clean") >= settings.min_examples
    ).select("language", best["threshold"].alias("threshold"))
