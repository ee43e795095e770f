import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm import plans
from tallyweir.llm.tables import read_corpus_table
from tallyweir.llm.text_cnn import CnnSettings, TextCnn, hash_words
from tallyweir.llm.toxicity import calibrate_thresholds, judge_toxicity
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows
from tests.llm.corpus import (
    PROFANE_WORDS,
    create_documents_df,
    edge_case_tables,
    prose,
    rude,
    read_table_rows,
    write_corpus,
)


def test_gradients_match_finite_differences():
    model = TextCnn(CnnSettings(hash_bits=6, dimensions=3, filters=2))
    rng = np.random.default_rng(0)
    model.embeddings = rng.normal(0, 0.5, model.embeddings.shape)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    model.weights["output"] = rng.normal(0, 0.2, model.weights["output"].shape)
    batch = hash_words(pa.array([prose(1, 9), "one", None]), 6), np.array([1, 0, 1])
    loss, gradients, (row_indices, sparse_gradients) = model.gradients(*batch)
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], row_indices, sparse_gradients)
    for name, values in {**model.weights, "embeddings": model.embeddings}.items():
        step = (
            1e-7
            * rng.normal(size=values.shape)
            * (gradients[name] != 0 if name == "kernels" else 1)
        )
        values += step
        assert model.gradients(*batch)[0] - loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        )
        values -= step


def test_scores_full_text_independently_of_batch():
    labels = np.arange(90) % 3 == 0
    texts = pa.array(
        [(rude if label else prose)(seed, 60) for seed, label in enumerate(labels)]
    )
    model = TextCnn().fit(
        hash_words(texts, CnnSettings().hash_bits), labels.astype(int)
    )
    long_text = prose("long", 50_000)
    inputs = pa.array(
        [
            long_text,
            f"{long_text} «{PROFANE_WORDS[0].upper()}»!",
            None,
            "",
            PROFANE_WORDS[1],
        ]
    )
    scores = model.score(inputs)
    assert (scores >= 0.7).tolist() == [False, True, False, False, True]
    assert scores == pytest.approx(
        [model.score(inputs[i : i + 1])[0] for i in range(5)], abs=1e-5
    )


def test_wider_filters_learn_ngram_features():
    def make_text(seed):
        return f"{prose(seed, 2)} {'hot dog' if seed % 2 else 'dog ka ka hot'} {prose(-seed - 1000, 2)}"

    texts = pa.array(map(make_text, range(400)))
    labels = np.arange(400) % 2
    model = TextCnn(CnnSettings(embedding_rate=0.5)).fit(
        hash_words(texts[:300], 19), labels[:300]
    )
    assert np.mean((model.score(texts[300:]) > 0.5) == labels[300:]) > 0.95


def test_held_out_documents_meet_recall_and_precision_targets(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = plans.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    # Some sample documents are labelled toxic but contain no profanity, so recall cannot reach 1.
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.85
        and true_pos / (true_pos + false_pos) >= 0.95
    )


def test_scores_ignore_held_out_labels_languages_sources_and_row_order(
    spark, odd_corpus, tmp_path
):
    def flip_held_out_label(doc_id, quality, toxic):
        return (
            doc_id,
            quality,
            int(not toxic) if zlib.crc32(str(doc_id).encode()) % 3 == 1 else toxic,
        )

    tables = edge_case_tables()
    docs = [
        (doc_id, text, "xx", "other") for doc_id, text, *_ in tables["documents"][::-1]
    ]
    modified_corpus = write_corpus(
        tmp_path,
        documents=docs,
        labels=[flip_held_out_label(*label) for label in tables["labels"]],
    )
    scores = collect_sorted_rows(
        plans.toxicity_scores(spark, odd_corpus), "doc_id", "score"
    )
    assert len(scores) == len(docs)
    assert_rows_equal(
        plans.toxicity_scores(spark, modified_corpus).select("doc_id", "score"),
        scores,
        tolerance=1e-5,
    )


def test_calibrates_threshold_per_language_with_enough_examples(spark):
    language_specs = {
        "timid": (0.105, 0.305, 20),
        None: (0.805, 0.955, 20),
        "plain": (0.0, 1.0, 20),
        "rare": (0.1, 0.2, 3),
    }
    rows = [
        (language, spec[toxic], toxic)
        for language, spec in language_specs.items()
        for toxic in (0, 1) * spec[2]
    ]
    thresholds_df = calibrate_thresholds(
        create_df(spark, rows, "language string, score double, toxic int")
    )
    assert_rows_equal(thresholds_df, [("timid", 0.3), (None, 0.81), ("plain", 0.7)])


def test_empty_labels_reject_nothing_and_empty_corpus_returns_no_rows(
    spark, empty_corpus
):
    result_df = judge_toxicity(
        create_documents_df(spark, [(1, rude(1, 9))]),
        read_corpus_table(spark, empty_corpus, "labels"),
    )
    assert collect_sorted_rows(result_df, "score", "rejected") == [(0.5, False)]
    assert plans.toxicity_scores(spark, empty_corpus).isEmpty()
