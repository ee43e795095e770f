"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from tallyweir.llm.lstm_crf import LstmCrf, LstmSettings, best_path_scores, viterbi
from tallyweir.llm.pii import (
    WindowSpan,
    TaggerSettings,
    find_pii,
    reconcile,
    train_tagger,
)
from tallyweir.llm.pii_patterns import Span, find_pattern_spans
from tallyweir.llm.tables import read_documents
from tests.helpers import create_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    prose,
    read_table_rows,
)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@._+- (é0", "1.", "25", "@b.c", "4111 ", "1111"]),
        max_size=25,
    ).map("".join)
)
def test_linear_pattern_search_matches_reference_regexes(text):
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for kind, start, end in find_pattern_spans(text)
    )
    assert (
        brute_force.sha256(serialized_spans)
        == next(brute_force.detect_pii([(0, text)]))[-1]
    )


def test_pattern_search_scans_long_alphanumeric_runs_in_one_pass():
    assert find_pattern_spans("a" * 10**6 + " " + "1" * 10**5 + ".1.1.1 x@y.z") == [
        Span("email", 1_100_008, 1_100_013)
    ]


def random_network():
    network = LstmCrf(1, LstmSettings(dimensions=2, hidden=3))
    rng = np.random.default_rng(0)
    network.weights = {
        name: rng.normal(size=values.shape) for name, values in network.weights.items()
    }
    network.weights["output"] *= 5
    return network, rng


def test_gradients_match_finite_differences():
    network, rng = random_network()
    batch = rng.integers(0, 128, (5, 2)), np.array([[0, 1, 2, 2, 0], [2, 0, 0, 1, 1]]).T
    loss, gradients = network.gradients(*batch)
    for name, values in network.weights.items():
        step = 1e-7 * rng.normal(size=values.shape)
        values += step
        assert network.gradients(*batch)[0] - loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        )
        values -= step


@pytest.mark.parametrize("outside_bias", [0, 3, 30])
def test_decode_returns_most_likely_tags_regardless_of_padding(outside_bias):
    network, rng = random_network()
    network.weights["biases"][0] += outside_bias
    codes = rng.integers(0, 128, (4, 8))
    lengths = np.array([1, 2, 3, 4] * 2)
    for window, length, tags in zip(
        codes.T, lengths, network.decode(codes, lengths)[0].T
    ):
        paths = list(product(range(3), repeat=length))
        losses = [
            network.gradients(window[:length, None], np.array(path)[:, None])[0]
            for path in paths
        ]
        assert tags.tolist() == [*paths[np.argmin(losses)], *[0] * (4 - length)]


def test_best_path_scores_match_viterbi_path_scores():
    network = LstmCrf(3)
    rng = np.random.default_rng(1)
    transitions = network.transitions + rng.normal(size=(7, 7))
    emissions = rng.normal(size=(12, 7, 60))
    lengths = np.arange(60) % 12 + 1
    paths = [
        path[:length]
        for path, length in zip(viterbi(emissions, transitions, lengths).T, lengths)
    ]
    expected_scores = [
        emissions[np.arange(len(path)), path, window].sum()
        + transitions[path[:-1], path[1:]].sum()
        for window, path in enumerate(paths)
    ]
    assert best_path_scores(emissions, transitions, lengths) == pytest.approx(
        expected_scores
    )


def test_reconcile_merges_truncated_spans_and_resolves_overlaps_by_score():
    truncated = [
        WindowSpan(Span("name", 0, 8), 1, cut=True),
        WindowSpan(Span("name", 6, 12), 1, cut=True),
    ]
    overlapping = [
        WindowSpan(Span("name", 20, 30), 5),
        WindowSpan(Span("town", 18, 24), 3),
        WindowSpan(Span("town", 25, 31), 3),
    ]
    rejected = [
        WindowSpan(Span("name", 40, 45), 9),
        WindowSpan(Span("card", 50, 60), 9),
    ]
    selected = reconcile(
        "x" * 60,
        [*rejected, *overlapping, *overlapping, *truncated],
        fixed=[Span("ip", 44, 48)],
    )
    assert selected == [Span("name", 0, 12), Span("town", 18, 24), Span("town", 25, 31)]


def test_tagger_detects_pii_variants_in_held_out_texts_without_flagging_clean_docs(
    spark, data_root
):
    tagger = train_tagger(
        read_documents(spark, f"{data_root}/sf0.1").filter("doc_id >= 1000")
    )
    held_out_texts = [
        text
        for doc_id, text in read_table_rows(
            f"{data_root}/sf0.1", "documents", "doc_id", "text"
        )
        if doc_id < 1000
    ]
    values = [
        "jane.doe [at] mail [dot] org",
        "bob(at)example(dot)com",
        "(415) 555-0132",
        "10[.]2[.]33[.]4",
    ]
    values += ["4111.1111.1111.1111", "on 2024-05-17 at 10:30:00, version 3.12.1"]
    # Slide the insertion offset across the end of the first window.
    injected_texts = {
        i: f"{prose(i, 150)[: 400 + i]} {values[i % 6]} {prose(i, 30)}"
        for i in range(150)
    }
    docs_df = create_documents_df(
        spark, [*injected_texts.items(), *[(-1, text) for text in held_out_texts]]
    )
    result_df = find_pii(
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))), tagger
    )
    tagged_spans = result_df.select("doc_id", inline("tagged")).collect()
    detected = {
        (doc_id, injected_texts.get(doc_id, "")[start:end])
        for doc_id, _, start, end in tagged_spans
    }
    expected = {
        (doc_id, values[doc_id % 6]) for doc_id in injected_texts if doc_id % 6 < 5
    }
    assert len(detected & expected) >= 0.8 * len(expected)
    assert {doc_id for doc_id, _ in detected} <= {doc_id for doc_id, _ in expected}


def test_tagger_learns_new_entity_type_from_labelled_spans(spark):
    def make_labelled_row(seed):
        prefix = prose(seed, 3 + seed % 40)
        badge = f"ID-{random.Random(seed).randrange(10**4, 10**8)}"
        return (
            seed,
            f"{prefix} {badge} {prose(-seed, 12)}",
            [("badge", len(prefix) + 1, len(prefix) + 1 + len(badge))],
        )

    schema = "doc_id bigint, text string, marks array<struct<kind: string, start: int, end: int>>"
    tagger_settings = TaggerSettings(
        kinds=("badge",), network=LstmSettings(steps=120), window=64, overlap=24
    )
    malformed_rows = [
        (0, None, None),
        (0, "text", [None, ("badge", 2, 99), (None, 0, 1)]),
    ]
    tagger = train_tagger(
        create_df(
            spark, [*map(make_labelled_row, range(100)), *malformed_rows], schema
        ),
        "marks",
        tagger_settings,
    )
    held_out_df = create_df(spark, map(make_labelled_row, range(100, 140)), schema)
    result_df = find_pii(held_out_df, tagger, tagger_settings)
    assert collect_sorted_rows(result_df, "doc_id", "tagged") == collect_sorted_rows(
        held_out_df, "doc_id", "marks"
    )
