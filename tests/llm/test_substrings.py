import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyweir.llm.batches import lengths_to_offsets
from tallyweir.llm.fm_index import FMIndex, WaveletTree
from tallyweir.llm.substrings import SubstringDedupSettings, remove_duplicate_substrings
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_documents_df

token_sequences = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70))
def test_wavelet_tree_queries_match_brute_force(values):
    tree = WaveletTree(np.array(values))
    ranges = [(start, end) for end in range(len(values) + 1) for start in range(end)]
    bounds, symbol = np.array(ranges).T, values[0]
    assert tree.minimum(bounds).tolist() == [
        min(values[start:end]) for start, end in ranges
    ]
    expected = [
        [sorted(values).index(symbol) + values[:pos].count(symbol) for pos in pair]
        for pair in ranges
    ]
    assert (
        tree.sorted_positions(np.full(len(ranges), symbol), bounds).T.tolist()
        == expected
    )


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probs = np.bincount(symbols) / len(symbols)
    assert (
        WaveletTree(symbols).n_bits / len(symbols)
        < -(probs * np.log2(probs)).sum() + 1
        < np.log2(len(probs))
    )


@settings(deadline=None, database=None)
@given(token_sequences, token_sequences, st.integers(0, 7))
def test_matching_statistics_return_longest_matches_in_earlier_sequences(
    indexed_seqs, query_seqs, cutoff
):
    indexed_seqs = [*indexed_seqs, [0, 1, 2]]
    substrings = {
        tuple(seq[start:end])
        for seq in indexed_seqs[:cutoff]
        for end in range(len(seq) + 1)
        for start in range(end)
    }
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if tuple(seq[start:end]) in substrings
            ),
            default=0,
        )
        for seq in query_seqs
        for end in range(1, len(seq) + 1)
    ]
    index = FMIndex(
        np.concatenate(indexed_seqs), lengths_to_offsets(list(map(len, indexed_seqs)))
    )
    query_batch = np.concatenate(query_seqs), lengths_to_offsets(
        list(map(len, query_seqs))
    )
    assert (
        index.matching_statistics(
            *query_batch, np.full(len(query_seqs), cutoff)
        ).tolist()
        == expected
    )


def test_dedup_matches_brute_force_when_frequent_anchors_need_many_shards_and_rounds(
    spark, large_table_plans
):
    rng = random.Random(0)
    docs = [
        (doc_id, " ".join(rng.choices("aaabbc", k=rng.randrange(40))))
        for doc_id in rng.sample(range(999), 80)
    ]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]
    dedup_settings = SubstringDedupSettings(
        window=6, anchor_words=2, shard_passages=30, piece_passages=8
    )
    deduplicated_rows = collect_sorted_rows(
        remove_duplicate_substrings(create_documents_df(spark, docs), dedup_settings),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    actual = [
        (*fields, brute_force.sha256(text.strip()))
        for *fields, text in deduplicated_rows
    ]
    assert actual == list(brute_force.remove_repeated_passages(docs, window=6))


def test_removes_only_duplicate_span_and_distinguishes_docs_with_same_id(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b c d"),
            (2, "x\n\na  b\tc é\n"),
            (3, None),
            (4, "p q r s"),
            (4, "p q r t"),
        ],
    )
    deduplicated_df = remove_duplicate_substrings(
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))),
        SubstringDedupSettings(3, 2),
    )
    *unique_id_rows, first, second = collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "spans"
    )
    assert unique_id_rows == [
        (1, "a b c d", []),
        (2, "x\n\né\n", [{"start": 1, "end": 4}]),
        (3, None, []),
    ]
    assert (first[1], second[1]) in {("p q r s", "t"), ("p q r t", "s")}


def test_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError, match="must fit"):
        SubstringDedupSettings(window=4)
