import random
from collections import Counter

from tallyweir.llm.decontamination import build_index, contamination, find_phrases
from tallyweir.session import materialize
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpus import create_documents_df


def test_build_index_keeps_posting_lists_contiguous_without_python_udfs_or_shuffle(
    spark,
):
    index_df = build_index(
        create_documents_df(spark, [(1, "b A, b!"), (2, "Éa a")]).coalesce(1)
    )
    assert not any(
        node in get_physical_plan(index_df) for node in ("Python", "Arrow", "Exchange")
    )
    postings = [
        ("b", 1, 0),
        ("a", 1, 1),
        ("b", 1, 2),
        ("", 1, 3),
        ("Éa", 2, 0),
        ("a", 2, 1),
        ("", 2, 2),
    ]
    assert_rows_equal(index_df.drop("text_hash"), postings)
    terms = [row.term for row in index_df.collect()]
    assert terms == sorted(terms, key=terms.index)


def test_exact_and_proximity_search_match_brute_force(spark):
    rng, slop = random.Random(0), 2
    docs = [
        rng.choices("abcdefgh", [20, 12, 8, 5, 3, 2, 2, 1], k=rng.randrange(150))
        for _ in range(25)
    ]
    phrases = {tuple(rng.choices("abcdefghz", k=rng.randint(1, 5))) for _ in range(40)}
    term_counts, expected = Counter(term for words in docs for term in words), []
    for phrase in phrases:
        anchor = min(range(len(phrase)), key=lambda offset: term_counts[phrase[offset]])
        for doc_id, words in enumerate(docs):
            positions = {
                term: [pos for pos, word in enumerate(words) if word == term]
                for term in phrase
            }
            for start in (pos - anchor for pos in positions[phrase[anchor]]):
                distances = [
                    min((abs(pos - start - k) for pos in positions[term]), default=99)
                    for k, term in enumerate(phrase)
                ]
                expected += [(doc_id, " ".join(phrase), start, max(distances))] * (
                    max(distances) <= slop
                )
    index_df = materialize(
        build_index(create_documents_df(spark, enumerate(map(" ".join, docs))))
    )
    matches_df = find_phrases(
        index_df, create_df(spark, zip(map(" ".join, phrases)), "phrase string"), slop
    )
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert_rows_equal(
        matches_df.select("doc.doc_id", "phrase", "start", "distance"), expected
    )


def test_inserted_word_is_near_match_and_docs_with_same_id_are_matched_separately(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [(1, "x a b c d"), (2, "a b very c d"), (3, "a b x x x x x"), (3, "y y c d")],
    )
    result_df = contamination(
        docs_df,
        create_df(spark, [("q", "a b c d")], "item_id string, text string"),
        slop=1,
    )
    expected = [(1, 4, ["q"], []), (2, 0, [], ["q"]), (3, 0, [], []), (3, 0, [], [])]
    assert_rows_equal(
        result_df.select("doc.doc_id", "n_hit", "items", "near_items"), expected
    )
