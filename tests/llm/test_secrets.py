"""Tests for secret detection. All credentials are synthetic."""

import math
import random
import string
from collections import Counter

from pyspark.sql.functions import col, lit

from tallyweir.llm.secrets import ALLOWLIST_PATTERNS, find_secrets, peak_entropy
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_documents_df

RANDOM_STRINGS = [
    "9F3C07A1E5D2B8460CAF",
    "Q7ZK2M9XW4TB8NJ5VRDH",
    "gh_x9Tq2LmZ8vB4nR7sKw1YdE6uJ",
    "z" * 50 + "Hq7/Lm2+Zx9Bv4Nr8Ks1Wd",
]


def detect_secrets(spark, text, **options):
    [(_, spans)] = find_secrets(
        create_documents_df(spark, [(1, text)]), **options
    ).collect()
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_peak_entropy_matches_max_sliding_window_entropy(spark):
    def compute_entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    values = [
        "".join(rng.choices(string.hexdigits[: 1 + size % 22], k=size))
        for size in range(1, 60)
    ]
    result_df = create_df(spark, zip(values), "value string").select(
        "*", peak_entropy(col("value"), string.hexdigits, 8)
    )
    expected = [
        max(
            (compute_entropy(value[i : i + 8]) for i in range(len(value) - 7)),
            default=0,
        )
        for value in values
    ]
    assert_rows_equal(result_df, zip(values, expected))


def test_detects_high_entropy_strings_in_each_charset_without_false_positives(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "quickBrownFoxJumpsOverLazyDog",
        "MAXIMUM_BLOCK_WEIGHT_PER_QUERY",
    ]
    non_secrets += [
        "123e4567-e89b-12d3-a456-426614174000",
        "x9Tq2LmZ8vB4nR7sEXAMPLE",
        "A1" * 30,
        "31415926535897932384",
    ]
    text = " \U0001f600 ".join([*non_secrets, *RANDOM_STRINGS])
    assert detect_secrets(spark, text) == [
        ("entropy", value) for value in RANDOM_STRINGS
    ]


def test_allowlist_suppresses_entropy_matches_but_not_known_patterns(spark):
    text = f"{RANDOM_STRINGS[1]} token={RANDOM_STRINGS[2]}"
    assert detect_secrets(spark, text, allowed=[*ALLOWLIST_PATTERNS, "^gh_"]) == [
        ("entropy", RANDOM_STRINGS[1]),
        ("assign", text[21:]),
    ]


def test_span_offsets_are_correct_for_thousands_of_matches_in_one_text(spark):
    values = [f"passwd:{'é' * (i % 2)}{i:06d}" for i in range(6000)]
    assert detect_secrets(spark, " ".join(values)) == [
        ("assign", value) for value in values[0::2]
    ]


def test_find_secrets_uses_no_python_udfs_or_shuffle(spark):
    docs_df = spark.range(3).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    plan = get_physical_plan(
        find_secrets(
            docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0)))
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
