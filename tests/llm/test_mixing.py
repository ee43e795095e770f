import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyweir.llm import plans
from tallyweir.llm.mixing import MixtureSettings, mix_sources, plan_mix
from tallyweir.session import settings
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, read_table_rows


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_sampling_rates_meet_targets_and_copy_counts_stay_within_rounding_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    docs = [
        (doc_id, len(brute_force.split_words(text)), source)
        for doc_id, text, source in rows
    ]
    for _, size, source in docs:
        sizes[source] += size
    mix_rows = plans.source_mix(spark, data_dir).collect()
    targets = brute_force.compute_mix_targets(sizes)
    assert Counter((row.doc_id, row.size, row.source) for row in mix_rows) == Counter(
        docs
    )
    for row in mix_rows:
        rows_by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            and row.taken == row.copies * row.size
        )
    for source, rows in rows_by_source.items():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source], rel=1e-4
        )
        tolerance = (
            0.02 * targets[source]
            if folder == "sample_dir"
            else max(row.size for row in rows) / 2 + 1
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= tolerance
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_shortfall_from_capped_sources_is_redistributed():
    mixture = MixtureSettings({"tiny": 10, "small": 2, "large": 1, "empty": 4})
    sizes = {"tiny": 1, "small": 10, "large": 79, "empty": 0, "unwanted": 10}
    assert mixture.targets(list(sizes), np.array(list(sizes.values()))).tolist() == [
        3,
        30,
        67,
        0,
        0,
    ]


def test_mix_is_independent_of_partitioning_and_zero_tilt_gives_uniform_rates_per_source(
    spark,
):
    rows = [(i, "w " * (1 + i % 4), "en", "ab"[i % 5 == 0]) for i in range(300)]
    mixture = MixtureSettings({"a": 1, "b": 1}, length_tilt=0)
    baseline = collect_sorted_rows(
        plan_mix(create_documents_df(spark, rows), mixture),
        "doc.doc_id",
        "rate",
        "copies",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                plan_mix(create_documents_df(spark, rows[::-1]), mixture),
                "doc.doc_id",
                "rate",
                "copies",
            )
            == baseline
        )
    assert sorted({rate for _, rate, _ in baseline}) == pytest.approx([0.625, 2.5])


def test_duplicate_rows_are_downsampled_to_target(spark, large_table_plans):
    rows = [(1, "w w", "en", "flood")] * 90 + [
        (2 + i, "w w", "en", "rest") for i in range(30)
    ]
    rows.append((0, "", "en", "unwanted"))
    mixed_df = mix_sources(
        create_documents_df(spark, rows), MixtureSettings({"flood": 1, "rest": 2})
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("flood", 40),
        ("rest", 80),
    ]
