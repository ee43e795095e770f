from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyweir.llm.tables import read_corpus_table
from tallyweir.session import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    PROFANE_WORDS,
    decode_stored_texts,
    read_table_rows,
)


def test_stages_handle_edge_cases_and_preserve_schema(spark, odd_corpus, vocabulary):
    docs_df = read_corpus_table(spark, odd_corpus, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(7))
    )
    *transform_stages, (_, write_shards) = corpus_pipeline.STAGES
    snapshots = [Counter(map(tuple, docs_df.collect()))]
    for _, stage in transform_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == input_dtypes
        snapshots.append(Counter(map(tuple, docs_df.collect())))
    raw, filtered, deduplicated, decontaminated, mixed = snapshots

    assert filtered == Counter(
        row
        for row in raw.elements()
        if not set(PROFANE_WORDS) & set(brute_force.split_words(row[1]))
    )
    canonical_ids = {
        component_id
        for _, _, component_id in brute_force.simhash_groups(
            [row[:2] for row in filtered]
        )
    }
    assert deduplicated == Counter(
        row for row in filtered if row[0] in canonical_ids
    ) and len(deduplicated) < len(filtered)
    contamination_results = brute_force.detect_contamination(
        [row[:2] for row in deduplicated], read_table_rows(odd_corpus, "benchmark")
    )
    assert decontaminated == Counter(
        row
        for row, result in zip(deduplicated, contamination_results)
        if not result[-1]
    ) and len(decontaminated) < len(deduplicated)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    shard_dir = write_shards(spark, docs_df, odd_corpus).first().folder
    assert Counter(decode_stored_texts(shard_dir, vocabulary)) == Counter(
        row[1] or "" for row in mixed.elements()
    )


@pytest.mark.usefixtures("vocabulary")
def test_empty_tables_pass_through_all_stages(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
