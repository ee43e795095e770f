"""Compare the predefined plans with brute-force references on sample, edge-case and empty data."""

import pytest

from tallyweir.llm import plans, plans_sql
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import read_table_rows


def read_documents(data_dir):
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def removals(data_dir):
    rows_by_id = {
        row[0]: row
        for row in brute_force.remove_repeated_passages(set(read_documents(data_dir)))
    }
    return [rows_by_id[doc_id] for doc_id, _ in read_documents(data_dir)]


CASES = [
    (
        plans.repeated_passage_removal,
        "doc_id bigint,n_words bigint,n_removed bigint,kept_sha256 string",
        removals,
    ),
    (
        plans.personal_data_spans,
        "doc_id bigint,n_email bigint,n_ip bigint,n_card bigint,n_phone bigint,base_sha256 string",
        lambda data_dir: brute_force.detect_pii(read_documents(data_dir)),
    ),
    (
        plans.secret_spans,
        "doc_id bigint,n_assign bigint,n_access bigint,n_hex bigint,base_sha256 string",
        lambda data_dir: brute_force.detect_secrets(read_documents(data_dir)),
    ),
    (
        plans.benchmark_contamination,
        "doc_id bigint,n_words bigint,n_hit bigint,n_items bigint,items_sha256 string,contaminated boolean",
        lambda data_dir: brute_force.detect_contamination(
            read_documents(data_dir), read_table_rows(data_dir, "benchmark")
        ),
    ),
    (
        plans.nearest_embeddings,
        "query_id bigint,rank int,vec_id bigint,score bigint",
        lambda data_dir: brute_force.top_inner_products(
            read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
        ),
    ),
    (
        plans.simhash_groups,
        "doc_id bigint,fingerprint string,component_id bigint",
        lambda data_dir: brute_force.simhash_groups(read_documents(data_dir)),
    ),
    (
        plans.url_verdicts,
        "page_id bigint,host string,path string,rule string,verdict string",
        lambda data_dir: [
            (*row[:4], row[4] or "allow")
            for row in brute_force.apply_url_rules(
                read_table_rows(data_dir, "pages", "page_id", "url"), plans.URL_RULES
            )
        ],
    ),
]
SQL_BY_PLAN = {
    plans.repeated_passage_removal: plans_sql.REPEATED_PASSAGE_REMOVALS,
    plans.nearest_embeddings: plans_sql.HIGHEST_INNER_PRODUCTS,
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    ("run", "columns", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_matches_brute_force(spark, request, folder, run, columns, expected):
    data_dir = request.getfixturevalue(folder)
    if folder == "odd_corpus":
        request.getfixturevalue("large_table_plans")
    result_df = run(spark, data_dir)
    expected_dtypes = [tuple(column.split()) for column in columns.split(",")]
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    assert_rows_equal(
        result_df.select(result_df.columns[: len(expected_dtypes)]), expected(data_dir)
    )
    if run in SQL_BY_PLAN:
        assert_matches_sql(result_df, data_dir, SQL_BY_PLAN[run])
