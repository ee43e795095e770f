import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyweir.llm import neighbours
from tallyweir.llm.neighbours import VoronoiJoinSettings, quantize, top_inner_products
from tallyweir.llm.tables import SCHEMAS
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


def assert_matches_brute_force(spark, vectors, join_settings, query_stride=10):
    rows = list(enumerate(np.float32(vectors).tolist()))
    quantized_df = quantize(
        create_df(spark, rows, SCHEMAS["embeddings"]).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))
        )
    )
    result_df = top_inner_products(
        quantized_df.filter(col("vec_id") % query_stride == 0),
        quantized_df,
        plan=join_settings,
    )
    assert_rows_equal(result_df, brute_force.top_inner_products(rows, query_stride))


def test_search_on_clustered_data_is_exact_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows_scored = spark.sparkContext.accumulator(0)
    score_block = neighbours._score_block

    def score_block_spy(queries, block, *args):
        rows_scored.add(len(block))
        return score_block(queries, block, *args)

    monkeypatch.setattr(neighbours, "_score_block", score_block_spy)
    vectors = np.eye(12)[rng.integers(0, 12, 1500)] + rng.normal(0, 0.02, (1500, 12))
    assert_matches_brute_force(
        spark,
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        VoronoiJoinSettings(64, 15, 100),
    )
    assert 1500 <= rows_scored.value < 0.4 * 10 * 1500


@pytest.mark.parametrize("scale", [0.002, 300_000], ids=["ties", "beyond doubles"])
def test_search_is_exact_with_varying_norms_and_many_duplicate_vectors(
    spark, large_table_plans, scale
):
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1, 1, (400, 3)) * rng.uniform(0, 3, (400, 1)) * scale
    vectors[::3] = vectors[0]
    assert_matches_brute_force(spark, vectors, VoronoiJoinSettings(20, 7, 60))


def test_quantize_drops_vectors_whose_scores_could_overflow(spark):
    vectors_df = create_df(
        spark, [(1, [3e38]), (2, [-0.0001, 0.5])], SCHEMAS["embeddings"]
    )
    assert collect_sorted_rows(quantize(vectors_df)) == [(2, [-1, 512])]
