import gzip
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyweir.plans import survey
from tallyweir.sources.tables import read_table
from tallyweir.survey import imputation, normalize, profiling
from tallyweir.survey.schema import ANSWER_COLUMNS
from tests.helpers import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    collect_sql_rows,
)


def write_raw_file(tmp_path, name, *lines):
    path = tmp_path / "raw files" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return str(tmp_path / "raw files")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_normalization_round_trips_complete_responses(spark, request, tmp_path, folder):
    processed_df = read_table(
        spark, request.getfixturevalue(folder), "survey_processed"
    )
    tables = normalize.write_normalized(processed_df.repartition(3), str(tmp_path))
    current_version_dir = tmp_path / (tmp_path / "_current").read_text().strip()
    assert {path.name for path in current_version_dir.iterdir() if path.is_dir()} == {
        "answers",
        "countries",
        "lang",
        "db",
        "lah",
        "law",
        "dah",
        "daw",
    }
    expected = [
        (
            *row[:4],
            *[sorted(item for item in items if item is not None) for items in row[4:]],
        )
        for row in collect_sorted_rows(processed_df, *ANSWER_COLUMNS)
        if None not in row
    ]
    assert_rows_equal(normalize.denormalize(tables), expected)


def test_normalize_assigns_unique_answer_ids_and_name_ordered_dimension_ids(
    spark, odd_dir
):
    complete_rows = [
        row
        for row in collect_sorted_rows(
            read_table(spark, odd_dir, "survey_processed"), *ANSWER_COLUMNS
        )
        if None not in row
    ]
    countries = sorted({row[2] for row in complete_rows})
    dimension_values = {
        column_index: sorted(
            {
                item
                for row in complete_rows
                for item in row[column_index] + row[column_index + 2]
            }
            - {None}
        )
        for column_index in (4, 5)
    }

    def get_dimension_ids(row, column_index):
        return sorted(
            dimension_values[4 + column_index % 2].index(item) + 1
            for item in row[column_index]
            if item is not None
        )

    answers_df = survey.survey_normalize(spark, odd_dir)
    assert answers_df.select("answer_id").distinct().count() == len(complete_rows)
    expected = [
        (
            *row[:2],
            countries.index(row[2]) + 1,
            row[3],
            *[get_dimension_ids(row, column_index) for column_index in (4, 6, 5, 7)],
        )
        for row in complete_rows
    ]
    assert_rows_equal(answers_df.drop("answer_id"), expected)


def test_id_store_keeps_ids_stable_when_new_name_sorts_first(spark, tmp_path):
    responses = [
        (index, 1, 1, name, "E", [name], [], [], [])
        for index, name in enumerate(["m", "a"])
    ]
    for n_loaded in (1, 2):
        processed_df = create_df(spark, responses[:n_loaded], "survey_processed")
        tables = normalize.normalize(processed_df, id_store=str(tmp_path))
    assert (
        collect_sorted_rows(tables["lang"])
        == collect_sorted_rows(tables["countries"])
        == [(1, "m"), (2, "a")]
    )
    assert_rows_equal(normalize.denormalize(tables), [row[1:] for row in responses])


def test_preview_returns_ten_source_rows_per_table(spark, odd_dir):
    columns = "response_id, country, ed_level"
    source_rows = collect_sql_rows(
        odd_dir,
        f"SELECT 'raw', {columns} FROM survey_responses UNION ALL SELECT 'processed', {columns} FROM survey_processed",
    )
    preview_rows = collect_sorted_rows(survey.survey_sql_preview(spark, odd_dir))
    assert Counter(row[0] for row in preview_rows) == {
        "raw": 10,
        "processed": 10,
    } and Counter(preview_rows) <= Counter(source_rows)


def test_cardinality_estimates_are_within_tolerance_and_zero_for_empty_columns(spark):
    raw_df = spark.range(200_000).select(
        col("id").cast("string").alias("unique"),
        lit(" ").alias("constant"),
        lit("NA").alias("missing"),
    )
    constant, missing, unique = collect_sorted_rows(
        profiling.estimate_cardinalities(raw_df)
    )
    assert (constant, missing) == (("constant", 200_000, 1), ("missing", 0, 0))
    assert unique == ("unique", 200_000, pytest.approx(200_000, rel=0.03))
    assert_rows_equal(
        profiling.estimate_cardinalities(raw_df.filter("missing = ''")),
        [(name, 0, 0) for name in raw_df.columns],
    )


def test_cardinality_approx_estimates_every_raw_column(spark, sample_dir):
    estimates = collect_sorted_rows(survey.survey_cardinality_approx(spark, sample_dir))
    assert len(estimates) == 16
    for name, n_values, estimate in estimates:
        counts_sql = f"SELECT count(*), count(DISTINCT {name}) FROM survey_responses WHERE {name} NOT IN ('', 'NA')"
        assert [(n_values, pytest.approx(estimate, rel=0.03))] == collect_sql_rows(
            sample_dir, counts_sql
        )


def held_out_error_ratio(processed_df, predictions_df):
    """Return the ratio of the prediction RMSE to that of a linear baseline fitted to all labelled rows."""
    joined_df = predictions_df.join(
        processed_df.select("response_id", "years_code").distinct(), "response_id"
    ).dropna()
    years, label, predicted = np.array(
        collect_sorted_rows(joined_df, "years_code", "years_code_pro", "predicted")
    ).T
    return np.linalg.norm(predicted - label) / np.linalg.norm(
        np.polyval(np.polyfit(years, label, 1), years) - label
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_imputation_outperforms_linear_baseline_on_held_out_rows(
    spark, data_root, size
):
    data_dir = str(Path(data_root) / size)
    predictions_df = survey.professional_years_imputation(spark, data_dir)
    assert (
        held_out_error_ratio(
            read_table(spark, data_dir, "survey_processed"), predictions_df
        )
        < 1
    )


def test_predictions_have_no_label_leakage(spark):
    rng = random.Random(0)
    rows = [
        (
            index,
            index % 40,
            index % 40 // 2 + rng.randrange(4),
            "X",
            rng.choice(["E", "F", None]),
        )
        for index in range(1, 200)
    ]

    def train_and_predict(first_row_label):
        processed_df = create_df(
            spark,
            [(0, 10, first_row_label, "X", "E")] * 2
            + rows
            + [(200, 2**31 - 1, None), (201, None, 1)],
            "survey_processed",
        )
        return dict(
            collect_sorted_rows(
                imputation.predict(processed_df, imputation.train(processed_df)),
                "response_id",
                "predicted",
            )
        )

    baseline = train_and_predict(5)
    with_outlier = train_and_predict(5000)
    assert baseline[0] == with_outlier[0] and baseline[1] != with_outlier[1]
    assert set(baseline) == set(range(201)) and 0 <= baseline[200] <= 25


def test_imputation_learns_offset_per_education_level(spark):
    def make_response(index):
        level, years = index % 30, 10 + index // 30 % 30
        return (
            index,
            years,
            years - level % 7 if index >= 30 else None,
            "X",
            f"level {level}",
        )

    processed_df = create_df(spark, map(make_response, range(3000)), "survey_processed")
    imputed_df = imputation.predict(
        processed_df, imputation.train(processed_df)
    ).filter("response_id < 30")
    assert_rows_equal(
        imputed_df.drop("years_code_pro"),
        [(level, 10 - level % 7) for level in range(30)],
        tolerance=0.01,
    )


def test_predictions_are_null_with_too_few_labels(spark):
    processed_df = create_df(
        spark, [(index, index, index) for index in range(19)] * 2, "survey_processed"
    )
    assert (
        collect_sorted_rows(
            imputation.predict(processed_df, imputation.train(processed_df)),
            "predicted",
        )
        == [(None,)] * 19
    )
