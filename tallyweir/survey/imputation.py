"""Impute years of professional coding, so that responses with a non-numeric answer need not be dropped.

The model is piecewise linear in years of coding, with a regularized correction per education level.
Given the shared weights, each correction has a closed form, so the corrections are eliminated on the
executors and only fixed-size aggregates are collected, regardless of the number of levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweir.operators.lookup import LookupTable
from tallyweir.session import materialize, ship_package
from tallyweir.sources.tables import empty_table

MIN_LABELLED_ROWS = 20
NUM_FOLDS = 40
# The slope may change when schooling ends and at the highest number of years that the survey offers.
KNOTS = (8, 50)
# Each fold has one row with the shared `weights`, and one row per level with its `correction`.
MODEL_SCHEMA = "seed bigint, fold int, weights array<double>, low double, high double, ed_level string, correction double"

_NUM_FEATURES = 2 + len(KNOTS)
_SCHOOLING_FEATURE_INDEX = 2
_RIDGE_PENALTIES = 10.0 ** np.arange(0, 13)
_LEVELS_PER_CHUNK = 1000


def _select_examples(processed: DataFrame) -> DataFrame:
    columns = ("response_id", "years_code", "years_code_pro", "ed_level")
    return processed.filter(col("years_code").isNotNull()).select(*columns).distinct()


def _build_features() -> list[Column]:
    years = col("years_code").cast("double")
    return [
        lit(1.0),
        years,
        *[greatest(lit(0.0), least(years, lit(float(knot)))) for knot in KNOTS],
    ]


def _assign_fold(seed: int) -> Column:
    """Hash labelled rows into folds; unlabelled rows get `NUM_FOLDS`, the model trained on all folds."""
    fold = pmod(xxhash64(lit(seed).cast("bigint"), "response_id"), lit(NUM_FOLDS))
    return (
        when(col("years_code_pro").isNotNull(), fold).otherwise(NUM_FOLDS).cast("int")
    )


def train(processed: DataFrame, seed: int = 0) -> DataFrame:
    """Fit the model and return it as a table to store and pass to `predict`; empty if too few rows are labelled."""
    spark = processed.sparkSession
    ship_package(spark)
    label = col("years_code_pro").cast("double")
    products = [
        F.sum(left * right)
        for left in [*_build_features(), label]
        for right in [*_build_features(), label]
    ]
    labelled = (
        _select_examples(processed)
        .dropna(subset="years_code_pro")
        .groupBy("ed_level", _assign_fold(seed).alias("fold"))
    )
    bounds = [F.min(label).alias("low"), F.max(label).alias("high")]
    level_fold_stats = materialize(
        labelled.agg(array(*products).alias("sums"), *bounds)
    )
    total_sums = array(
        *[F.sum(col("sums")[index]) for index in range(len(products))]
    ).alias("sums")
    fold_stats = (
        level_fold_stats.groupBy("fold")
        .agg(total_sums, F.min("low"), F.max("high"))
        .collect()
    )
    moments = np.zeros((NUM_FOLDS + 1, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for row in fold_stats:
        moments[row.fold].flat = row.sums
    if moments[:, 0, 0].sum() < MIN_LABELLED_ROWS:
        return empty_table(spark, MODEL_SCHEMA)

    schooling_sums = F.slice(
        "sums", _SCHOOLING_FEATURE_INDEX * (_NUM_FEATURES + 1) + 1, _NUM_FEATURES + 1
    ).alias("sums")
    levels = level_fold_stats.groupBy("ed_level").agg(
        collect_list(struct("fold", schooling_sums)).alias("folds")
    )
    schur_terms = (
        levels.mapInArrow(_compute_schur_terms, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    schur_terms = (
        schur_terms.sort_by("place")[1]
        .to_numpy()
        .reshape(NUM_FOLDS + 1, len(_RIDGE_PENALTIES), -1)
    )
    penalties, weights = map(
        np.array, zip(*map(_fit_ridge, moments.sum(axis=0) - moments, schur_terms))
    )

    label_bounds = [
        [bound for row in fold_stats if row.fold != fold for bound in row[-2:]] or [0.0]
        for fold in range(NUM_FOLDS + 1)
    ]
    shared_params = {
        "seed": [seed] * len(label_bounds),
        "fold": np.arange(len(label_bounds), dtype=np.int32),
        "weights": weights.tolist(),
        "low": list(map(min, label_bounds)),
        "high": list(map(max, label_bounds)),
    }
    corrections = levels.mapInArrow(
        lambda batches: _compute_level_corrections(batches, penalties, weights),
        "fold int, ed_level string, correction double",
    )
    return spark.createDataFrame(pa.table(shared_params)).unionByName(
        corrections, allowMissingColumns=True
    )


def _iter_out_of_fold_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield level names and out-of-fold sums of schooling times each feature and the label, shaped (level, fold, term)."""
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(_LEVELS_PER_CHUNK)
    ):
        fold_stats = batch["folds"].flatten()
        sums = np.zeros((len(batch), NUM_FOLDS + 1, _NUM_FEATURES + 1))
        level = np.repeat(np.arange(len(batch)), batch["folds"].value_lengths())
        sums[level, fold_stats.field("fold")] = (
            fold_stats.field("sums").flatten().to_numpy().reshape(len(fold_stats), -1)
        )
        yield batch["ed_level"], sums.sum(axis=1, keepdims=True) - sums


def _compute_schur_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Schur complement terms that eliminate level corrections from the normal equations, per fold and penalty."""
    for _, sums in _iter_out_of_fold_sums(batches):
        shrinkage = 1 / (sums[:, :, _SCHOOLING_FEATURE_INDEX, None] + _RIDGE_PENALTIES)
        outer_products = [
            np.einsum("lfp,lfi,lfj->fpij", shrinkage**power, sums, sums)
            for power in (1, 2)
        ]
        effective_dof = np.einsum(
            "lfp,lf->fp", shrinkage, sums[:, :, _SCHOOLING_FEATURE_INDEX]
        )
        values = np.concatenate(
            [
                term.reshape(*effective_dof.shape, -1)
                for term in (*outer_products, effective_dof)
            ],
            axis=2,
        ).ravel()
        yield pa.record_batch({"place": np.arange(len(values)), "value": values})


def _fit_ridge(moments: np.ndarray, shares: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit ridge regression for one fold and return the selected penalty and the shared weights.

    The intercept and slope are never penalized. Generalized cross-validation selects the penalty on the
    knot terms and the corrections, so with few rows the model falls back to simple linear regression.
    """

    def solve(
        penalty: float, schur_terms: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        first_order, second_order = schur_terms[:-1].reshape(2, *moments.shape)
        reduced = moments - first_order
        penalized = reduced[:-1, :-1] + np.diag([0.0, 0.0] + [penalty] * len(KNOTS))
        scale = np.outer(*[1 / np.sqrt(np.maximum(np.diag(penalized), 1))] * 2)
        inverse = np.linalg.pinv(penalized * scale, hermitian=True) * scale
        weights = inverse @ reduced[:-1, -1]
        rss_matrix = reduced - penalty * second_order
        residual_coefs = np.append(-weights, 1)
        effective_dof = schur_terms[-1] + np.trace(inverse @ rss_matrix[:-1, :-1])
        # Counting each parameter twice offsets the method's tendency to overfit small samples.
        return (
            residual_coefs
            @ rss_matrix
            @ residual_coefs
            / max(moments[0, 0] - 2 * effective_dof, 1) ** 2,
            penalty,
            weights,
        )

    return min(map(solve, _RIDGE_PENALTIES, shares), key=lambda fit: fit[0])[1:]


def _compute_level_corrections(
    batches: Iterator[pa.RecordBatch], penalties: np.ndarray, weights: np.ndarray
):
    for level_names, sums in _iter_out_of_fold_sums(batches):
        corrections = (sums[:, :, -1] - (sums[:, :, :-1] * weights).sum(axis=2)) / (
            sums[:, :, _SCHOOLING_FEATURE_INDEX] + penalties
        )
        level, fold = np.indices(corrections.shape, np.int32).reshape(2, -1)
        yield pa.record_batch(
            {
                "fold": fold,
                "ed_level": level_names.take(level),
                "correction": corrections.ravel(),
            }
        )


def predict(processed: DataFrame, model: DataFrame) -> DataFrame:
    """Return `predicted` for every response with `years_code`; labelled rows get out-of-fold predictions."""
    shared_params = model.dropna(subset="weights").drop("ed_level", "correction")
    level = struct("ed_level").alias("level")
    corrections = model.dropna(subset="correction").select("fold", level, "correction")
    examples = _select_examples(processed).select(
        "*",
        level,
        _assign_fold(shared_params.agg(F.max("seed")).first()[0] or 0).alias("fold"),
    )
    examples = LookupTable(shared_params, ["fold"], stored=True).join(examples)
    examples = LookupTable(corrections, ["fold", "level"], stored=True).join(examples)
    estimate = sum(
        col("weights")[index] * feature
        for index, feature in enumerate(_build_features())
    )
    estimate += zeroifnull("correction") * _build_features()[_SCHOOLING_FEATURE_INDEX]
    # Clip to the training label range so that an outlier in years of coding cannot give an extreme prediction.
    return examples.select(
        "response_id",
        "years_code_pro",
        least(greatest(estimate, "low"), "high").alias("predicted"),
    )
