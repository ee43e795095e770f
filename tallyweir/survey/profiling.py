"""Profiles of the raw table's string columns, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from tallyweir.functions.sketches import distinct_sketch, merge_salt
from tallyweir.functions.text import null_if_in
from tallyweir.survey.schema import MISSING_MARKERS


def _get_string_columns(raw: DataFrame) -> list[str]:
    return [name for name, dtype in raw.dtypes if dtype == "string"]


def profile_missing_values(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the null, empty, `NA` and present values in each string column, grouped by `keys`."""
    cell = col("cell")
    return (
        raw.unpivot(
            list(keys), _get_string_columns(raw.drop(*keys)), "column_name", "cell"
        )
        .groupBy(*keys, "column_name")
        .agg(
            count_if(cell.isNull()).alias("n_null"),
            count_if(cell == "").alias("n_empty"),
            count_if(cell == "NA").alias("n_na"),
            count(null_if_in(cell, MISSING_MARKERS)).alias("n_present"),
        )
    )


def estimate_cardinalities(raw: DataFrame) -> DataFrame:
    """Return `n_values` and `approx_distinct` per string column; low-cardinality columns are dimension candidates."""
    partial_aggs, profiles = [], []
    for index, name in enumerate(_get_string_columns(raw)):
        value = null_if_in(col(name), MISSING_MARKERS)
        partial_aggs += [
            count(value).alias(f"n_{index}"),
            distinct_sketch(value).alias(f"sketch_{index}"),
        ]
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                coalesce(F.sum(f"n_{index}"), lit(0)).alias("n_values"),
                hll_sketch_estimate(hll_union_agg(f"sketch_{index}")).alias(
                    "approx_distinct"
                ),
            )
        )
    partial_sketches = raw.groupBy(merge_salt()).agg(*partial_aggs)
    return partial_sketches.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )
