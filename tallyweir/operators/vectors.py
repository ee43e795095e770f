"""Vector pooling across rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, posexplode

from tallyweir.functions.numbers import nan_to_null


def mean_pool(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """Return the element-wise `mean` and `n_values` of each group, one row per zero-based `position`.

    Vectors may differ in length; null and NaN elements are skipped. Each task shuffles only one
    partial sum per group and position, so groups can be of any size.
    """
    elements_df = df.select(*keys, posexplode(vector_col).alias("position", "element"))
    value = nan_to_null(col("element").cast("double"))
    return elements_df.groupBy(*keys, "position").agg(
        count(value).alias("n_values"), avg(value).alias("mean")
    )
