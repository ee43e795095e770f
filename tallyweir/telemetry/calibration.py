"""Fit each location's Steinhart-Hart coefficients against a control thermometer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    lit,
    ln,
    sqrt,
    try_divide,
    when,
)

from tallyweir.functions.numbers import is_finite
from tallyweir.functions.thermistor import (
    DEFAULT_COEFFICIENTS,
    ZERO_CELSIUS,
    Coefficients,
    celsius,
    in_range,
)
from tallyweir.operators.lookup import lookup_join
from tallyweir.session import materialize
from tallyweir.telemetry.readings import with_resistance

MIN_DISTINCT_RESISTANCES = 10
# Below this fraction of independent variance, the cubic term is treated as collinear with the linear one.
_COLLINEARITY_TOLERANCE = 1e-11


def select_control_points(readings: DataFrame) -> DataFrame:
    """Return the in-range resistances that have a physically possible control temperature."""
    control_temp = col("reference_temp")
    labelled = readings.filter(
        col("location_id").isNotNull()
        & is_finite(control_temp)
        & (control_temp > -ZERO_CELSIUS)
    )
    valid = with_resistance(labelled).filter(in_range(col("resistance")))
    return valid.select("location_id", "resistance", control_temp.alias("control"))


def calibrate(readings: DataFrame) -> DataFrame:
    """Fit `a`, `b` and `c` per location, and report their `rmse` in Celsius and that of the default coefficients.

    The equation is linear in 1/kelvin, so least squares needs only means and covariances: all
    locations are fitted by one aggregation. Pass the result to `readings.with_temperature`.
    """
    points = materialize(select_control_points(readings))
    fitted = lookup_join(points, _fit_least_squares(points), ["location_id"], "inner")
    fitted_coefficients = Coefficients(*map(col, Coefficients._fields))
    scored = fitted.groupBy("location_id", *Coefficients._fields).agg(
        count("*").alias("n_points"),
        _rmse(DEFAULT_COEFFICIENTS).alias("default_rmse"),
        _rmse(fitted_coefficients).alias("rmse"),
    )
    return scored.select(
        "location_id", "n_points", "default_rmse", *Coefficients._fields, "rmse"
    )


def _rmse(coefficients: Coefficients) -> Column:
    return sqrt(
        avg(F.pow(celsius(col("resistance"), coefficients) - col("control"), 2))
    )


def _fit_least_squares(points: DataFrame) -> DataFrame:
    terms = points.withColumns(
        {
            "x": ln("resistance"),
            "z": F.pow(ln("resistance"), 3),
            "y": 1 / (col("control") + ZERO_CELSIUS),
        }
    )
    moments = terms.groupBy("location_id").agg(
        count_distinct("resistance").alias("n_distinct"),
        *[avg(term).alias(term) for term in "xzy"],
        *[covar_pop(*pair).alias(pair) for pair in ("xx", "xz", "zz", "xy", "zy")],
    )
    x, z, y, xx, xz, zz, xy, zy = map(
        col, ("x", "z", "y", "xx", "xz", "zz", "xy", "zy")
    )
    determinant = xx * zz - xz * xz
    c = when(
        determinant > _COLLINEARITY_TOLERANCE * xx * zz,
        (xx * zy - xz * xy) / determinant,
    ).otherwise(DEFAULT_COEFFICIENTS.c)
    b = coalesce(try_divide(xy - c * xz, xx), lit(DEFAULT_COEFFICIENTS.b))
    eligible_locations = moments.filter(col("n_distinct") >= MIN_DISTINCT_RESISTANCES)
    return eligible_locations.select(
        "location_id", (y - b * x - c * z).alias("a"), b.alias("b"), c.alias("c")
    )
