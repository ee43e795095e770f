"""Convert thermistor resistance to temperature and classify its status."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, ln, try_divide, when

ZERO_CELSIUS = 273.15

# Inclusive resistance range of a healthy sensor, in ohms.
MIN_RESISTANCE = 1.0
MAX_RESISTANCE = 20000.0

# (status, exclusive upper bound in Celsius) pairs. Temperatures at or above the last bound are critical.
STATUS_BANDS = (
    ("TEMPERATURE_TOO_LOW", 20.0),
    ("OK", 100.0),
    ("TEMPERATURE_TOO_HIGH", 250.0),
)
CRITICAL = "TEMPERATURE_CRITICAL"


class Coefficients(NamedTuple):
    """Steinhart-Hart coefficients: 1/kelvin = a + b ln(R) + c ln(R)^3."""

    a: float | Column
    b: float | Column
    c: float | Column


# Steinhart-Hart coefficients of the common 10 kilo-ohm NTC thermistor.
DEFAULT_COEFFICIENTS = Coefficients(a=0.001129148, b=0.000234125, c=0.0000000876741)


def in_range(resistance: Column) -> Column:
    """Return whether the resistance is within the valid sensor range. False for NaN."""
    return (resistance >= MIN_RESISTANCE) & (resistance <= MAX_RESISTANCE)


def inverse_kelvin(
    resistance: Column, coefficients: Coefficients = DEFAULT_COEFFICIENTS
) -> Column:
    log_r = ln(resistance)
    return (
        coefficients.a
        + coefficients.b * log_r
        + coefficients.c * (log_r * log_r * log_r)
    )


def celsius(
    resistance: Column, coefficients: Coefficients = DEFAULT_COEFFICIENTS
) -> Column:
    return try_divide(lit(1.0), inverse_kelvin(resistance, coefficients)) - ZERO_CELSIUS


def status_of(temperature: Column) -> Column:
    """Return the status for an unrounded temperature, or null if the temperature is missing."""
    bands = [
        when(temperature < upper_bound, status) for status, upper_bound in STATUS_BANDS
    ]
    return coalesce(*bands, when(temperature <= float("inf"), CRITICAL))
