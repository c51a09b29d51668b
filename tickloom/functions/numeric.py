"""Price arithmetic helpers that map NaN, infinity and division by zero to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tickloom.functions.columns import as_column

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_positive(value: Column | str) -> Column:
    """Return whether a number is finite and positive, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def volume_or_zero(volume: Column | str = "volume") -> Column:
    """Replace null, non-finite and negative volumes with zero."""
    return when(is_positive(volume), as_column(volume)).otherwise(0.0)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent; return null for any other input."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percent change from ``old`` to ``new``."""
    return percent_of(as_column(new) - as_column(old), old)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a number to ``low..high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def squared(value: Column) -> Column:
    """Square a value using multiplication, which is several times faster than ``pow``."""
    return value * value
