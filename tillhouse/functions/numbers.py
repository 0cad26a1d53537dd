"""Numeric parsing, clamping and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite double, allowing an exponent and surrounding spaces. Values like '$3' or '2,50' become null."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def round_scaled(
    number: Column, places: int = 2, *, halves_to_even: bool = False
) -> Column:
    """Scale, round to the nearest integer and scale back. Ties round away from zero by default.

    Spark's built-in `round(x, 2)` uses a double's decimal string representation, so it rounds 1.005 up
    even though the stored value is below the midpoint.
    """
    scale = 10.0**places
    round_fn = F.rint if halves_to_even else F.round
    return round_fn(number * scale) / scale
