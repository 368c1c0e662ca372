"""Arithmetic that behaves the same whether or not the session runs in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def float_divide(numerator: Column, denominator: Column) -> Column:
    """Divide with floating-point semantics: 0/0 is NaN and any other number divided by 0 is signed infinity."""
    return F.when(denominator == 0, numerator * math.inf).otherwise(
        numerator / denominator
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide by a positive integer using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_divide(value: Column, divisor: int) -> Column:
    """Divide by a positive integer using exact integer arithmetic, rounding towards positive infinity."""
    return floor_divide(value + (divisor - 1), divisor)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if invalid. Unlike a cast, this rejects 'NaN' and '1f'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
