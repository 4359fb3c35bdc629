"""Exact sums and means of two-decimal measures, and null-on-error numeric parsing.

Money, distances and weather readings arrive as doubles with two decimals. A plain floating-point
sum depends on row order, so a mean that falls exactly on a half cent can round either way. Values
are therefore scaled to whole hundredths before aggregation. Integer-valued doubles sum exactly up
to 2**53 (ninety trillion dollars) at the speed of primitive sums, and an extreme value loses
precision instead of failing the job with an overflow.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_hundredths(value: Column | str) -> Column:
    """Multiply by 100. Two-decimal values become exact whole numbers; others are not rounded."""
    value = _to_column(value)
    rounded = F.rint(value * 100)
    return F.when(rounded / 100 == value, rounded).otherwise(value * 100)


def round_from_hundredths(amount_in_hundredths: Column | str) -> Column:
    """Convert hundredths back to units with two decimals, rounding half away from zero."""
    return F.round(amount_in_hundredths) / 100


def exact_sum(value: Column | str) -> Column:
    """Compute an order-independent sum, falling back to a plain sum on overflow."""
    return F.coalesce(finite(F.sum(to_hundredths(value)) / 100), F.sum(value))


def exact_mean(value: Column | str) -> Column:
    """Compute an unrounded, order-independent mean, falling back to a plain mean on overflow."""
    return F.coalesce(finite(F.avg(to_hundredths(value)) / 100), F.avg(value))


def rounded_sum(value: Column | str) -> Column:
    """Compute the exact sum, rounded to two decimal places."""
    return round_from_hundredths(F.sum(to_hundredths(value)))


def rounded_mean(value: Column | str) -> Column:
    """Compute the exact mean, rounded to two decimal places."""
    return round_from_hundredths(F.avg(to_hundredths(value)))


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or total with zero."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.when(~F.isnan(value), _to_column(value))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, _to_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string to a finite double, or null if invalid.

    A sign, an exponent and surrounding spaces are allowed. A plain cast would also accept ``NaN``,
    ``12d`` and hexadecimal notation.
    """
    text = _to_column(text).cast("string")
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
