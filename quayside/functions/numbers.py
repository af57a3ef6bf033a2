"""Strict number parsing, and sums that are robust to NaN, infinities and summation order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_sum, when

# Distinct-count sketches use 2 ** 15 registers, for a standard error of about 0.6 percent.
SKETCH_BITS = 15

# Unlike a plain cast, these patterns reject type suffixes, hexadecimal and control characters.
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_FLOAT = (
    r"(?i)\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity) *+\z"
)


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit ASCII integer, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """Parse a signed ASCII decimal, `nan`, `inf` or `infinity`, ignoring surrounding spaces;
    null if invalid."""
    signed_nan = lit(
        math.nan
    )  # Signed NaN is the only valid input that the cast rejects
    return when(text.rlike(_FLOAT), coalesce(text.try_cast("double"), signed_nan))


def is_finite(value: Column | str) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf  # Spark orders NaN above infinity


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def finite_sum(col_name: str) -> Column:
    """Sum the column's finite values, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(col_name)), lit(0.0))


def rounded_sum(col_name: str, scale: int) -> Column:
    """Sum the column and round half-up, independent of summation order.

    Decimal arithmetic keeps the result deterministic when the sum falls on a rounding boundary.
    Amounts too large for that are summed as doubles instead.
    """
    decimal_sum = try_sum(col(col_name).try_cast("decimal(38,15)"))
    in_range = F.max(F.abs(col_name)) < 1e15
    return coalesce(
        when(in_range, F.round(decimal_sum, scale).cast("double")),
        F.round(F.sum(col_name), scale),
    )
