"""Numeric parsing, validation, rounding and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, shiftrightunsigned, when, xxhash64

# Spark's cast alone would also accept Java literals such as "5d" and "0x1p3".
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?|nan)\s*+\z"
)


def read_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a valid number."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The result is exact for every bigint."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts and round half up to two decimals; return null for a zero denominator.

    Integer arithmetic avoids floating-point rounding errors on exact ties such as 201 / 200.
    """
    hundredths = integer_divide(numerator * 200 + denominator, denominator * 2)
    return when(denominator > 0, hundredths / 100)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53
