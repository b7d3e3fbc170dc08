"""Percentage calculation and formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    nvl2,
    regexp_replace,
    try_divide,
)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded, uncapped percentage, or null if ``denominator`` is 0.

    Divide before multiplying: the reverse order changes the last digit, which reports print.
    """
    return try_divide(numerator, denominator) * 100


def format_percentage(value: Column | str) -> Column:
    """Format a percentage with all significant digits, as in ``50.0%``; null becomes ``nan%``.

    Casting to string would use scientific notation for very small and very large values.
    """
    digits = regexp_replace(format_string("%.40f", value), r"(?<=\d)0+$", "")
    return concat(nvl2(value, digits, lit("nan")), lit("%"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor))
