"""Locale-independent number formatting for reports, using half-even rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, format_number, lit, rint, when

from ledgerloom.functions.scores import SCORE_TOLERANCE


def format_rupees(amount: Column) -> Column:
    """Format a decimal as ``Rs -1,234,567.80``."""
    return concat(lit("Rs "), format_number(bround(amount, 2), 2))


def format_whole_rupees(amount: Column) -> Column:
    """Format a decimal as ``1,234``."""
    return format_number(bround(amount, 0), 0)


def format_percentage(part: Column, whole: Column) -> Column:
    """Format ``part / whole`` as a percentage such as ``12.2%``.

    A negative value keeps its sign even if it rounds to zero. A ``whole`` of 0 gives ``0.0%``.
    """
    tenths = when(whole > 0, _round_quotient(F.abs(part) * 1000, whole)).otherwise(0)
    sign = when((part < 0) & (whole > 0), "-").otherwise("")
    return concat(sign, (tenths * Decimal("0.1")).cast("string"), lit("%"))


def score(value: Column) -> Column:
    """Format a score as ``-2.35``. Values within floating-point error of a midpoint round as ties."""
    nearest_half = rint(value * 200) / 200
    snapped = when(
        F.abs(value - nearest_half) <= SCORE_TOLERANCE, nearest_half
    ).otherwise(value)
    return bround(snapped.cast("decimal(30, 12)"), 2).cast("string")


def _round_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two positive decimals and round half-even to an integer.

    Rounding uses the remainder, because decimal division would lose precision first.
    """
    remainder = dividend % divisor
    floor_is_odd = dividend % (divisor * 2) >= divisor
    rounds_up = (remainder * 2 > divisor) | ((remainder * 2 == divisor) & floor_is_odd)
    return ((dividend - remainder) / divisor + rounds_up.cast("int")).cast(
        "decimal(32, 0)"
    )
