"""Arithmetic on monetary amounts. Sums are decimals, so they do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, try_divide, when

AMOUNT_TYPE = "decimal(18, 2)"
TOTAL_TYPE = "decimal(28, 2)"

_BANDS_PER_DOUBLING = 32


def total(value: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of a column, optionally filtered by ``where``; 0 if no rows match."""
    if isinstance(value, str):
        value = col(value)
    filtered_value = value if where is None else when(where, value)
    return coalesce(F.sum(filtered_value), lit(0)).cast(TOTAL_TYPE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def percent_of(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is 0."""
    return coalesce(safe_divide(part, whole) * 100, lit(0.0))


def band(amount: Column) -> Column:
    """Map a non-negative amount to an order-preserving logarithmic bucket about 2% wide.

    All possible amounts fit in 3,000 buckets, so a sort by amount can be range-partitioned without
    sampling the data.
    """
    log2_amount = log2(amount.cast("double") + 1)
    return coalesce(floor(log2_amount * _BANDS_PER_DOUBLING), lit(0))
