"""Mean and sample standard deviation of amounts, from partial aggregates mergeable across days.

The sums are decimals to avoid catastrophic cancellation when the variance is tiny, such as rent
payments that differ by one paisa. A floating-point sum of squares is used as a fallback only when
the decimal arithmetic overflows 38 digits.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)


def moment_aggregates(value: Column) -> list[Column]:
    """Return aggregate expressions for the count, min, max, sum and sum of squares of a column."""
    return [
        F.count("*").alias("rows"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.sum(value).alias("total"),
        try_sum(value * value).alias("squares"),
        F.sum(F.pow(value, 2)).alias("rough_squares"),
    ]


def merge_over_window(window: WindowSpec) -> list[Column]:
    """Return expressions that merge :func:`moment_aggregates` results over a window frame."""
    no_overflow = F.count("squares").over(window) == F.count("*").over(window)
    return [
        F.sum("rows").over(window).alias("rows"),
        F.min("lowest").over(window).alias("lowest"),
        F.max("highest").over(window).alias("highest"),
        F.sum("total").over(window).alias("total"),
        when(no_overflow, try_sum("squares").over(window)).alias("squares"),
        F.sum("rough_squares").over(window).alias("rough_squares"),
    ]


def mean() -> Column:
    """Compute the mean from the moment columns."""
    return col("total").cast("double") / col("rows")


def sample_stddev() -> Column:
    """Compute the sample standard deviation from the moment columns; null for a single value."""
    count, total = col("rows"), col("total")
    exact_numerator = try_subtract(
        try_multiply("squares", count), try_multiply(total, total)
    )
    approx_numerator = greatest(
        col("rough_squares") * count - F.pow(total, 2), lit(0.0)
    )
    return (
        when(count < 2, None)
        .when(col("lowest") == col("highest"), 0.0)
        .otherwise(
            sqrt(
                coalesce(exact_numerator.cast("double"), approx_numerator)
                / count
                / (count - 1)
            )
        )
    )
