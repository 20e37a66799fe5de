"""Date and time bucketing expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    month,
    pmod,
    substring,
    unix_micros,
    year,
)

# Durations in microseconds, the unit of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically as a string."""
    return substring(date.cast("string"), 1, 7)


def month_diff(end_date: Column, start_date: Column) -> Column:
    """Return the number of month boundaries between two dates."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def floor_periods(micros: Column, period_micros: int) -> Column:
    """Floor-divide a number of microseconds by the period length."""
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def epoch_period(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_periods(unix_micros(timestamp), period_micros)
