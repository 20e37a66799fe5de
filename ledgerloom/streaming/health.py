"""Hourly feed health metrics: volume, duplicate deliveries, latency and invalid dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.functions.dates import HOUR, SECOND, epoch_period, floor_periods
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.streaming.messages import (
    MessageDeduplicator,
    arrival_delay,
    has_bad_date,
    is_late,
)
from ledgerloom.streaming.runner import StreamJob


def job(feed: DataFrame, date_format: DateFormat = DAY_FIRST) -> StreamJob:
    """Build a job that appends each batch's metrics to ``hours``, by UTC hour of ``sent_at``."""
    message_metrics = feed.select(
        "message_id",
        "sent_at",
        is_late().alias("is_late"),
        has_bad_date(date_format).alias("has_bad_date"),
        floor_periods(arrival_delay(), SECOND).alias("delay_seconds"),
    )
    return StreamJob(message_metrics, _count)


def read(store: Store) -> DataFrame:
    """Return the metrics for every hour so far, including the current partial hour."""
    return _aggregate_by_hour(store.read("hours"))


def _count(batch_df: DataFrame, store: Store) -> dict[str, TableWrite]:
    deduplicator = MessageDeduplicator(batch_df, store, "messages")
    is_new = col("is_new")
    count_exprs = {
        "deliveries": col("deliveries"),
        "messages": is_new,
        "late_messages": is_new & col("is_late"),
        "bad_dates": is_new & col("has_bad_date"),
    }
    increments = deduplicator.counted.select(
        timestamp_micros(epoch_period("sent_at", HOUR) * HOUR).alias("window_start"),
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
        col("delay_seconds").alias("max_delay_seconds"),
    )
    return {
        "hours": append(_aggregate_by_hour(increments)),
        **deduplicator.remembered(),
    }


def _aggregate_by_hour(df: DataFrame) -> DataFrame:
    hour_col, *count_cols, max_delay_col = df.columns
    sums = (F.sum(name).alias(name) for name in count_cols)
    return df.groupBy(hour_col).agg(*sums, F.max(max_delay_col).alias(max_delay_col))
