"""Detect bursts of debits on an account using gap-based sessionization.

Sessions are stored as intervals, including short ones, since a later message may extend a session
or bridge two. Merging intervals is order-independent, so sessions never need to be closed.
Each micro-batch appends merged sessions with ``sign`` 1 and retracts those they replace with -1.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.functions.dates import MINUTE, WEEK, epoch_period
from ledgerloom.functions.money import total
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import materialize
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.streaming.messages import MessageDeduplicator, get_on_time_posts
from ledgerloom.streaming.runner import StreamJob

SESSION_GAP = 30 * MINUTE


def job(feed: DataFrame, date_format: DateFormat = DAY_FIRST) -> StreamJob:
    """Build a job that maintains the ``runs`` table: debit sessions with a 30-minute gap."""
    amount = col("amount")
    debits = get_on_time_posts(feed, date_format).filter(amount < 0)
    return StreamJob(
        debits.select("message_id", "account_id", "sent_at", amount), _update_sessions
    )


def read(store: Store, min_debits: int = 3) -> DataFrame:
    """Return the sessions with at least ``min_debits`` debits, including those still open."""
    return _current_sessions(store.read("runs").filter(col("debits") >= min_debits))


def _update_sessions(debits: DataFrame, store: Store) -> dict[str, TableWrite]:
    deduplicator = MessageDeduplicator(debits, store, "debits")
    debit_intervals = deduplicator.new.withColumns(
        {
            "first_sent_at": col("sent_at"),
            "last_sent_at": col("sent_at"),
            "debits": lit(1),
            "total": -col("amount"),
        }
    )
    # Debits in the same gap-sized time bucket always share a session. Pre-aggregating by bucket
    # limits even the busiest account to 48 rows per day.
    bucket = epoch_period("sent_at", SESSION_GAP)
    buckets = _aggregate_sessions(
        debit_intervals.groupBy("account_id", bucket.alias("run"))
    )

    replaced = (
        _read_adjacent_sessions(deduplicator, store)
        if "runs" in store
        else buckets.limit(0)
    )
    merged = _merge_intervals(union_by_name([replaced, buckets]))
    changes = union_by_name(
        [merged.withColumn("sign", lit(1)), replaced.withColumn("sign", lit(-1))]
    )
    changes_with_week = changes.withColumn("week", epoch_period("last_sent_at", WEEK))
    return {"runs": append(changes_with_week, "week"), **deduplicator.remembered()}


def _read_adjacent_sessions(
    deduplicator: MessageDeduplicator, store: Store
) -> DataFrame:
    """Read stored sessions within one session gap of their account's new debits' time range."""
    weeks = []
    if deduplicator.earliest is not None:
        first_week = (deduplicator.earliest - SESSION_GAP) // WEEK
        weeks = [week for week in store.partitions("runs") if int(week) >= first_week]
    sent_us = unix_micros("sent_at")
    time_bounds = deduplicator.new.groupBy("account_id").agg(
        (F.min(sent_us) - SESSION_GAP).alias("since"),
        (F.max(sent_us) + SESSION_GAP).alias("until"),
    )
    adjacent = (
        store.read("runs", weeks)
        .join(lookup(time_bounds), "account_id")
        .filter(unix_micros("last_sent_at") >= col("since"))
        .filter(unix_micros("first_sent_at") <= col("until"))
    )
    return materialize(_current_sessions(adjacent))


def _current_sessions(changelog: DataFrame) -> DataFrame:
    return (
        changelog.groupBy(
            "account_id", "first_sent_at", "last_sent_at", "debits", "total"
        )
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") > 0)
        .drop("sign")
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    start_us = unix_micros("first_sent_at")
    window = Window.partitionBy("account_id").orderBy(start_us)
    prior_window = window.rangeBetween(Window.unboundedPreceding, -1)
    return _aggregate_sessions(
        intervals.withColumn(
            "busy_until", F.max(unix_micros("last_sent_at")).over(prior_window)
        )
        .withColumn(
            "run", count_if(start_us - col("busy_until") > SESSION_GAP).over(window)
        )
        .groupBy("account_id", "run")
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("debits").alias("debits"),
        total("total").alias("total"),
    ).drop("run")
