"""Match debit and credit legs of transfers between known accounts, in either arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, unix_micros

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.functions.dates import HOUR, epoch_period
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.transfers import is_transfer_leg, pair_across_accounts
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.streaming.messages import MessageDeduplicator, get_on_time_posts
from ledgerloom.streaming.runner import StreamJob

MAX_WAIT = 48 * HOUR


def job(feed: DataFrame, date_format: DateFormat = DAY_FIRST) -> StreamJob:
    """Build a job that appends matches to ``pairs`` and stores ``legs`` for later matching."""
    legs = get_on_time_posts(feed, date_format).filter(is_transfer_leg())
    return StreamJob(
        legs.select("message_id", "account_id", "sent_at", "ref_no", "amount"),
        _pair_new_legs,
    )


def read(store: Store) -> DataFrame:
    """Return all transfer pairs matched so far."""
    return store.read("pairs").drop("week")


def _pair_new_legs(legs: DataFrame, store: Store) -> dict[str, TableWrite]:
    """Match new legs, emitting each pair only in the batch where its second leg arrives."""
    deduplicator = MessageDeduplicator(legs, store, "legs")
    new_legs = deduplicator.new
    stored_legs = deduplicator.stored_nearby(MAX_WAIT)
    pairs = _join_legs(new_legs, union_by_name([new_legs, stored_legs]))
    if "legs" in store:
        pairs = union_by_name([pairs, _join_legs(stored_legs, new_legs)])
    return {"pairs": append(pairs, "week"), **deduplicator.remembered()}


def _join_legs(debit_legs: DataFrame, credit_legs: DataFrame) -> DataFrame:
    """Range-join each credit to debits in the same or previous ``MAX_WAIT``-sized time bucket."""
    amount = col("amount")
    time_bucket = epoch_period("sent_at", MAX_WAIT)
    debits = debit_legs.filter(amount < 0).select(
        "ref_no",
        "week",
        (-amount).alias("amount"),
        time_bucket.alias("period"),
        unix_micros("sent_at").alias("debited"),
        col("message_id").alias("debit_message_id"),
        col("account_id").alias("from_account_id"),
    )
    credits = credit_legs.filter(amount > 0).select(
        "ref_no",
        amount,
        explode(array(time_bucket, time_bucket - 1)).alias("period"),
        unix_micros("sent_at").alias("credited"),
        col("message_id").alias("credit_message_id"),
        col("account_id").alias("to_account_id"),
    )
    return (
        pair_across_accounts(debits, credits, ["ref_no", "amount", "period"])
        .filter((col("credited") - col("debited")).between(0, MAX_WAIT))
        .select(
            "debit_message_id",
            "credit_message_id",
            "from_account_id",
            "to_account_id",
            "ref_no",
            amount,
            "week",
        )
    )
