"""Track the latest and lowest reported balance for each account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from ledgerloom.functions.cells import DAY_FIRST, DateFormat, parse_money
from ledgerloom.operators.cleaning import lacks_valid_date
from ledgerloom.operators.frames import with_computed
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.streaming.messages import is_post
from ledgerloom.streaming.runner import StreamJob


def job(feed: DataFrame, date_format: DateFormat = DAY_FIRST) -> StreamJob:
    """Build a job that maintains the ``balances`` table.

    Spark's state store holds one row per account. Max and min are unaffected by duplicates and
    arrival order, so no other state is needed.
    """
    posts = feed.filter(is_post() & ~lacks_valid_date(date_format))
    balances = (
        with_computed(posts, balance=parse_money(col("closing_balance")))
        .filter(isnotnull("balance"))
        .groupBy("account_id")
        .agg(
            F.max(struct("sent_at", "message_id", "balance")).alias("latest"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    return StreamJob(balances, _append_updates, output_mode="update")


def read(store: Store) -> DataFrame:
    """Return the latest and lowest balance for each account that has reported one."""
    return (
        store.read("balances")
        .groupBy("account_id")
        .agg(
            F.max("latest").alias("latest"),
            F.min("lowest_balance").alias("lowest_balance"),
        )
        .select(
            "account_id",
            "latest.balance",
            col("latest.sent_at").alias("as_of"),
            "latest.message_id",
            "lowest_balance",
        )
    )


def _append_updates(updates: DataFrame, store: Store) -> dict[str, TableWrite]:
    return {"balances": append(updates)}
