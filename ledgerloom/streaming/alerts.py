"""Alerts on live postings that are spend outliers for their account and category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.operators import cleaning, outliers, spending
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.operators.lookups import Lookup
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.schema import PER_ACCOUNT
from ledgerloom.sources.store import Store, TableWrite
from ledgerloom.streaming.messages import MessageDeduplicator, is_post
from ledgerloom.streaming.runner import StreamJob


def job(
    feed: DataFrame,
    history: DataFrame,
    rules: RuleBook,
    threshold: float = outliers.DEFAULT_THRESHOLD,
    date_format: DateFormat = DAY_FIRST,
) -> StreamJob:
    """Build a job that appends each outlier posting to the ``alerts`` table exactly once.

    ``history`` holds the spend rows that define the baseline. The first micro-batch aggregates them
    into the ``usual_spend`` table, so later batches and restarts use the same baseline.
    """

    def process_batch(spend: DataFrame, store: Store) -> dict[str, TableWrite]:
        writes = {}
        if "usual_spend" in store:
            baseline = store.read("usual_spend")
        else:
            stats = outliers.category_stats(history, PER_ACCOUNT)
            stats_lookup = Lookup(stats.filter(col("cat_std") > 0))
            baseline, writes["usual_spend"] = stats_lookup.joinable, TableWrite(
                stats_lookup.rows
            )
        flagged = outliers.scored(spend, PER_ACCOUNT, threshold, baseline).filter(
            "is_outlier"
        )
        alerts = with_merchant(flagged).select(
            "message_id",
            "account_id",
            "sent_at",
            "category",
            "merchant",
            "spend",
            "cat_mean",
            "cat_std",
            "z_score",
        )
        return {**writes, **MessageDeduplicator(alerts, store, "alerts").remembered()}

    posts = rules.categorize(
        cleaning.clean_transactions(feed.filter(is_post()), date_format)
    )
    debits = spending.spend_rows(posts).select(
        "message_id", "account_id", "sent_at", "narration", "category", "spend"
    )
    return StreamJob(debits, process_batch)


def read(store: Store) -> DataFrame:
    """Return all alerts raised so far."""
    return store.read("alerts").drop("week")
