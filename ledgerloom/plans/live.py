"""Queries that run a streaming job over all available data and return its output table.

Reusing a ``folder`` resumes the job from its checkpoint. Omitting it starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import inputs
from ledgerloom.session import new_work_folder, reading_small_files
from ledgerloom.sources.landing import land_uploads
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming import (
    alerts,
    balances,
    bursts,
    entries,
    health,
    transfers,
    uploads,
)
from ledgerloom.streaming.runner import StreamJob


def stream_statement_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update monthly totals as CSV exports arrive in a landing folder."""
    folder = folder or new_work_folder(spark, "stream")
    landing_folder = f"{folder}/landing"
    receipts = land_uploads(
        inputs.table(spark, data_dir, "statement_files"), landing_folder
    )
    uploads.quarantine_missing_uploads(receipts, f"{folder}/missing-uploads")
    job = uploads.job(spark, landing_folder, inputs.rules(spark, data_dir))
    with reading_small_files(spark):
        return uploads.read(job.catch_up(folder))


def stream_feed_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Keep a categorized ledger in sync with the feed's postings, amendments and voids."""
    job = entries.ledger_job(_read_feed(spark, data_dir), inputs.rules(spark, data_dir))
    return entries.read_ledger(_run_until_caught_up(job, folder))


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain monthly spend per account and category, retracting amended and voided amounts."""
    job = entries.monthly_spend_job(
        _read_feed(spark, data_dir), inputs.rules(spark, data_dir)
    )
    return entries.read_monthly_spend(_run_until_caught_up(job, folder))


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag incoming postings that are outliers against the account's historical category spend."""
    history_df = inputs.spend(spark, data_dir)
    job = alerts.job(
        _read_feed(spark, data_dir), history_df, inputs.rules(spark, data_dir)
    )
    return alerts.read(_run_until_caught_up(job, folder))


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track hourly feed volume, duplicate deliveries, late messages and unparseable dates."""
    return health.read(
        _run_until_caught_up(health.job(_read_feed(spark, data_dir)), folder)
    )


def stream_account_balance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each account's latest and minimum reported balance from the feed."""
    return balances.read(
        _run_until_caught_up(balances.job(_read_feed(spark, data_dir)), folder)
    )


def stream_spend_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect bursts of three or more debits on an account, each within 30 minutes of the last."""
    return bursts.read(
        _run_until_caught_up(bursts.job(_read_feed(spark, data_dir)), folder)
    )


def stream_transfer_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match the debit and credit legs of transfers between known accounts as they arrive."""
    return transfers.read(
        _run_until_caught_up(transfers.job(_read_feed(spark, data_dir)), folder)
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).feed()


def _run_until_caught_up(job: StreamJob, folder: str | None) -> Store:
    return job.catch_up(folder or new_work_folder(job.stream.sparkSession, "stream"))
