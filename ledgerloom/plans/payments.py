"""Queries that match related transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import bridge, charges, transfers
from ledgerloom.plans import inputs


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return charges.match_refunds(inputs.read_cleaned_transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated payments with the same merchant, date and amount."""
    return charges.find_double_charges(
        inputs.read_cleaned_transactions(spark, data_dir)
    )


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the debit and credit legs of each transfer between two known accounts."""
    accounts_df = inputs.table(spark, data_dir, "accounts")
    return transfers.match_transfers(
        inputs.read_cleaned_transactions(spark, data_dir), accounts_df
    )


def holder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics across each holder's accounts, excluding transfers between them."""
    accounts_df = inputs.table(spark, data_dir, "accounts")
    return transfers.holder_summary(inputs.distinct(spark, data_dir), accounts_df)


def net_spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract duplicates, own-account transfers and refunds from reported monthly spend."""
    accounts_df = inputs.table(spark, data_dir, "accounts")
    rules = inputs.rules(spark, data_dir)
    return bridge.net_spend_bridge(
        inputs.read_cleaned_transactions(spark, data_dir), accounts_df, rules
    )


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by transfers."""
    return transfers.transfer_groups(inputs.read_cleaned_transactions(spark, data_dir))
