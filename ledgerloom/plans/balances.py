"""Queries that recompute balances and check statements for completeness."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import balances
from ledgerloom.plans import inputs


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance alongside the bank-reported balance."""
    return balances.running_balance(inputs.distinct(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance discontinuities, which indicate missing, duplicate or misparsed rows."""
    return balances.balance_breaks(inputs.read_cleaned_transactions(spark, data_dir))


def statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each statement's opening balance plus transactions equals its closing balance."""
    statements_df = inputs.table(spark, data_dir, "statements")
    return balances.statement_reconciliation(
        inputs.read_cleaned_transactions(spark, data_dir), statements_df
    )


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and month-end daily balance per account and month."""
    return balances.monthly_balances(inputs.distinct(spark, data_dir))


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps between an account's statements, which cause understated totals."""
    return balances.coverage_gaps(inputs.table(spark, data_dir, "statements"))
