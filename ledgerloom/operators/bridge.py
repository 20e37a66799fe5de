"""Reconcile reported gross spend to net spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, zeroifnull

from ledgerloom.functions.dates import year_month
from ledgerloom.functions.money import total
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.operators.charges import match_refunds
from ledgerloom.operators.cleaning import deduplicate_transactions
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.spending import spend_rows
from ledgerloom.operators.transfers import with_own_transfers
from ledgerloom.session import materialize_as_parquet


def net_spend_bridge(
    transactions: DataFrame, accounts: DataFrame, rules: RuleBook
) -> DataFrame:
    """Break down ``gross`` spend per account, month and category into four additive components.

    These are ``repeated`` (duplicate export lines), ``own_transfers`` (to the holder's other
    accounts), ``refunded`` and ``net`` (the remainder). Refunds are attributed to the month and
    category of the original purchase and capped at its amount.
    """
    holders = lookup(accounts.select("account_id", "holder_id"))
    deduplicated = materialize_as_parquet(
        deduplicate_transactions(transactions).join(holders, "account_id", "left")
    )
    refunds = (
        match_refunds(deduplicated)
        .groupBy(col("purchase_line_id").alias("line_id"))
        .agg(total("refund_amount").alias("paid_back"))
    )
    spend = col("spend")
    is_own_transfer = col("is_own_transfer")
    refunded = least(spend, zeroifnull("paid_back"))
    copies = col("copies")
    return (
        spend_rows(rules.categorize(with_own_transfers(deduplicated)))
        .join(lookup(refunds), "line_id", "left")
        .groupBy("account_id", year_month(col("date")).alias("month"), "category")
        .agg(
            total(spend * copies).alias("gross"),
            total(spend * (copies - 1)).alias("repeated"),
            total(spend, where=is_own_transfer).alias("own_transfers"),
            total(refunded, where=~is_own_transfer).alias("refunded"),
            total(spend - refunded, where=~is_own_transfer).alias("net"),
        )
    )
