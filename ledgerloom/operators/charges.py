"""Refund matching and duplicate charge detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from ledgerloom.functions.money import TOTAL_TYPE, band
from ledgerloom.functions.narration import is_named_merchant
from ledgerloom.operators.cleaning import deduplicate_transactions
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.lookups import Lookup
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.operators.ordering import running
from ledgerloom.session import materialize

_MERCHANT_DAY_KEY = ["account_id", "merchant", "date"]


def match_refunds(transactions: DataFrame, lookback_days: int = 6) -> DataFrame:
    """Match each deduplicated refund to its most likely original purchase, if any.

    Candidates are debits with the same account and merchant and an equal or larger amount, dated
    0 to ``lookback_days`` days before the refund. They rank by exact amount, then latest date, then
    lowest line id. Duplicate purchases never outrank the first, so only refunds need deduplicating.
    """
    amount = col("amount")
    is_refund = (amount > 0) & upper("narration").rlike("REFUND|REVERSAL")
    refunds = materialize(
        with_merchant(deduplicate_transactions(transactions.filter(is_refund))).select(
            col("line_id").alias("refund_line_id"),
            *_MERCHANT_DAY_KEY,
            amount.alias("size")
        )
    )
    search_keys = (
        refunds.filter(is_named_merchant(col("merchant")))
        .withColumn("days_between", explode(lit(list(range(lookback_days + 1)))))
        .withColumn("date", date_sub("date", "days_between"))
    )
    purchases = with_merchant(transactions.filter(amount < 0)).select(
        "line_id", *_MERCHANT_DAY_KEY, (-amount).alias("size")
    )

    sort_key = struct(
        col("best.size") != col("size"), "days_between", "best.line_id", "best.size"
    )
    best_matches = (
        search_keys.join(
            _find_best_daily_match(purchases, search_keys), [*_MERCHANT_DAY_KEY, "size"]
        )
        .groupBy("refund_line_id")
        .agg(F.min(sort_key).alias("choice"))
    )
    return refunds.join(best_matches, "refund_line_id", "left").select(
        "refund_line_id",
        "account_id",
        "merchant",
        col("size").alias("refund_amount"),
        col("choice.line_id").alias("purchase_line_id"),
        col("choice.size").alias("purchase_amount"),
        "choice.days_between",
    )


def _find_best_daily_match(purchases: DataFrame, search_keys: DataFrame) -> DataFrame:
    """For each search key, find the day's first purchase of that amount, else the first larger one.

    Uses a running minimum of line id over each day's amounts in descending order, which avoids
    joining every search key to all of its candidates.
    """
    keys = Lookup(search_keys.select(*_MERCHANT_DAY_KEY, "size").distinct())
    daily_amounts = (
        union_by_name(
            [purchases.join(keys.joinable, _MERCHANT_DAY_KEY, "left_semi"), keys.rows]
        )
        .groupBy(*_MERCHANT_DAY_KEY, "size")
        .agg(F.min("line_id").alias("line_id"))
    )
    exact_match = when(isnotnull("line_id"), struct("line_id", "size"))
    with_earliest = running(
        daily_amounts,
        _MERCHANT_DAY_KEY,
        [-col("size")],
        {"earliest": (F.min, exact_match)},
        slice_by=-band(col("size")),
    )
    return with_earliest.filter(isnotnull("earliest")).select(
        *_MERCHANT_DAY_KEY, "size", coalesce(exact_match, "earliest").alias("best")
    )


def find_double_charges(transactions: DataFrame) -> DataFrame:
    """Find debits with the same account, merchant, date and amount but different reference numbers.

    Duplicate export lines share a reference number, so the input need not be deduplicated.
    """
    debits = transactions.filter((col("amount") < 0) & (col("ref_no") != ""))
    return (
        with_merchant(debits)
        .filter(is_named_merchant(col("merchant")))
        .groupBy("account_id", "date", "merchant", (-col("amount")).alias("spend"))
        .agg(
            count_distinct("ref_no").alias("charges"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(col("charges") > 1)
        .withColumn(
            "extra_spend", (col("spend") * (col("charges") - 1)).cast(TOTAL_TYPE)
        )
    )
