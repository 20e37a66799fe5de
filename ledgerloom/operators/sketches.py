"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from ledgerloom.functions.money import AMOUNT_TYPE

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.1%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4000
# A theta sketch with 2^12 entries is exact up to that cardinality, with 1.6% standard error above.
_PAYER_SKETCH_BITS = 12
# Partial sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def estimate_spend_quantiles(spend: DataFrame) -> DataFrame:
    """Estimate spend quantiles per category, for each month and overall (month 'ALL').

    The sketches store integer paise, so every estimate is an amount that occurs in the input.
    """
    paise = (col("spend") * 100).cast("bigint")
    sketches = (
        spend.withColumn("part", _merge_bucket())
        .groupBy("category", "month", "part")
        .agg(kll_sketch_agg_bigint(paise, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("month", explode(array("month", lit("ALL"))))
        .groupBy("category", "month")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(quantile)).cast(
                "decimal(20, 0)"
            )
            / 100
        )
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, quantile in QUANTILES.items()
    ]
    return sketches.select(
        "category",
        "month",
        kll_sketch_get_n_bigint("sketch").alias("transactions"),
        *estimates,
    )


def payer_sketches(spend: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct paying accounts per merchant and year."""
    return spend.groupBy("merchant", substring("month", 1, 4).alias("year")).agg(
        count("*").alias("transactions"),
        theta_sketch_agg("account_id", _PAYER_SKETCH_BITS).alias("payers"),
    )


def estimate_payers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per merchant from :func:`payer_sketches`, by year and for 'ALL'."""
    period_sketches = sketches.withColumn("period", explode(array("year", lit("ALL"))))
    return _estimate_payers(period_sketches, "merchant", "period")


def estimate_payers_in_years(sketches: DataFrame, years: Iterable[int]) -> DataFrame:
    """Estimate distinct payers per merchant from :func:`payer_sketches`, across ``years``."""
    selected_sketches = sketches.filter(
        col("year").isin([f"{year:04d}" for year in years])
    )
    return _estimate_payers(selected_sketches, "merchant")


def find_frequent_merchants(
    spend: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find all merchants with at least ``min_share`` of payments, none below ``min_share - max_error``.

    Only frequent-item sketches are shuffled, not individual merchant names. A sketch tracking k
    items miscounts by less than 3.5 / k of the rows, which is kept within half of ``max_error``.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("The error must be positive and smaller than the share")
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(7 / max_error), top_k)
    total_transactions = col("total_transactions")
    return (
        spend.withColumn("part", _merge_bucket())
        .groupBy("part")
        .agg(
            count("*").alias("payments"),
            expr(f"approx_top_k_accumulate(merchant, {max_items_tracked})").alias(
                "names"
            ),
        )
        # Without a grouping key, tasks with no input would emit an empty sketch and Spark would fail.
        .groupBy(lit("all"))
        .agg(
            F.sum("payments").alias("total_transactions"),
            expr(f"approx_top_k_combine(names, {max_items_tracked})").alias("names"),
        )
        .select(
            total_transactions, inline(expr(f"approx_top_k_estimate(names, {top_k})"))
        )
        .filter(col("count") >= total_transactions * (min_share - max_error / 2))
        .select(
            col("item").alias("merchant"),
            col("count").alias("estimated_transactions"),
            total_transactions,
        )
    )


def _estimate_payers(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        theta_sketch_estimate(theta_union_agg("payers", _PAYER_SKETCH_BITS)).alias(
            "payers"
        ),
    )


def _merge_bucket() -> Column:
    return spark_partition_id() % _MERGE_BUCKETS
