"""Cross-account aggregations: payment rails, city rollups and peer comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    datediff,
    grouping_id,
    upper,
)

from ledgerloom.functions import cells, narration
from ledgerloom.functions.money import safe_divide, total
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.operators.ordering import (
    cumulative_distribution,
    compute_doubled_medians,
)
from ledgerloom.operators.spending import monthly_category_spend
from ledgerloom.schema import PER_ACCOUNT
from ledgerloom.session import materialize


def payment_rail_mix(transactions: DataFrame) -> DataFrame:
    """Compute the volume and share of each payment rail per month and direction."""
    rail = narration.rail(col("narration")).alias("rail")
    rail_totals = transactions.groupBy("month", rail, "direction").agg(
        count("*").alias("transactions"),
        count_distinct("account_id").alias("account_count"),
        total(F.abs("amount")).alias("total"),
        avg(datediff("value_date", "date")).alias("mean_value_lag"),
    )
    all_rails_total = F.sum("total").over(Window.partitionBy("month", "direction"))
    return rail_totals.select(
        "month",
        "rail",
        "direction",
        "transactions",
        "account_count",
        "total",
        safe_divide(col("total"), all_rails_total).alias("share"),
        "mean_value_lag",
    )


def spend_rollup(spend: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up spend by city, category and month; ``level`` counts the active grouping columns.

    Cities are joined to monthly aggregates rather than transactions, so the rollup expands few rows.
    """
    dimensions = ["city", "category", "month"]
    cities = accounts.select(
        "account_id", upper(cells.strip_whitespace(col("city"))).alias("city")
    )
    return (
        monthly_category_spend(spend, PER_ACCOUNT)
        .join(cities.filter(col("city") != ""), "account_id", "left")
        .fillna("UNKNOWN", "city")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            total("spend").alias("spend"),
            F.sum("transactions").alias("transactions"),
            count_distinct("account_id").alias("account_count"),
        )
        .fillna("ALL", dimensions)
        .select("level", *dimensions, "spend", "transactions", "account_count")
    )


def peer_spend_ranks(spend: DataFrame) -> DataFrame:
    """Compute each account's exact percentile rank and peer median for monthly category spend."""
    peer_keys = ["month", "category"]
    monthly = materialize(
        monthly_category_spend(spend, PER_ACCOUNT).drop("transactions")
    )
    counts = monthly.groupBy(*peer_keys, "spend").agg(count("*").alias("rows_at"))
    distribution = Lookup(cumulative_distribution(counts, peer_keys, "spend"))
    return (
        monthly.join(distribution.joinable, [*peer_keys, "spend"])
        .join(
            lookup(compute_doubled_medians(distribution.rows, peer_keys, "spend")),
            peer_keys,
        )
        .select(
            "account_id",
            *peer_keys,
            "spend",
            col("rows_in_group").alias("peers"),
            (col("rows_below") / col("rows_in_group")).alias("share_below"),
            (col("middle_sum").cast("double") / 2).alias("peer_median"),
        )
    )
