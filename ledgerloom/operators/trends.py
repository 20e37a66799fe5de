"""Spending trends per account over time.

Transactions are pre-aggregated by day or month before being partitioned by account. This bounds
the rows per account by the number of periods and categories, regardless of transaction volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    trunc,
    try_element_at,
    upper,
    when,
)

from ledgerloom.functions.dates import year_month, month_diff
from ledgerloom.functions.money import TOTAL_TYPE, safe_divide, total
from ledgerloom.operators.spending import is_spend, monthly_category_spend
from ledgerloom.schema import PER_ACCOUNT


def recent_months(spend_df: DataFrame, months: int = 5) -> DataFrame:
    """Return spend by category for each account's most recent months with spend.

    Includes every category the account has ever used, filling missing values with 0.
    """
    spend_struct = struct("month", struct("category", "spend").alias("entry"))
    month_entries = F.filter("sums", lambda x: x["month"] == col("month"))["entry"]
    return (
        monthly_category_spend(spend_df, PER_ACCOUNT)
        .groupBy("account_id")
        .agg(
            F.slice(sort_array(collect_set("month"), asc=False), 1, months).alias(
                "recent"
            ),
            collect_set("category").alias("categories"),
            collect_list(spend_struct).alias("sums"),
        )
        .select("*", posexplode("recent").alias("months_back", "month"))
        .withColumn("by_category", map_from_entries(month_entries))
        .withColumn("category", explode("categories"))
        .select(
            "account_id",
            "month",
            "category",
            (col("months_back") + 1).alias("recency"),
            coalesce(try_element_at("by_category", "category"), lit(0)).alias("spend"),
        )
    )


def spend_trend(spend_df: DataFrame) -> DataFrame:
    """Build a gap-filled monthly spend series per account and category.

    Includes month-over-month and year-over-year changes and a three-month moving average.
    """
    month_start = col("first_day")
    spend = col("spend")
    window = Window.partitionBy("account_id", "category").orderBy(month_start)
    gap_months = coalesce(month_diff(col("next_active"), month_start) - 1, lit(0))
    filled_df = (
        spend_df.groupBy(
            "account_id", "category", trunc("date", "month").alias("first_day")
        )
        .agg(total(spend).alias("spend"))
        .withColumn("next_active", lead(month_start).over(window))
        .withColumn("months_on", explode(sequence(lit(0), gap_months)))
        .withColumns(
            {
                "first_day": add_months(month_start, "months_on"),
                "spend": when(col("months_on") == 0, spend).otherwise(0),
            }
        )
    )
    window_3m = window.rowsBetween(-2, Window.currentRow)
    return filled_df.select(
        "account_id",
        "category",
        year_month(month_start).alias("month"),
        spend,
        (spend - lag(spend).over(window)).cast(TOTAL_TYPE).alias("month_change"),
        (spend - lag(spend, 12).over(window)).cast(TOTAL_TYPE).alias("year_change"),
        safe_divide(F.sum(spend).over(window_3m), count("*").over(window_3m)).alias(
            "average_3m"
        ),
    )


def recurring_payments(
    spend_df: DataFrame,
    min_payment_days: int = 3,
    gap_days: tuple[int, int] = (25, 35),
    min_monthly_ratio: float = 0.75,
) -> DataFrame:
    """Detect recurring payments: merchants an account mostly pays at roughly monthly intervals."""
    group_keys = ["account_id", "category", "merchant"]
    previous_date = lag("date").over(Window.partitionBy(*group_keys).orderBy("date"))
    days = col("payment_days")
    monthly_gaps = col("monthly_gaps")
    return (
        spend_df.groupBy(*group_keys, "date")
        .agg(total("spend").alias("spend"))
        .withColumn("gap", datediff("date", previous_date))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("payment_days"),
            count_if(col("gap").between(*gap_days)).alias("monthly_gaps"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            safe_divide(F.sum("spend"), count("*")).alias("mean_spend"),
            max_by("spend", "date").alias("last_spend"),
        )
        .filter(
            (days >= min_payment_days)
            & (monthly_gaps >= (days - 1) * min_monthly_ratio)
        )
    )


def payday_spend_curve(ledger_df: DataFrame, max_days: int = 31) -> DataFrame:
    """Aggregate spend by category and days since the account's last salary credit.

    The day count is capped at ``max_days`` and is -1 before the first salary credit.
    """
    is_credit = col("amount") > 0
    is_salary = is_credit & upper("narration").contains("SALARY")
    daily_df = (
        ledger_df.filter(is_spend() | is_salary)
        .groupBy("account_id", "date", "category", is_credit.alias("is_pay"))
        .agg(count("*").alias("transactions"), total(-col("amount")).alias("spend"))
    )

    cumulative_window = Window.partitionBy("account_id").orderBy("date")
    last_payday = F.max(when(col("is_pay"), col("date"))).over(cumulative_window)
    days_since_pay = when(isnull("payday"), -1).otherwise(
        least(datediff("date", "payday"), lit(max_days))
    )
    return (
        daily_df.withColumn("payday", last_payday)
        .filter(~col("is_pay"))
        .groupBy("category", days_since_pay.alias("days_since_pay"))
        .agg(
            F.sum("transactions").alias("transactions"),
            total("spend").alias("spend"),
            count_distinct("account_id").alias("account_count"),
        )
    )
