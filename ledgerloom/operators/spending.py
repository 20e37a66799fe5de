"""Spending aggregations: summary metrics, categories, merchants and savings.

``by`` lists the grouping columns, such as ``["account_id"]``; if empty, all rows form one group.
Everything here is a sum or a count that Spark partially aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from ledgerloom.functions.money import TOTAL_TYPE, percent_of, safe_divide, total
from ledgerloom.operators.frames import columns_except
from ledgerloom.operators.ordering import with_rank, top
from ledgerloom.schema import INCOME
from ledgerloom.session import materialize_with_metrics

# Debits in these categories count as investing rather than consumption.
INVESTING_CATEGORIES = ("Investments", "Loan EMI")

SUMMARY_MEASURES = (
    "months_covered",
    "transaction_count",
    "total_income",
    "total_spend",
    "net_savings",
    "savings_rate_pct",
    "avg_monthly_spend",
)


def is_spend() -> Column:
    """True for a debit, unless it is categorized as income, such as a salary paid by cheque."""
    return (col("amount") < 0) & (col("category") != INCOME)


def spend_rows(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to spend rows and add a positive ``spend``. Refunds are not netted."""
    return ledger.filter(is_spend()).withColumn("spend", -col("amount"))


def summary(
    transactions: DataFrame, by: Sequence[str] = (), including: DataFrame | None = None
) -> DataFrame:
    """Compute the seven summary metrics. Income and spend are split by sign, ignoring category.

    ``including`` lists groups that get a zero-filled row if they have no transactions; its other
    columns are preserved.
    """
    amount = col("amount")
    totals = transactions.groupBy(*by).agg(
        count_distinct("month").alias("months_covered"),
        F.count("*").alias("transaction_count"),
        total(amount, where=amount > 0).alias("total_income"),
        total(-amount, where=amount < 0).alias("total_spend"),
    )
    return _with_savings(totals, by, including)


def monthly_sums(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate the ledger by month and category for report totals and outlier baselines."""
    amount = col("amount")
    spend = when(is_spend(), -col("amount"))
    return ledger.groupBy(*by, "month", "category").agg(
        F.count("*").alias("rows"),
        total(amount, where=amount > 0).alias("money_in"),
        total(-amount, where=amount < 0).alias("money_out"),
        F.count(spend).alias("spend_rows"),
        total(spend).alias("spend"),
        F.min(spend).alias("lowest"),
        F.max(spend).alias("highest"),
        var_pop(spend).alias("variance"),
    )


def summarize_monthly_sums(
    sums: DataFrame, by: Sequence[str] = (), including: DataFrame | None = None
) -> DataFrame:
    """Derive :func:`summary` from the output of :func:`monthly_sums`."""
    totals = sums.groupBy(*by).agg(
        count_distinct("month").alias("months_covered"),
        zeroifnull(F.sum("rows")).alias("transaction_count"),
        total("money_in").alias("total_income"),
        total("money_out").alias("total_spend"),
    )
    return _with_savings(totals, by, including)


def _with_savings(
    totals: DataFrame, by: Sequence[str], including: DataFrame | None
) -> DataFrame:
    if including is not None:
        totals = including.join(totals, list(by), "full").fillna(
            0, SUMMARY_MEASURES[:4]
        )

    income = col("total_income")
    spent = col("total_spend")
    return totals.withColumns(
        {
            "net_savings": (income - spent).cast(TOTAL_TYPE),
            "savings_rate_pct": percent_of(income - spent, income),
            "avg_monthly_spend": coalesce(
                safe_divide(spent, col("months_covered")), lit(0.0)
            ),
        }
    )


def monthly_category_spend(spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total spend and transaction count for each month and category with spend."""
    return spend.groupBy(*by, "month", "category").agg(
        total("spend").alias("spend"), F.count("*").alias("transactions")
    )


def monthly_pivot(
    spend: DataFrame, categories: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot spend to one row per month, with a ``total`` and a zero-filled column per category.

    If ``categories`` is omitted, they are inferred from the data at the cost of an extra scan.
    Column names are case-insensitive in Spark and Parquet, so colliding names get a numeric suffix.
    """
    monthly = monthly_category_spend(spend, by)
    if categories is None:
        # Spark raises an error if there are more distinct values than ``spark.sql.pivotMaxValues``.
        categories = monthly.groupBy().pivot("category").count().columns
    column_names = {name.lower(): name for name in (*by, "month", "total")}
    for category in categories:
        name, suffix = category, 1
        while name.lower() in column_names:
            suffix += 1
            name = f"{category} ({suffix})"
        column_names[name.lower()] = name
    month_total = F.sum("spend").over(Window.partitionBy(*by, "month")).cast(TOTAL_TYPE)
    category_index = array_position(
        lit(list(categories)).cast("array<string>"), col("category")
    )
    return (
        monthly.withColumns({"total": month_total, "column": category_index})
        .groupBy(*by, "month", "total")
        .pivot("column", list(range(1, len(categories) + 1)))
        .agg(F.max("spend"))
        .fillna(0)
        .toDF(*column_names.values())
    )


def monthly_pivot_per_group(spend: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot each group on its own categories, as parallel ``categories`` and ``spend`` arrays."""

    def get_category_spend(category: Column) -> Column:
        return coalesce(try_element_at("sums", category), lit(0)).cast(TOTAL_TYPE)

    group_categories = sort_array(collect_set("category").over(Window.partitionBy(*by)))
    return (
        monthly_category_spend(spend, by)
        .withColumn("categories", group_categories)
        .groupBy(*by, "month", "categories")
        .agg(
            map_from_entries(collect_list(struct("category", "spend"))).alias("sums"),
            total("spend").alias("total"),
        )
        .withColumn("spend", transform("categories", get_category_spend))
        .select(*by, "month", "categories", "spend", "total")
    )


def category_totals(spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank categories by total spend, breaking ties by name."""
    totals = spend.groupBy(*by, "category").agg(total("spend").alias("spend"))
    return with_rank(totals, by, [-col("spend"), "category"])


def category_counts(ledger: DataFrame) -> DataFrame:
    """Rank categories by row count, including credits, and add their share of all rows."""
    return rank_by_count(
        ledger.groupBy("category").agg(F.count("*").alias("transactions"))
    )


def rank_by_count(categories: DataFrame) -> DataFrame:
    """Add ``share`` and rank (``place``) based on ``transactions``, ahead of any extra columns."""
    counts, metrics = materialize_with_metrics(
        categories, everything=F.sum("transactions")
    )
    share = safe_divide(col("transactions"), lit(metrics["everything"]))
    extra_columns = columns_except(categories, "category", "transactions")
    return with_rank(counts, [], [-col("transactions"), "category"]).select(
        "category", "transactions", share.alias("share"), "place", *extra_columns
    )


def top_merchants(
    spend: DataFrame, by: Sequence[str] = (), count: int = 10
) -> DataFrame:
    """Return the top ``count`` merchants by total spend, breaking ties by name."""
    totals = spend.groupBy(*by, "merchant").agg(
        total("spend").alias("total_spent"), F.count("*").alias("transactions")
    )
    return top(totals, by, [-col("total_spent"), "merchant"], count)


def monthly_cash_flow(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute income, spend and net cash flow for every month with a transaction."""
    amount = col("amount")
    return (
        ledger.groupBy(*by, "month")
        .agg(
            total(amount, where=amount > 0).alias("income"),
            total(-amount, where=is_spend()).alias("spend"),
        )
        .withColumn("net", (col("income") - col("spend")).cast(TOTAL_TYPE))
    )


def monthly_net_savings(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute net savings for each month with spend."""
    return net_savings(monthly_cash_flow(ledger, by))


def net_savings(cash_flow: DataFrame) -> DataFrame:
    """Filter to months with spend and compute ``net`` as ``income`` minus ``spend``.

    A month with no credits is most likely missing a statement, so its income and net are null.
    """
    income = when(col("income") > 0, col("income"))
    net = (income - col("spend")).cast(TOTAL_TYPE)
    return cash_flow.filter(col("spend") > 0).withColumns(
        {"income": income, "net": net}
    )


def saving_investing_consumption(
    ledger: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Break down monthly income into consumption, investing and savings."""
    amount = col("amount")
    is_investing = col("category").isin(*INVESTING_CATEGORIES)
    totals = ledger.groupBy(*by, "month").agg(
        total(amount, where=amount > 0).alias("income"),
        total(-amount, where=is_spend() & ~is_investing).alias("consumption"),
        total(-amount, where=is_spend() & is_investing).alias("investing"),
        total(-amount, where=(amount < 0) & ~is_spend()).alias("income_debits"),
        total(amount).alias("saved"),
    )
    total_savings = col("saved") + col("investing")
    return totals.withColumn(
        "true_savings_rate_pct", percent_of(total_savings, col("income"))
    )
