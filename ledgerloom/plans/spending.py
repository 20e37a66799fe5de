"""Queries about income, spend and savings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import population, spending, trends
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.plans import inputs
from ledgerloom.schema import INCOME, PER_ACCOUNT, UNCATEGORIZED
from ledgerloom.sources.rules import STANDARD_CATEGORIES


def spend_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debits that count as spending, with ``spend`` as a positive amount."""
    return inputs.read_spend_with_merchant(spark, data_dir).select(
        "line_id", "account_id", "date", "month", "category", "merchant", "spend"
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income, spend, savings and savings rate across all statements."""
    return spending.summary(inputs.read_cleaned_transactions(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for every account, including dormant accounts."""
    accounts_df = inputs.table(spark, data_dir, "accounts").select(
        "account_id", "account_type"
    )
    return spending.summary(
        inputs.read_cleaned_transactions(spark, data_dir),
        PER_ACCOUNT,
        including=accounts_df,
    )


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by account, month and category."""
    return spending.monthly_category_spend(inputs.spend(spark, data_dir), PER_ACCOUNT)


def monthly_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spend to one row per month and one column per standard category."""
    categories = [
        name for name in (*STANDARD_CATEGORIES, UNCATEGORIZED) if name != INCOME
    ]
    columns = [name.lower().replace(" ", "_") for name in categories]
    pivot_df = spending.monthly_pivot(inputs.spend(spark, data_dir), categories)
    return pivot_df.toDF("month", "total", *columns).select("month", *columns, "total")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by all-time spend."""
    return spending.category_totals(inputs.spend(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by total spend."""
    return spending.top_merchants(
        inputs.read_spend_with_merchant(spark, data_dir), count=top_n
    )


def top_merchants_per_account(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by spend for each account."""
    return spending.top_merchants(
        inputs.read_spend_with_merchant(spark, data_dir), PER_ACCOUNT, top_n
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflow, spend and net cash flow across all accounts."""
    return spending.monthly_cash_flow(inputs.read_categorized(spark, data_dir))


def monthly_net_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's income, spend and net savings for months with spend."""
    return spending.monthly_net_savings(
        inputs.read_categorized(spark, data_dir), PER_ACCOUNT
    )


def saving_investing_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's monthly cash flow into consumption, investments and savings."""
    return spending.saving_investing_consumption(
        inputs.read_categorized(spark, data_dir), PER_ACCOUNT
    )


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by category for each account's five most recent months with spend."""
    return trends.recent_months(inputs.spend(spark, data_dir))


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per account and category, with deltas and a 3-month moving average."""
    return trends.spend_trend(inputs.spend(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring monthly payments such as rent, instalments, bills and subscriptions."""
    deduped_df = inputs.rules(spark, data_dir).categorize(
        inputs.distinct(spark, data_dir)
    )
    return trends.recurring_payments(with_merchant(spending.spend_rows(deduped_df)))


def payday_spend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by category and days since the last salary credit."""
    return trends.payday_spend_curve(inputs.read_categorized(spark, data_dir))


def payment_rail_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mix of UPI, card, mandate, cash, cheque and bank transfer payments."""
    return population.payment_rail_mix(
        inputs.read_cleaned_transactions(spark, data_dir)
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by city, category and month with all subtotals, for a dashboard."""
    accounts_df = inputs.table(spark, data_dir, "accounts")
    return population.spend_rollup(inputs.spend(spark, data_dir), accounts_df)


def peer_spend_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's monthly spend per category against all other accounts."""
    return population.peer_spend_ranks(inputs.spend(spark, data_dir))
