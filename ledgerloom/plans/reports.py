"""Queries that build report tables and format report pages as text."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import reports
from ledgerloom.operators import outliers, reporting, spending
from ledgerloom.operators.categorize import categorize_with_account_rules
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.plans import inputs
from ledgerloom.plans.ledger import get_or_build_ledger
from ledgerloom.schema import PER_ACCOUNT
from ledgerloom.session import new_work_folder


def account_report_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the five per-account report tables and return them unpivoted to one row per metric."""
    folder = folder or new_work_folder(spark, "report")
    store = reports.account_reports(inputs.ledger(spark, data_dir), folder)
    tables = {name: store.read(name) for name in reporting.REPORT_TABLES}
    return reporting.unpivot_report_tables(tables, PER_ACCOUNT)


def single_month_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    month: str = "2025-03",
) -> DataFrame:
    """Build a report across all accounts from one month's partition of the stored ledger."""
    reports.validate_month(month)
    store = reports.month_report(
        get_or_build_ledger(spark, data_dir),
        month,
        folder or new_work_folder(spark, "month-report"),
    )
    sections = ("summary", "category_totals", "top_merchants", "outliers")
    return reporting.unpivot_report_tables(
        {name: store.read(name) for name in sections}
    )


def exploration_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis and return row counts, spend and outliers per category."""
    folder = folder or new_work_folder(spark, "exploration")
    return reports.explore(inputs.ledger(spark, data_dir), folder).read("categories")


def own_category_pivot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pivot each account's monthly spend on only the categories it uses, including custom ones."""
    account_rules_df = inputs.table(spark, data_dir, "account_rules")
    shared_rules = inputs.rules(spark, data_dir)
    categorized_df = categorize_with_account_rules(
        inputs.read_cleaned_transactions(spark, data_dir),
        account_rules_df,
        shared_rules,
    )
    folder = folder or new_work_folder(spark, "pivots")
    return reports.write_category_pivots(
        spending.spend_rows(categorized_df), folder
    ).read("account_pivots")


def summary_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's summary metrics for its summary page."""
    summary_df = spending.summary(
        inputs.read_cleaned_transactions(spark, data_dir), PER_ACCOUNT
    )
    return reporting.summary_page(summary_df, PER_ACCOUNT)


def outlier_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's top 20 outliers for its outlier page."""
    spend_df = inputs.materialize_spend(
        spark, data_dir, "account_id", "date", "narration"
    )
    scored_df = outliers.scored(spend_df, PER_ACCOUNT)
    top_outliers_df = outliers.get_top_outliers(
        scored_df, PER_ACCOUNT, reporting.MAX_OUTLIERS_PER_PAGE
    )
    return reporting.outlier_page(with_merchant(top_outliers_df), PER_ACCOUNT)
