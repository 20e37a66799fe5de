"""Common query inputs, derived from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import cleaning, spending
from ledgerloom.operators.categorize import (
    RuleBook,
    get_latest_labels,
    build_ledger_rows,
)
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.session import materialize_as_parquet
from ledgerloom.sources.tables import InputTables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return InputTables(spark, data_dir).read(name)


def rules(spark: SparkSession, data_dir: str, rule_set: str = "live") -> RuleBook:
    """Load a shared rule set for matching."""
    return RuleBook(InputTables(spark, data_dir).rules(rule_set))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw statement lines with their IDs."""
    return InputTables(spark, data_dir).lines().drop("landed_at")


def read_cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the statement lines that have a valid date."""
    return cleaning.clean_transactions(lines(spark, data_dir))


def read_narrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned transactions without amounts, for text-only queries."""
    return cleaning.clean_narrations(lines(spark, data_dir))


def distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned transactions, deduplicated across exports."""
    return cleaning.deduplicate_transactions(read_cleaned_transactions(spark, data_dir))


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned transactions with a manual ``label``, dropping the rest before cleaning."""
    labels_df = get_latest_labels(table(spark, data_dir, "category_labels"))
    return cleaning.clean_transactions(
        table(spark, data_dir, "statement_lines").join(labels_df, "line_id")
    )


def read_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned transactions categorized using the live rules."""
    return rules(spark, data_dir).categorize(read_cleaned_transactions(spark, data_dir))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned transactions enriched with a merchant and a category from the live rules."""
    return build_ledger_rows(
        read_cleaned_transactions(spark, data_dir), rules(spark, data_dir)
    )


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the categorized transactions that count as spending."""
    return spending.spend_rows(read_categorized(spark, data_dir))


def read_spend_with_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read spend rows enriched with a merchant."""
    return with_merchant(spend(spark, data_dir))


def materialize_spend(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize line ID, category, spend and any extra columns to avoid recomputing them."""
    spend_df = spend(spark, data_dir).select(
        "line_id", "category", "spend", *extra_columns
    )
    return materialize_as_parquet(spend_df)
