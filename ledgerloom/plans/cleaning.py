"""Queries that clean the stored statement lines and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import extracts
from ledgerloom.jobs.notices import warn_dropped_lines
from ledgerloom.operators import cleaning
from ledgerloom.plans import inputs
from ledgerloom.session import new_work_folder


def tidy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed transactions with a signed amount; warn of lines dropped for invalid dates."""
    warn_dropped_lines(
        cleaning.get_rejected_lines(inputs.table(spark, data_dir, "statement_lines"))
    )
    return inputs.read_cleaned_transactions(spark, data_dir)


def rejected_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine rejected lines for repair and return them with their rejection reasons."""
    lines_df = inputs.table(spark, data_dir, "statement_lines").drop("landed_at")
    store = extracts.quarantine(
        lines_df, folder or new_work_folder(spark, "quarantine")
    )
    return store.read("quarantine")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped lines, silent changes and remaining credits and debits per statement."""
    return cleaning.cleaning_audit(inputs.lines(spark, data_dir))


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statement for month-first dates, which a day-first load would misparse."""
    return cleaning.date_order_audit(inputs.table(spark, data_dir, "statement_lines"))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions across overlapping or re-uploaded statements."""
    return inputs.distinct(spark, data_dir)


def date_sorted_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all cleaned transactions in date order with zero-based row numbers."""
    folder = folder or new_work_folder(spark, "export")
    exported_df = extracts.export_by_date(inputs.lines(spark, data_dir), folder).read(
        "transactions"
    )
    return exported_df.select(
        "row_no", "line_id", "account_id", "date", "narration", "amount"
    )
