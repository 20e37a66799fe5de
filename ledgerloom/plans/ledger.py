"""Queries that build and maintain stored tables in the shared folder.

Queries that modify a stored table use an isolated copy, so they cannot affect each other.
"""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.cells import COMMON_DATE_FORMATS
from ledgerloom.jobs import ledger, monthly_spend
from ledgerloom.operators.frames import columns_except
from ledgerloom.plans import inputs
from ledgerloom.session import new_work_folder, get_shared_folder
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import InputTables


def get_or_build_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Store:
    """Return the ledger store for the live rules, rebuilding only if the lines or rules changed.

    Defaults to a path in the shared folder derived from a hash of the data folder's path.
    """
    tables = InputTables(spark, data_dir)
    if folder is None:
        digest = hashlib.sha256(tables.folder.encode()).hexdigest()
        folder = f"{get_shared_folder(spark)}/ledger-of-{digest[:16]}"
    return ledger.build(tables, inputs.rules(spark, data_dir), folder)


def build_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store cleaned, categorized lines as month-partitioned Parquet so later runs skip parsing."""
    return ledger.read(get_or_build_ledger(spark, data_dir, folder))


def mixed_date_layout_ledger(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    date_formats: tuple[str, ...] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Build one stored ledger from statements with mixed date formats, including month-first."""
    tables = InputTables(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    folder = folder or new_work_folder(spark, "ledger")
    df = ledger.read(
        ledger.build(tables, rules, folder, date_formats, detect_month_first=True)
    )
    return df.select(*columns_except(df, "date_layout"), "date_layout")


def recategorize_ledger(
    spark: SparkSession, data_dir: str, rule_set: str = "draft"
) -> DataFrame:
    """Apply an updated rule set and return the stored transactions whose category changed."""
    store = get_or_build_ledger(spark, data_dir, new_work_folder(spark, "ledger"))
    updated_rules = inputs.rules(spark, data_dir, rule_set)
    return ledger.recategorize(store, updated_rules).read("category_changes")


def apply_category_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override the stored ledger's rule-based categories with manual labels and return them."""
    store = get_or_build_ledger(spark, data_dir, new_work_folder(spark, "ledger"))
    ledger.apply_corrections(store, inputs.table(spark, data_dir, "category_labels"))
    is_corrected = (col("category") != col("rule_category")).alias("corrected")
    return store.read("ledger").select(
        "line_id", "rule_category", "label", "category", is_corrected
    )


def incremental_monthly_spend(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return monthly spend after a load up to ``first_run_at`` and an incremental update."""
    tables = InputTables(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    folder = new_work_folder(spark, "monthly-spend")
    monthly_spend.update(tables, rules, folder, before=first_run_at)
    return monthly_spend.read(monthly_spend.update(tables, rules, folder))
