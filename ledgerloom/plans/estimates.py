"""Approximate queries that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import sketches
from ledgerloom.plans import inputs
from ledgerloom.session import new_work_folder
from ledgerloom.sources.store import Store, TableWrite


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend quantiles per category, by month and overall."""
    return sketches.estimate_spend_quantiles(inputs.spend(spark, data_dir))


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct paying accounts per merchant from stored, mergeable yearly sketches."""
    yearly_sketches_df = sketches.payer_sketches(
        inputs.read_spend_with_merchant(spark, data_dir)
    )
    store = Store(spark, folder or new_work_folder(spark, "payers"))
    store.commit({"payer_sketches": TableWrite(yearly_sketches_df, "year")})
    return sketches.estimate_payers_by_period(store.read("payer_sketches"))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 0.5% of all payments."""
    return sketches.find_frequent_merchants(
        inputs.read_spend_with_merchant(spark, data_dir)
    )
