"""Queries that detect spend outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import outliers
from ledgerloom.operators.merchants import with_merchant
from ledgerloom.operators.outliers import DEFAULT_THRESHOLD, OUTLIER_COLUMNS
from ledgerloom.plans import inputs
from ledgerloom.schema import PER_ACCOUNT


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier baseline: the mean and standard deviation of spend per category."""
    return outliers.category_stats(inputs.spend(spark, data_dir))


def scored_spend(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each spend row's z-score within its category and flag outliers."""
    scored_df = outliers.scored(
        inputs.materialize_spend(spark, data_dir), threshold=threshold
    )
    return scored_df.select("line_id", "category", "spend", "z_score", "is_outlier")


def category_outliers(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find spend rows more than ``threshold`` standard deviations from their category mean.

    Outliers are ranked across all accounts.
    """
    return _build_ranked_outliers(spark, data_dir, (), threshold)


def account_outliers(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find spend outliers within each account and category."""
    return _build_ranked_outliers(spark, data_dir, PER_ACCOUNT, threshold)


def trailing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend outliers relative to the account's trailing 90-day window."""
    return outliers.find_trailing_outliers(
        inputs.materialize_spend(spark, data_dir, "account_id", "date")
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend outliers relative to the category median, which is robust to extreme values."""
    return outliers.find_robust_outliers(inputs.materialize_spend(spark, data_dir))


def clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use iterative sigma clipping to find outliers masked by more extreme ones."""
    return outliers.find_sigma_clipped_outliers(inputs.spend(spark, data_dir))


def _build_ranked_outliers(
    spark: SparkSession, data_dir: str, group_keys: Sequence[str], threshold: float
) -> DataFrame:
    spend_df = inputs.materialize_spend(
        spark, data_dir, *group_keys, "date", "narration"
    )
    ranked_df = outliers.rank_outliers(
        outliers.scored(spend_df, group_keys, threshold), group_keys
    )
    return with_merchant(ranked_df).select("line_id", *group_keys, *OUTLIER_COLUMNS)
