"""Queries that extract and resolve merchant names."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import merchants
from ledgerloom.plans import inputs


def extract_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the merchant or payee from each narration."""
    return merchants.with_merchant(inputs.read_narrations(spark, data_dir)).select(
        "line_id", "merchant"
    )


def parse_narration_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse narrations into payment rail, address, bank code, reference, remark and masked card."""
    return merchants.with_payment_fields(
        inputs.read_narrations(spark, data_dir)
    ).select("line_id", "rail", "address", "bank_code", "payment_ref", "remark", "card")


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant name pairs with an edit distance of 1, which are likely the same merchant."""
    return merchants.find_similar_names(inputs.read_narrations(spark, data_dir))


def merchant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map merchant aliases linked by shared payment addresses to a canonical name."""
    return merchants.group_aliases(inputs.read_narrations(spark, data_dir))
