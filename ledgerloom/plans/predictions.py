"""Queries that fit a model and store the model or its metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.jobs.reports import validate_month
from ledgerloom.models import anomalies, forecast, segments
from ledgerloom.models.categorizer import Categorizer
from ledgerloom.plans import inputs
from ledgerloom.session import materialize, new_work_folder
from ledgerloom.sources.store import Store


def learned_categorizer(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    training_cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on labeled transactions before the cutoff and predict categories from that date on."""
    rules = inputs.rules(spark, data_dir)

    def with_rule_category(df: DataFrame, *extra_columns: str) -> DataFrame:
        rule_category = col("category").alias("rule_category")
        return rules.categorize(df).select(
            *extra_columns, "narration", "amount", rule_category
        )

    is_train = col("date") < training_cutoff
    labeled_df = materialize(
        with_rule_category(inputs.labeled(spark, data_dir), "date", "label")
    )
    model = Categorizer.fit(labeled_df.filter(is_train))
    model.publish(
        _store(spark, folder, "categorizer"), held_out=labeled_df.filter(~is_train)
    )
    inference_df = with_rule_category(
        inputs.read_cleaned_transactions(spark, data_dir).filter(~is_train), "line_id"
    )
    return model.predict(inference_df).drop("narration", "amount")


def account_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by their share of spend in each category."""
    segmentation = segments.segment_accounts(inputs.spend(spark, data_dir))
    _store(spark, folder, "segments").commit({"segments": segmentation.segments})
    return segmentation.accounts


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    month: str = "2025-12",
    half_life: float = 12,
) -> DataFrame:
    """Forecast each active account's spend for ``month`` from the preceding months."""
    spend_df = inputs.spend(spark, data_dir)
    forecasts = forecast.forecast_spend(spend_df, validate_month(month), half_life)
    return forecast.publish(forecasts, _store(spark, folder, "forecast")).read(
        "forecasts"
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score spend anomalies per account using amount, merchant, timing and payment rail."""
    return anomalies.anomaly_scores(inputs.read_spend_with_merchant(spark, data_dir))


def anomaly_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly precision and recall at each threshold against account holder reviews."""
    reviews_df = inputs.table(spark, data_dir, "spend_reviews")
    return anomalies.review_agreement(
        learned_anomaly_scores(spark, data_dir), reviews_df
    )


def _store(spark: SparkSession, folder: str | None, purpose: str) -> Store:
    return Store(spark, folder or new_work_folder(spark, purpose))
