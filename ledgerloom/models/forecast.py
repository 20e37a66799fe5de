"""Forecast each account's spend for the next month.

The forecast is a recency-weighted median of all the account's earlier months. One large purchase or
a statement loaded twice would skew a mean, and a naive last-month forecast even more.
Months with no spend are excluded because they almost always indicate a missing statement.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from ledgerloom.functions.dates import month_diff
from ledgerloom.functions.money import total
from ledgerloom.session import materialize
from ledgerloom.sources.store import Store

log = logging.getLogger(__name__)


def forecast_spend(spend: DataFrame, month: str, half_life: float = 12) -> DataFrame:
    """Return the ``forecast`` for a ``yyyy-MM`` month for accounts with spend in the prior month.

    A month's weight halves every ``half_life`` months. The output also includes
    ``last_month_spend`` and, if available, the target month's ``actual_spend``, which does not
    affect the other columns.
    """
    age, amount = col("months_back"), col("spend")
    weight = when(age >= 1, F.pow(0.5, age / half_life))
    window = Window.partitionBy("account_id")
    reaches_median = 2 * F.sum(weight).over(window.orderBy(amount)) >= F.sum(
        weight
    ).over(window)
    return (
        spend.withColumn(
            "months_back", month_diff(lit(month).cast("date"), col("date"))
        )
        .filter(age >= 0)
        .groupBy("account_id", age)
        .agg(total(amount).alias("spend"))
        .withColumn("upper_half", when((age >= 1) & reaches_median, amount))
        .groupBy("account_id")
        .agg(
            F.max(when(age == 1, amount)).alias("last_month_spend"),
            F.min("upper_half").cast("double").alias("forecast"),
            F.max(when(age == 0, amount)).alias("actual_spend"),
        )
        .filter(isnotnull("last_month_spend"))
    )


def publish(forecasts: DataFrame, store: Store) -> Store:
    """Save ``forecasts`` and an ``errors`` table comparing their MAE with a last-month baseline."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col).cast("double") - col("actual_spend")))

    forecasts = materialize(forecasts)
    errors = forecasts.agg(
        count("actual_spend").alias("accounts"),
        mean_absolute_error("forecast").alias("forecast_error"),
        mean_absolute_error("last_month_spend").alias("last_month_error"),
    )
    store.commit({"forecasts": forecasts.drop("actual_spend"), "errors": errors})

    metrics = store.read("errors").first()
    if metrics.accounts:
        log.info(
            "Mean error over %d accounts: forecast %.2f, last month %.2f", *metrics
        )
    return store
