"""Per-account anomaly scoring of payments across four facets.

The model learns the distribution of amount, time of month and payment rail per account and
category, and how often each account pays its infrequent merchants. Each facet yields a surprisal:
roughly the log-likelihood ratio of a typical payment to the observed one. The score is their sum,
so a payment that is mildly anomalous on every facet can outrank one that is only large.

Amount, timing and rail are scored against leave-one-out account statistics. These are smoothed
with priors from all accounts, so scores for short histories are neither insensitive nor noisy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    element_at,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    struct,
    weekday,
)

from ledgerloom.functions import narration
from ledgerloom.functions.money import safe_divide
from ledgerloom.operators.frames import with_computed
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.session import materialize

FACETS = ("amount", "merchant", "timing", "rail")

# Number of values per categorical facet. Timing is the third of the month by weekday or weekend.
_FACET_CARDINALITY = {"timing": 6, "rail": len(narration.RAILS)}
# Weight of the cross-account prior, as a pseudo-count of the account's own payments.
_PRIOR_PAYMENTS = {"amount": 1, "timing": 6, "rail": 3}

# Log amounts are modeled with Student's t, whose heavy tails tolerate occasional large purchases.
_DEGREES_OF_FREEDOM = 6
# Variance floor: even a fixed bill can vary by a few percent.
_MIN_VARIANCE = 0.05**2


def anomaly_scores(spend: DataFrame) -> DataFrame:
    """Return each payment's facet surprisals, their sum ``anomaly_score``, and ``main_reason``."""
    columns = ["line_id", "account_id", "date", "category", "merchant", "rail", "spend"]
    df = materialize(
        spend.withColumn("rail", narration.rail(col("narration"))).select(*columns)
    )
    third_of_month = least(floor((dayofmonth("date") - 1) / 10), lit(2))
    rail_index = array_position(lit(list(narration.RAILS)), col("rail")) - 1
    payments = df.withColumns(
        {
            "size": log("spend"),
            "timing_choice": (
                third_of_month * 2 + (weekday("date") >= 5).cast("int")
            ).cast("int"),
            "rail_choice": rail_index.cast("int"),
        }
    )

    account_stats = Lookup(_account_category_stats(payments))
    priors = lookup(_category_priors(account_stats.rows))
    scored = with_computed(
        payments.join(account_stats.joinable, ["account_id", "category"]).join(
            priors, "category"
        ),
        columns,
        amount_surprise=_amount_surprisal(),
        **{
            f"{facet}_surprise": _categorical_surprisal(facet)
            for facet in _FACET_CARDINALITY
        },
    ).join(lookup(_merchant_surprisals(df)), ["account_id", "merchant"])
    surprisals = [col(f"{facet}_surprise") for facet in FACETS]
    max_position = array_position(array(*surprisals), greatest(*surprisals)).cast("int")
    return scored.select(
        *columns,
        *surprisals,
        sum(surprisals).alias("anomaly_score"),
        element_at(lit(list(FACETS)), max_position).alias("main_reason"),
    )


def review_agreement(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall against reviews for scores >= each integer ``threshold``.

    Uses each payment's latest verdict, preferring 'unusual' on ties, and excludes unsure ones.
    Anomalous lines are reviewed more often, so ``precision`` is higher than over all payments.
    """
    latest_verdicts = (
        reviews.filter(isnotnull("verdict"))
        .groupBy("line_id")
        .agg(F.max(struct("reviewed_at", "verdict"))["verdict"].alias("verdict"))
        .filter(col("verdict").isin("expected", "unusual"))
    )
    # An unpartitioned window is safe: log-scale scores yield at most a few hundred thresholds.
    window = Window.orderBy(desc("threshold"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged, confirmed = (F.sum(name).over(window) for name in ("reviewed", "unusual"))
    return (
        scores.join(latest_verdicts, "line_id")
        .groupBy(floor("anomaly_score").alias("threshold"))
        .agg(
            count("*").alias("reviewed"),
            count_if(col("verdict") == "unusual").alias("unusual"),
        )
        .select(
            "threshold",
            flagged.alias("flagged"),
            confirmed.alias("confirmed"),
            safe_divide(confirmed, flagged).alias("precision"),
            safe_divide(confirmed, F.sum("unusual").over(full_window)).alias("recall"),
        )
    )


def _account_category_stats(payments: DataFrame) -> DataFrame:
    """Aggregate sufficient statistics per account and category into the ``own`` struct."""
    log_amount = col("size")
    counts = [
        array(*(count_if(col(f"{facet}_choice") == i) for i in range(levels))).alias(
            facet
        )
        for facet, levels in _FACET_CARDINALITY.items()
    ]
    sums = (
        count("*").alias("rows"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount**2).alias("squares"),
    )
    return payments.groupBy("account_id", "category").agg(
        struct(*sums, *counts).alias("own")
    )


def _category_priors(account_stats: DataFrame) -> DataFrame:
    """Pool account statistics into per-payment averages (``common``) for each category."""
    row_count = F.sum("own.rows")
    means = [
        (F.sum(f"own.{name}") / row_count).alias(name) for name in ("sizes", "squares")
    ]
    shares = [
        array(
            *(
                (F.sum(get(f"own.{facet}", i)) + 1) / (row_count + levels)
                for i in range(levels)
            )
        ).alias(facet)
        for facet, levels in _FACET_CARDINALITY.items()
    ]
    return account_stats.groupBy("category").agg(
        struct(*means, *shares).alias("common")
    )


def _amount_surprisal() -> Column:
    log_amount = col("size")
    prior_count = _PRIOR_PAYMENTS["amount"]
    n = col("own.rows") - 1 + prior_count
    mean = (col("own.sizes") - log_amount + col("common.sizes") * prior_count) / n
    mean_square = (
        col("own.squares") - log_amount**2 + col("common.squares") * prior_count
    ) / n
    variance = greatest(mean_square - mean**2, lit(_MIN_VARIANCE))
    dof = _DEGREES_OF_FREEDOM
    return log1p((log_amount - mean) ** 2 / variance / dof) * ((dof + 1) / 2)


def _categorical_surprisal(facet: str) -> Column:
    """Return the log frequency ratio of the account's most common value to the observed one."""
    observed = col(f"{facet}_choice")

    def smoothed_count(value: Column) -> Column:
        leave_one_out_count = get(f"own.{facet}", value) - (value == observed).cast(
            "int"
        )
        return (
            leave_one_out_count + get(f"common.{facet}", value) * _PRIOR_PAYMENTS[facet]
        )

    max_count = greatest(
        *(smoothed_count(lit(i)) for i in range(_FACET_CARDINALITY[facet]))
    )
    return log(max_count / smoothed_count(observed))


def _merchant_surprisals(df: DataFrame) -> DataFrame:
    """Score merchants by the share of an account's payments to equally or less frequent merchants.

    Each window partition has one row per distinct visit count: at most sqrt(2 * payments) rows.
    """
    visits = materialize(
        df.groupBy("account_id", "merchant").agg(count("*").alias("visits"))
    )
    window = Window.partitionBy("account_id")
    cumulative_count = F.sum("payments").over(window.orderBy("visits"))
    surprisals = (
        visits.groupBy("account_id", "visits")
        .agg(F.sum("visits").alias("payments"))
        .withColumn(
            "merchant_surprise", log(F.sum("payments").over(window) / cumulative_count)
        )
    )
    return visits.join(lookup(surprisals), ["account_id", "visits"]).drop(
        "visits", "payments"
    )
