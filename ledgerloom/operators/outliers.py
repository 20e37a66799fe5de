"""Detect spend outliers within each category.

Each method aggregates the spend rows to baseline statistics per group and joins them back. A
window partitioned by category would instead limit parallelism to the number of categories.

The input is therefore scanned more than once, so pass a stored or materialized DataFrame. The
exception is sigma clipping, which materializes its own copy.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftright,
    sqrt,
    stddev_samp,
    unix_date,
    when,
)

from ledgerloom.functions import moments
from ledgerloom.functions.money import safe_divide
from ledgerloom.functions.scores import SCORE_TOLERANCE, exceeds_threshold, z_score
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.operators.ordering import (
    cumulative_distribution,
    compute_doubled_medians,
    with_global_row_number,
    running,
    top,
)
from ledgerloom.session import materialize, materialize_as_parquet

DEFAULT_THRESHOLD = 2.0

# Output columns of an outlier listing, in addition to the identifying columns.
OUTLIER_COLUMNS = (
    "date",
    "narration",
    "category",
    "merchant",
    "spend",
    "cat_mean",
    "cat_std",
    "z_score",
    "place",
)

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_STD = 0.6745
_QUARTERS_PER_RUPEE = 400


def category_stats(spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean and sample standard deviation of spend per category.

    The standard deviation is null for a single row. It is set to exactly 0 when all amounts are
    equal, since floating-point error could otherwise flag all of them as outliers.
    """
    row_count = F.count("*")
    all_equal = (row_count > 1) & (F.min("spend") == F.max("spend"))
    return spend.groupBy(*by, "category").agg(
        row_count.alias("transactions"),
        safe_divide(F.sum("spend"), row_count).alias("cat_mean"),
        when(all_equal, 0.0).otherwise(stddev_samp("spend")).alias("cat_std"),
    )


def category_stats_from_sums(
    monthly_sums: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Derive :func:`category_stats` from the output of ``spending.monthly_sums``.

    Adds the within-month and between-month sums of squares to avoid catastrophic cancellation.
    """
    category_window = Window.partitionBy(*by, "category")
    count = col("spend_rows")
    mean = safe_divide(
        F.sum("spend").over(category_window), F.sum(count).over(category_window)
    )
    squared_deviations = count * (
        col("variance") + (safe_divide(col("spend"), count) - col("cat_mean")) ** 2
    )
    row_count = F.sum(count)
    sum_of_squares = when(
        F.min("lowest") < F.max("highest"), F.sum(squared_deviations)
    ).otherwise(0.0)
    return (
        monthly_sums.filter(count > 0)
        .withColumn("cat_mean", mean)
        .groupBy(*by, "category", "cat_mean")
        .agg(
            row_count.alias("transactions"),
            sqrt(safe_divide(sum_of_squares, row_count - 1)).alias("cat_std"),
        )
    )


def scored(
    spend: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    stats: DataFrame | None = None,
    high_only: bool = False,
) -> DataFrame:
    """Add ``cat_mean``, ``cat_std``, ``z_score`` and ``is_outlier`` (two-sided by default).

    The baseline is computed from the input unless ``stats`` supplies precomputed
    :func:`category_stats`, in which case rows whose group is missing from ``stats`` are dropped.
    """
    if stats is None:
        stats = lookup(category_stats(spend, by))
    score = z_score(col("spend"), col("cat_mean"), col("cat_std"))
    is_outlier = exceeds_threshold(
        when(score > 0, score) if high_only else score, threshold
    )
    return spend.join(stats.drop("transactions"), [*by, "category"]).withColumns(
        {"z_score": score, "is_outlier": is_outlier}
    )


def rank_outliers(scored_spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows flagged by :func:`scored`, ranked by descending z-score in ``place``."""
    flagged = materialize(scored_spend.filter("is_outlier"))
    if not by:
        return with_global_row_number(flagged, _score_desc_order(), "place", first=1)
    return running(flagged, by, _score_desc_order(), {"place": (F.sum, lit(1))})


def get_top_outliers(
    scored_spend: DataFrame, by: Sequence[str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group of :func:`rank_outliers`, without a full ranking."""
    return top(scored_spend.filter("is_outlier"), by, _score_desc_order(), top_n)


def find_trailing_outliers(
    spend: DataFrame,
    window_days: int = 90,
    min_rows: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find outliers against a trailing window of spend for the same account and category.

    The window runs over daily aggregates, so it holds at most ``window_days`` rows. Only days whose
    minimum or maximum spend is an outlier are joined back to the transactions.
    """

    def score(column: str) -> Column:
        return z_score(col(column), col("baseline_mean"), col("baseline_std"))

    def is_outlier(column: str) -> Column:
        return exceeds_threshold(score(column), threshold)

    daily_keys = ["account_id", "category", "date"]
    window = Window.partitionBy("account_id", "category").orderBy(unix_date("date"))
    outlier_days = (
        spend.groupBy(*daily_keys)
        .agg(*moments.moment_aggregates(col("spend")))
        .select(
            *daily_keys,
            col("lowest").alias("day_lowest"),
            col("highest").alias("day_highest"),
            *moments.merge_over_window(window.rangeBetween(-window_days, -1)),
        )
        .filter(col("rows") >= min_rows)
        .withColumns(
            {"baseline_mean": moments.mean(), "baseline_std": moments.sample_stddev()}
        )
        .filter(is_outlier("day_lowest") | is_outlier("day_highest"))
        .select(
            *daily_keys,
            col("rows").alias("baseline_rows"),
            "baseline_mean",
            "baseline_std",
        )
    )
    return (
        spend.join(lookup(outlier_days), daily_keys)
        .filter(is_outlier("spend"))
        .select(
            "line_id",
            "account_id",
            "date",
            "category",
            "spend",
            "baseline_rows",
            "baseline_mean",
            "baseline_std",
            score("spend").alias("z_score"),
        )
    )


def find_robust_outliers(spend: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find outliers using each category's exact median and median absolute deviation (MAD).

    Both medians are computed from per-category value counts. Amounts are scaled to quarter paise
    so they remain integers after being halved twice; integers sort much faster than wide decimals.
    """

    def compute_median(counts: DataFrame, value_column: str, alias: str) -> DataFrame:
        doubled_medians = compute_doubled_medians(
            cumulative_distribution(counts, ["category"], value_column),
            ["category"],
            value_column,
        )
        return lookup(
            doubled_medians.select("category", shiftright("middle_sum", 1).alias(alias))
        )

    quarter_paise = (col("spend") * _QUARTERS_PER_RUPEE).cast("bigint")
    deviation = col("quarters") - col("median")
    scaled_spend = spend.withColumn("quarters", quarter_paise)
    amount_counts = materialize(
        scaled_spend.groupBy("category", "quarters").agg(F.count("*").alias("rows_at"))
    )
    medians = compute_median(amount_counts, "quarters", "median")
    deviation_counts = (
        amount_counts.join(medians, "category")
        .groupBy("category", F.abs(deviation).alias("distance"))
        .agg(F.sum("rows_at").alias("rows_at"))
    )
    return (
        scaled_spend.join(medians, "category")
        .join(compute_median(deviation_counts, "distance", "mad"), "category")
        .select(
            "line_id",
            "category",
            "spend",
            (col("median") / _QUARTERS_PER_RUPEE).alias("cat_median"),
            (col("mad") / _QUARTERS_PER_RUPEE).alias("cat_mad"),
            (safe_divide(deviation, col("mad")) * _MAD_PER_STD).alias("robust_z"),
        )
        .filter(exceeds_threshold(col("robust_z"), threshold))
    )


def find_sigma_clipped_outliers(
    spend: DataFrame, threshold: float = 3.0, max_iterations: int = 5
) -> DataFrame:
    """Iteratively remove outliers and rescore the rest, exposing those masked by larger ones.

    The rows remaining in a category always form a range of amounts. A narrow projection is
    therefore written once; each iteration scans two columns and carries forward only the bounds.
    """
    if max_iterations < 1:
        raise ValueError("Clipping needs at least one pass")

    amount = col("spend")
    mean = col("cat_mean")
    std = col("cat_std")
    max_deviation = when(std > 0, std * (threshold + SCORE_TOLERANCE)).otherwise(
        math.inf
    )
    bound_columns = {
        "low": greatest("was_low", mean - max_deviation),
        "high": least("was_high", mean + max_deviation),
    }
    in_previous_bounds = amount.between(col("was_low"), col("was_high"))
    in_current_bounds = amount.between(col("low"), col("high"))

    projected = materialize_as_parquet(
        spend.select(
            "line_id", "category", amount.alias("exact_spend"), amount.cast("double")
        )
    )
    iteration_stats, previous_count = [], None
    remaining = projected.withColumns(
        {"was_low": lit(-math.inf), "was_high": lit(math.inf)}
    )
    for iteration in range(1, max_iterations + 1):
        stats = Lookup(
            category_stats(remaining, ["was_low", "was_high"]).withColumns(
                bound_columns
            ),
            rows=F.sum("transactions"),
        )
        if iteration_stats and stats.measured["rows"] == previous_count:
            break
        iteration_stats.append(
            stats.rows.withColumn("removed_in_round", lit(iteration))
        )
        previous_count = stats.measured["rows"]
        bounds = stats.joinable.select("category", *bound_columns).toDF(
            "category", "was_low", "was_high"
        )
        remaining = projected.join(bounds, "category").filter(in_previous_bounds)

    return (
        projected.join(lookup(union_by_name(iteration_stats)), "category")
        .filter(in_previous_bounds & ~in_current_bounds)
        .select(
            "line_id",
            "category",
            col("exact_spend").alias("spend"),
            "removed_in_round",
            z_score(amount, mean, std).alias("z_score"),
        )
    )


def _score_desc_order() -> list[Column | str]:
    """Order by descending z-score, rounded to six decimals so float noise cannot affect ranks."""
    return [-F.round("z_score", 6), "line_id"]
