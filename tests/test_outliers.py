"""Test outlier detection edge cases involving floating-point precision and small groups."""

import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerloom.operators import outliers
from ledgerloom.operators.frames import from_rows
from tests.support import collect_tuples


def make_spend_df(spark, day_offsets=None, **amounts_by_category):
    """Build a spend DataFrame for one account, with consecutive dates by default."""
    rows = [
        (name, Decimal(str(amount)))
        for name, amounts in amounts_by_category.items()
        for amount in amounts
    ]
    dated_rows = [
        (i, 1, date(2025, 1, 1) + timedelta(day_offsets[i] if day_offsets else i), *row)
        for i, row in enumerate(rows)
    ]
    schema = "line_id bigint, account_id bigint, date date, category string, spend decimal(18, 2)"
    return from_rows(spark, dated_rows, schema).repartition(5)


def test_single_row_and_zero_variance_groups_have_null_z_scores(spark):
    spend_df = make_spend_df(spark, single=[5], equal=[0.1] * 23)
    assert collect_tuples(outliers.category_stats(spend_df), "category", "cat_std") == [
        ("equal", 0.0),
        ("single", None),
    ]
    assert set(collect_tuples(outliers.scored(spend_df), "z_score", "is_outlier")) == {
        (None, False)
    }
    assert outliers.find_sigma_clipped_outliers(spend_df).isEmpty()


@pytest.mark.parametrize("threshold, flagged", [(2.0, []), (1.99, [(0, 2), (8, 1)])])
def test_z_score_threshold_is_exclusive(spark, threshold, flagged):
    spend_df = make_spend_df(spark, exactly_two=[0.2, *[0.3] * 7, 0.4])
    ranked_df = outliers.rank_outliers(outliers.scored(spend_df, threshold=threshold))
    assert collect_tuples(ranked_df, "line_id", "place") == flagged


def test_high_only_excludes_low_outliers(spark):
    spend_df = make_spend_df(spark, both_ways=[1, *[50] * 20, 99])
    assert collect_tuples(
        outliers.scored(spend_df, high_only=True).filter("is_outlier"), "spend"
    ) == [(99,)]


def test_trailing_baseline_covers_previous_90_days_excluding_current_day(spark):
    spend_df = make_spend_df(
        spark, [0, 1, 50, 60, 70, 90, 91, 91], rent=[500, 10, 11, 10, 11, 10, 30, 11]
    )
    actual = collect_tuples(
        outliers.find_trailing_outliers(spend_df),
        "line_id",
        "baseline_rows",
        "baseline_mean",
    )
    assert actual == [(6, 5, pytest.approx(10.4))]


@pytest.mark.parametrize(
    "history",
    [
        ["98765432.10"] * 5 + ["98765432.11"],
        ["999999999999999.99", "900000000000000.00"] * 6000,
    ],
    ids=["one paisa apart", "squares overflow"],
)
def test_trailing_stddev_is_numerically_stable(spark, history):
    spend_df = make_spend_df(spark, [0] * len(history) + [1], rent=[*history, 1])
    (outlier,) = outliers.find_trailing_outliers(spend_df).collect()
    expected_std = statistics.stdev(map(Decimal, history))
    assert outlier.baseline_std == pytest.approx(float(expected_std), rel=1e-9)


def test_zero_median_absolute_deviation_flags_no_outliers(spark):
    spend_df = make_spend_df(spark, fixed=[5, 5, 5, 900], varied=[1, 2, 3, 900])
    actual = collect_tuples(
        outliers.find_robust_outliers(spend_df), "line_id", "cat_median", "cat_mad"
    )
    assert actual == [(7, 2.5, 1.0)]


def test_sigma_clipping_finds_masked_outliers_for_up_to_five_iterations(spark):
    spend_df = make_spend_df(
        spark, shopping=[*(10**power for power in range(14, 2, -2)), *[10, 11] * 20]
    )
    actual = collect_tuples(
        outliers.find_sigma_clipped_outliers(spend_df), "line_id", "removed_in_round"
    )
    assert actual == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]
