"""Test sketch estimates against exact results, with enough rows to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from ledgerloom.operators import sketches
from ledgerloom.plans import estimates, inputs
from ledgerloom.sources.store import Store
from tests.support import collect_tuples


@pytest.fixture(scope="module", params=["many", "awkward"])
def spend(request, spark, awkward_dir):
    """Return spend rows as a DataFrame and a list. The "many" case has a long tail of merchants."""

    def hash_uniform(seed):
        return (pmod(xxhash64("id", lit(seed)), lit(10**6)) + 1) / 10**6

    if request.param == "many":
        df = spark.range(200_000, numPartitions=8).select(
            (col("id") % 60_000).alias("account_id"),
            when(hash_uniform(1) < 0.4, "2024-12").otherwise("2025-01").alias("month"),
            when(hash_uniform(2) < 0.0001, "Rare")
            .otherwise("Common")
            .alias("category"),
            floor(hash_uniform(3) ** -12 % 1e15).cast("string").alias("merchant"),
            (10 / hash_uniform(4)).cast("decimal(18, 2)").alias("spend"),
        )
    else:
        df = inputs.read_spend_with_merchant(spark, awkward_dir)
    return df, df.toArrow().to_pylist()


def test_quantile_rank_error_is_within_half_a_percent(spend):
    df, rows = spend
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["spend"]):
        for month in (row["month"], "ALL"):
            groups[row["category"], month].append(row["spend"])

    actual = sketches.estimate_spend_quantiles(df).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        amounts = groups[row.category, row.month]
        assert row.transactions == len(amounts)
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in sketches.QUANTILES.items():
            assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts)
            assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * len(amounts)


def test_distinct_payer_estimates_are_within_five_percent(spend):
    df, rows = spend
    payments = defaultdict(list)
    for row in rows:
        for period in (row["month"][:4], "ALL"):
            payments[row["merchant"], period].append(row["account_id"])

    actual = (
        sketches.estimate_payers_by_period(sketches.payer_sketches(df))
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(payments)
    for row in actual:
        accounts = payments[row["merchant"], row["period"]]
        assert row["transactions"] == len(accounts)
        assert abs(row["payers"] - len(set(accounts))) <= 0.05 * len(set(accounts))


def test_finds_frequent_merchants_and_excludes_rare_ones(spend):
    df, rows = spend
    counts = Counter(row["merchant"] for row in rows)
    actual = sketches.find_frequent_merchants(df).collect()
    frequent = {name for name, count in counts.items() if count >= 0.005 * len(rows)}
    assert frequent <= {row.merchant for row in actual}
    for merchant, estimate, total_count in actual:
        assert counts[merchant] >= 0.004 * len(rows)
        assert abs(estimate - counts[merchant]) <= 0.001 * len(rows)
        assert total_count == len(rows)


def test_stored_sketches_estimate_payers_for_selected_years(
    spark, awkward_dir, tmp_path
):
    estimates.approx_distinct_payers(spark, awkward_dir, str(tmp_path))
    sketches_df = Store(spark, str(tmp_path)).read("payer_sketches")
    spend_2024_df = inputs.read_spend_with_merchant(spark, awkward_dir).filter(
        year("date") == 2024
    )
    exact_df = spend_2024_df.groupBy("merchant").agg(
        F.count("*"), count_distinct("account_id")
    )
    assert collect_tuples(
        sketches.estimate_payers_in_years(sketches_df, [1999, 2024])
    ) == collect_tuples(exact_df)
