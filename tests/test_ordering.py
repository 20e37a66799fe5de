"""Test range-partitioned ranks, running totals and medians against plain Python."""

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from ledgerloom.operators import ordering
from ledgerloom.operators.frames import from_rows
from tests.support import collect_tuples

SCHEMA = "team int, turn int, size decimal(18, 2)"


@pytest.fixture
def rows(settings):
    """Return skewed rows, most of them in one team that spans many small partitions."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    sizes = [Decimal(int(10 ** rng.uniform(-1, 16))) / 100 for _ in range(60)]
    teams = [0] * 300 + [1] * 41 + [2, 2, 3]
    return sorted(
        zip(teams, rng.sample(range(-500, 500), len(teams)), rng.choices(sizes, k=344))
    )


@pytest.mark.parametrize("include_own_row", [True, False])
@pytest.mark.parametrize("sampled", [True, False])
def test_running_totals_accumulate_across_partitions(
    spark, rows, sampled, include_own_row
):
    size_col = col("size")
    result_df = ordering.running(
        from_rows(spark, rows, SCHEMA),
        ["team"],
        ["turn"],
        {"sum": (F.sum, size_col), "min": (F.min, size_col), "max": (F.max, size_col)},
        include_own_row=include_own_row,
        slice_by=None if sampled else floor(col("turn") / 37),
    )

    def compute_expected(team, turn):
        sizes = [
            row[2] for row in rows if row[0] == team and row[1] < turn + include_own_row
        ]
        return (sum(sizes), min(sizes), max(sizes)) if sizes else (None, None, None)

    assert collect_tuples(result_df) == [
        (*row, *compute_expected(*row[:2])) for row in rows
    ]


def test_skewed_running_totals_are_correct_for_large_and_small_groups(spark, rows):
    df = from_rows(spark, rows, SCHEMA)
    aggregations = {"sum": (F.sum, col("size"))}
    result_df = ordering.with_skewed_running_totals(
        df, ["team"], ["turn"], aggregations
    )
    assert collect_tuples(result_df) == [
        (
            *row,
            sum(size for team, turn, size in rows if team == row[0] and turn <= row[1]),
        )
        for row in rows
    ]


def test_global_row_numbers_are_consecutive_and_ordered(spark, rows):
    numbered_df = ordering.with_global_row_number(
        from_rows(spark, rows, SCHEMA), [-col("size"), "turn"], "place", first=1
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert numbered_df.collect() == [
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    ]


def test_distribution_and_medians_are_exact(spark, rows):
    df = from_rows(spark, rows, SCHEMA)
    counts_df = df.groupBy("team", "size").agg(count("*").alias("rows_at"))
    distribution_df = ordering.cumulative_distribution(counts_df, ["team"], "size")
    sizes_by_team = {
        team: [row[2] for row in rows if row[0] == team] for team in range(4)
    }
    for row in distribution_df.collect():
        assert row.rows_below == sum(
            size < row.size for size in sizes_by_team[row.team]
        )
        assert row.rows_in_group == len(sizes_by_team[row.team])
    assert collect_tuples(
        ordering.compute_doubled_medians(distribution_df, ["team"], "size")
    ) == [(team, 2 * statistics.median(sizes)) for team, sizes in sizes_by_team.items()]


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_top_rows(spark, rows, groups):
    top_df = ordering.top(
        from_rows(spark, rows, SCHEMA), groups, [-col("size"), "turn"], 3
    )
    partitions = (
        [[row for row in rows if row[0] == team] for team in range(4)]
        if groups
        else [rows]
    )
    assert collect_tuples(top_df) == sorted(
        (*row, rank)
        for partition in partitions
        for rank, row in enumerate(
            sorted(partition, key=lambda row: (-row[2], row[1]))[:3], 1
        )
    )
