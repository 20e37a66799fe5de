"""Test query boundary conditions on synthetic inputs small enough to verify by hand."""

from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.plans import catalog
from tests.support import line, collect_tuples, write_tables

START = date(2025, 1, 1)
REFUND = "UPI-SHOP-shop@bank-B1-1-Refund"
PAYMENT_REF = "111111111111"
HOLDERS = [
    {"account_id": account, "holder_id": holder}
    for account, holder in [(1, 7), (2, 7), (3, 8)]
]


def line_on_day(day_offset, line_id, amount, **columns):
    """Build a statement line dated `day_offset` days after `START`."""
    return line(
        line_id, amount, txn_date=f"{START + timedelta(day_offset):%d/%m/%Y}", **columns
    )


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, *lines):
        return catalog()[name](
            spark, write_tables(tmp_path, statement_lines=lines, accounts=HOLDERS)
        )

    return run_query


def test_refund_matching_looks_back_six_days_and_prefers_equal_amount(ask):
    refunds = ask(
        "match_refunds",
        line_on_day(0, 1, -50),
        line_on_day(2, 2, -80),
        line_on_day(6, 10, 50, narration=REFUND),
        line_on_day(7, 11, 50, narration=REFUND),
        line_on_day(9, 12, 50, narration=REFUND),
        line_on_day(2, 13, 81, narration=REFUND),
        line_on_day(-1, 14, 50, narration=REFUND),
    )
    assert collect_tuples(
        refunds, "refund_line_id", "purchase_line_id", "days_between"
    ) == [
        (10, 1, 6),
        (11, 2, 5),
        (12, None, None),
        (13, None, None),
        (14, None, None),
    ]


def test_transfer_requires_credit_in_another_account_within_one_day_after_debit(ask):
    credits = [(2, 0, 2), (3, 1, 3), (4, 2, 2), (5, -1, 2), (6, 0, 1), (7, 1, 99)]
    pairs = ask(
        "match_transfers",
        line_on_day(0, 1, -5, ref_no=PAYMENT_REF),
        line_on_day(0, 8, 6, ref_no=PAYMENT_REF, account_id=2),
        *(
            line_on_day(day, line_id, 5, ref_no=PAYMENT_REF, account_id=account)
            for line_id, day, account in credits
        ),
    )
    assert collect_tuples(pairs, "credit_line_id", "own_transfer") == [
        (2, True),
        (3, False),
        (7, False),
    ]


def test_skewed_join_key_is_distributed_across_partitions(ask):
    debits = (
        line_on_day(0, n, -5, ref_no=PAYMENT_REF, account_id=10 + n)
        for n in range(1000)
    )
    credits = (
        line_on_day(0, n, 5, ref_no=PAYMENT_REF, closing_balance=str(n))
        for n in range(1000, 2000)
    )
    pairs = (
        ask("match_transfers", *debits, *credits)
        .select("debit_line_id", "credit_line_id", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert len(pairs) == len(pairs.drop(columns="task").drop_duplicates()) == 1_000_000
    assert pairs.task.value_counts().max() < 300_000


def test_holder_summary_excludes_only_own_transfers(ask):
    holders = ask(
        "holder_summary",
        line_on_day(0, 1, -5, ref_no=PAYMENT_REF),
        line_on_day(1, 2, 5, ref_no=PAYMENT_REF, account_id=2),
        line_on_day(2, 3, 5, ref_no=PAYMENT_REF, account_id=2),
        line_on_day(0, 4, 5, ref_no=PAYMENT_REF, account_id=3),
        line_on_day(40, 5, -4),
    )
    assert collect_tuples(holders) == [
        (7, 2, 2, 2, 2, 5, 4, 1, 20.0, 2.0),
        (8, 1, 0, 1, 1, 5, 0, 5, 100.0, 0.0),
    ]


def test_balance_is_forward_filled_over_inactive_days_and_months(ask):
    balances = [(29, "7"), (29, "10"), (30, "20"), (60, "2")]
    lines = (
        line_on_day(day, n, -1, closing_balance=balance)
        for n, (day, balance) in enumerate(balances)
    )
    assert collect_tuples(ask("monthly_balances", *lines)) == [
        (1, "2025-01", 2, 15.0, 10, 20),
        (1, "2025-02", 28, 20.0, 20, 20),
        (1, "2025-03", 2, 11.0, 2, 2),
    ]


def test_recurring_payments_require_75_percent_of_gaps_within_25_to_35_days(ask):
    gaps = {
        1: [25, 35],
        2: [24, 35],
        3: [25, 36],
        4: [30, 30, 30, 36],
        5: [30, 30, 24],
        6: [30],
    }
    lines = (
        line_on_day(day, account * 1000 + day, -9, account_id=account)
        for account, account_gaps in gaps.items()
        for day in accumulate(account_gaps, initial=0)
    )
    assert collect_tuples(
        ask("recurring_payments", *lines), "account_id", "monthly_gaps"
    ) == [(1, 2), (4, 3)]


def test_spend_trend_fills_empty_months_and_starts_year_over_year_at_month_13(ask):
    trend = ask(
        "spend_trend",
        line_on_day(0, 1, -30),
        line_on_day(59, 2, -60),
        line_on_day(365, 3, -45),
    )
    rows = collect_tuples(
        trend, "month", "spend", "month_change", "year_change", "average_3m"
    )
    assert [*rows[:4], *rows[11:]] == [
        ("2025-01", 30, None, None, 30.0),
        ("2025-02", 0, -30, None, 15.0),
        ("2025-03", 60, 60, None, 30.0),
        ("2025-04", 0, -60, None, 20.0),
        ("2025-12", 0, 0, None, 0.0),
        ("2026-01", 45, 45, 15, 15.0),
    ]


def test_refunds_are_attributed_to_purchase_month_and_capped_at_purchase_amount(ask):
    bridge = ask(
        "net_spend_bridge",
        line_on_day(30, 1, -50),
        line_on_day(30, 2, -50),
        line_on_day(31, 3, 30, narration=REFUND),
        line_on_day(32, 4, 40, narration=REFUND),
        line_on_day(0, 5, -5, ref_no=PAYMENT_REF),
        line_on_day(0, 6, 5, ref_no=PAYMENT_REF, account_id=2),
        line_on_day(1, 7, 5, narration=REFUND),
        line_on_day(15, 8, -7),
    )
    assert collect_tuples(bridge) == [
        (1, "2025-01", "Uncategorized", 112, 50, 5, 50, 7)
    ]
