"""Test spending metrics and report formatting on data small enough to verify by hand."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import display
from ledgerloom.operators import reporting, spending
from ledgerloom.operators.frames import from_rows
from tests.support import collect_tuples


@pytest.fixture
def ledger(spark):
    rows = [
        ("2025-01", "Income", 1000),
        ("2025-01", "Income", -50),
        ("2025-01", "Rent", -300),
        ("2025-01", "Misc. Items", -100),
        ("2025-01", "Misc. Items", 40),
        ("2025-03", "Rent", -300),
        ("2025-04", "Income", 460),
        ("2025-04", "Rent", 0),
    ]
    rows = [(month, category, Decimal(amount)) for month, category, amount in rows]
    return from_rows(
        spark, rows, "month string, category string, amount decimal(18, 2)"
    )


def test_summary_classifies_by_sign_and_spend_tables_by_category(ledger):
    assert collect_tuples(spending.summary(ledger)) == [
        (3, 8, 1500, 750, 750, 50.0, 250.0)
    ]
    assert collect_tuples(spending.category_totals(spending.spend_rows(ledger))) == [
        ("Misc. Items", 100, 2),
        ("Rent", 600, 1),
    ]


def test_monthly_pivot_infers_categories_unless_specified(ledger):
    spend_df = spending.spend_rows(ledger)
    pivot_df = spending.monthly_pivot(spend_df)
    assert pivot_df.columns == ["month", "total", "Misc. Items", "Rent"]
    assert collect_tuples(pivot_df) == [
        ("2025-01", 400, 100, 300),
        ("2025-03", 300, 0, 300),
    ]
    assert collect_tuples(spending.monthly_pivot(spend_df, ["Fuel"])) == [
        ("2025-01", 400, 0),
        ("2025-03", 300, 0),
    ]


def test_net_savings_are_null_without_income_and_omitted_without_spend(ledger):
    assert collect_tuples(spending.monthly_net_savings(ledger)) == [
        ("2025-01", 1040, 400, 640),
        ("2025-03", None, 300, None),
    ]


def test_summary_page_rounds_half_to_even(spark):
    rng = random.Random(0)
    paise = [
        0,
        1,
        2,
        3,
        5,
        1755,
        1999,
        2000,
        2001,
        4000,
        123456780,
        2 * 10**20,
        2 * 10**20 + 1,
    ]
    paise += [1755 * 10**17, 1755 * 10**17 - 1]
    cases = [
        (income, spend, rng.choice([1, 2, 3, 8])) for income in paise for spend in paise
    ]
    money_fields = ", ".join(
        f"{name} decimal(28, 2)" for name in spending.SUMMARY_MEASURES[2:5]
    )
    summary_df = from_rows(
        spark,
        [
            (
                months,
                i,
                *(Decimal(amount) / 100 for amount in (income, spend, income - spend)),
            )
            for i, (income, spend, months) in enumerate(cases)
        ],
        f"months_covered bigint, transaction_count bigint, {money_fields}",
    )
    for page in reporting.summary_page(summary_df).collect():
        income, spend, months = cases[int(page.transaction_count)]
        rate_tenths = (
            round(Fraction(abs(income - spend) * 1000, income)) if income else 0
        )
        sign = "-" if 0 < income < spend else ""
        assert page.savings_rate == f"{sign}{rate_tenths // 10}.{rate_tenths % 10}%"
        assert page.net_savings == f"Rs {Decimal(income - spend) / 100:,.2f}"
        assert (
            page.avg_monthly_spend
            == f"Rs {Decimal(round(Fraction(spend, months))) / 100:,.2f}"
        )


def test_outlier_page_rounds_half_to_even(spark):
    cases = [
        ("1234.50", 2.125, "1,234", "2.12"),
        ("1235.50", 2.135, "1,236", "2.14"),
        ("0.50", 2.1250000005, "0", "2.12"),
        ("999999.51", 2.125000002, "1,000,000", "2.13"),
        ("7.00", -2.3549999995, "7", "-2.36"),
        ("7.49", 1234.5, "7", "1234.50"),
    ]
    rows = [(Decimal(spend), score) for spend, score, *_ in cases]
    formatted_df = from_rows(spark, rows, "spend decimal(18, 2), score double").select(
        display.format_whole_rupees(col("spend")), display.score(col("score"))
    )
    assert formatted_df.collect() == [case[2:] for case in cases]
