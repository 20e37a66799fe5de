"""Test cell parsing against pure Python reference parsers. All malformed values are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.functions import cells
from ledgerloom.operators import cleaning
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans.cleaning import tidy_transactions
from ledgerloom.schema import MissingColumnsError
from tests.support import make_table_df, line, collect_tuples, write_tables

SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def parse_cells(spark, texts, parser):
    df = from_rows(spark, [(text,) for text in texts], "cell string")
    return dict(df.select("cell", parser(col("cell"))).collect())


def reference_parse_date(text):
    parts = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return parts and date(int(parts[3]), int(parts[2]), int(parts[1]))
    except ValueError:
        return None


def reference_parse_money(text):
    digits = text.replace(",", "").strip(SPACES)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", digits):
        return None
    if Decimal(digits).copy_abs() >= Decimal("999999999999999.995"):
        return None
    return Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_parse_date_accepts_only_valid_day_first_dates(spark):
    numbers = [*map(str, range(34)), "00", "01", "09", "001"]
    years = ("2024", "2025", "0000", "25")
    texts = [
        f"{day}/{month}/{year}"
        for day in numbers
        for month in numbers
        for year in years
    ]
    texts += [
        None,
        "",
        "2025-03-05",
        " 5/3/2025",
        "5/3/2025\n",
        "5/3/2025 10:00",
        "५/3/2025",
    ]
    texts += [
        "1/1/0001",
        "31/12/9999",
        "10/10/1582",
        "29/02/1900",
        "5/3/20255",
        "+5/3/2025",
    ]
    assert parse_cells(spark, texts, cells.parse_date) == {
        text: reference_parse_date(text) for text in texts
    }


def test_parse_money_returns_decimals_rounded_half_up(spark):
    rng = random.Random(0)
    characters = "0123459..,,+-e \xa0"
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 7))) for _ in range(5000)]
    texts += [
        "1,23,456.00",
        "1.005",
        "-1.005",
        "0.004",
        "1E3",
        "5.",
        "500 Dr",
        "(5.0)",
        "inf",
        "1d",
        "₹5",
        "५",
        "0x10",
        "1_0",
        "999999999999999.99",
        "1e15",
        "1" * 21,
        "0e99",
        "1e-999999999",
        "1e999999999",
        "0" * 50 + "7",
        "0." + "9" * 60,
        "\x1f5",
    ]
    assert parse_cells(spark, texts, cells.parse_money) == {
        text: reference_parse_money(text) for text in texts
    }


def test_clean_text_trims_unicode_whitespace_and_blanks_missing_tokens(spark):
    edge_chars = [*SPACES, "\x1f", "\x00", "\u200b", "é", "x"]
    texts = [f"{start}a b{end}" for start in edge_chars for end in edge_chars] + [
        SPACES,
        " NA ",
        "na",
    ]
    expected = {text: text.strip(SPACES) for text in texts}
    expected |= dict.fromkeys([None, *cells.MISSING_TOKENS], "")
    assert parse_cells(spark, expected, cells.clean_text) == expected


def test_amount_is_deposit_minus_withdrawal_and_zero_is_credit(spark):
    lines = [
        line(1, -100, deposit_amt="30"),
        line(2, "junk"),
        line(3, 5, withdrawal_amt="-1"),
    ]
    cleaned_df = cleaning.clean_transactions(
        make_table_df(spark, "statement_lines", lines)
    )
    assert collect_tuples(cleaned_df, "line_id", "amount", "direction") == [
        (1, -70, "debit"),
        (2, 0, "credit"),
        (3, 6, "credit"),
    ]


def test_rejects_only_lines_without_valid_transaction_date(spark):
    lines = [line(1, value_dt="junk"), line(2, txn_date="NA"), line(3, txn_date=" ")]
    df = make_table_df(spark, "statement_lines", lines)
    assert collect_tuples(
        cleaning.clean_transactions(df), "line_id", "month", "value_date"
    ) == [(1, "2025-03", None)]
    assert collect_tuples(cleaning.get_rejected_lines(df), "line_id", "reason") == [
        (2, "missing_date"),
        (3, "bad_date"),
    ]


@pytest.mark.parametrize(
    "date_format, printed",
    [
        ("M/d/yyyy", "03/25/2025"),
        ("dd/MM/yy", "25/03/25"),
        ("d-MMM-yyyy", "25-Mar-2025"),
    ],
)
def test_custom_date_format_replaces_default(spark, date_format, printed):
    lines = [
        line(1, txn_date=printed, value_dt=printed),
        line(2, txn_date="25/03/2025"),
    ]
    df = make_table_df(spark, "statement_lines", lines)
    day = date(2025, 3, 25)
    assert collect_tuples(
        cleaning.clean_transactions(df, date_format), "date", "value_date"
    ) == [(day, day)]
    assert collect_tuples(cleaning.get_rejected_lines(df, date_format), "line_id") == [
        (2,)
    ]


def test_extra_columns_with_special_characters_pass_through(spark):
    df = make_table_df(spark, "statement_lines", [line(1)]).withColumn(
        "Branch No.", lit(4)
    )
    assert cleaning.clean_transactions(df).first()["Branch No."] == 4


def test_schema_validation_is_case_sensitive_and_lists_missing_columns(spark):
    df = make_table_df(spark, "statement_lines", []).withColumnRenamed(
        "ref_no", "REF_NO"
    )
    with pytest.raises(MissingColumnsError, match="narration, ref_no"):
        cleaning.clean_transactions(df.drop("narration"))


@pytest.mark.parametrize("undated", [0, 2])
def test_logs_warning_with_dropped_line_count(spark, tmp_path, caplog, undated):
    lines = [line(9), *(line(line_id, txn_date="Total") for line_id in range(undated))]
    tidy_transactions(spark, write_tables(tmp_path, statement_lines=lines))
    assert caplog.messages == (
        ["Dropped 2 line(s) without a valid date"] if undated else []
    )
