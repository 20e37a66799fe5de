"""Balance reconstruction from transactions, and statement completeness checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from ledgerloom.functions.dates import year_month, month_diff
from ledgerloom.functions.money import TOTAL_TYPE, safe_divide, total
from ledgerloom.operators.ordering import running, with_skewed_running_totals

LINES_PER_SLICE = 50_000


def running_balance(deduplicated: DataFrame) -> DataFrame:
    """Compute each account's running balance and its ``drift`` from the reported balance.

    The opening balance is inferred from the account's first transaction.
    """
    order_by = ["date", "statement_id", "line_no", "line_id"]
    reported_balance = col("closing_balance")
    amount = col("amount")
    running_totals = with_skewed_running_totals(
        deduplicated.select("account_id", *order_by, amount, reported_balance),
        ["account_id"],
        order_by,
        {
            "seq": (F.sum, lit(1)),
            "moved": (F.sum, amount),
            "first": (
                F.min,
                struct(*order_by, (reported_balance - amount).alias("opening")),
            ),
        },
    )
    balance = col("first.opening") + col("moved")
    return running_totals.select(
        "line_id",
        "account_id",
        "seq",
        "date",
        amount,
        reported_balance,
        balance.cast(TOTAL_TYPE).alias("balance"),
        (reported_balance - balance).cast(TOTAL_TYPE).alias("drift"),
    )


def balance_breaks(
    transactions: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Return statement lines whose balance differs from the previous balance plus their amount."""
    with_previous = running(
        transactions.select(
            "line_id", "statement_id", "line_no", "amount", "closing_balance"
        ),
        ["statement_id"],
        ["line_no", "line_id"],
        {"previous": (F.max, struct("line_no", "line_id", "closing_balance"))},
        include_own_row=False,
        slice_by=floor(col("line_no") / lines_per_slice),
    )
    expected = col("previous.closing_balance") + col("amount")
    return with_previous.filter(col("closing_balance") != expected).select(
        "line_id",
        "statement_id",
        col("previous.line_id").alias("previous_line_id"),
        "amount",
        "closing_balance",
        expected.cast(TOTAL_TYPE).alias("expected_balance"),
        (col("closing_balance") - expected).cast(TOTAL_TYPE).alias("difference"),
    )


def statement_reconciliation(
    transactions: DataFrame, statements: DataFrame
) -> DataFrame:
    """Reconcile each statement's opening balance plus net amount with its last closing balance."""
    balance_before = (col("closing_balance") - col("amount")).cast(TOTAL_TYPE)
    totals = transactions.groupBy("statement_id").agg(
        count("*").alias("transactions"),
        total("amount").alias("net_amount"),
        min_by(balance_before, "line_no").alias("implied_opening"),
        max_by("closing_balance", "line_no").alias("last_closing"),
    )
    headers = statements.select(
        "statement_id", "opening_balance", lit(True).alias("has_sheet")
    )

    difference = col("last_closing") - col("opening_balance") - col("net_amount")
    status = (
        when(isnull("has_sheet"), "no_sheet")
        .when(col("transactions") == 0, "no_lines")
        .when(isnull("opening_balance"), "no_opening")
        .when(difference == 0, "balanced")
        .otherwise("off")
    )
    return (
        totals.join(headers, "statement_id", "full")
        .fillna(0, ["transactions", "net_amount"])
        .select(
            "statement_id",
            "transactions",
            "net_amount",
            "opening_balance",
            "implied_opening",
            "last_closing",
            difference.cast(TOTAL_TYPE).alias("difference"),
            status.alias("status"),
        )
    )


def monthly_balances(deduplicated: DataFrame) -> DataFrame:
    """Compute the average, minimum and last end-of-day balance per account and month.

    Balances are forward-filled over inactive days and months until the next transaction. Each
    interval is split at month boundaries and weighted by length, avoiding a row per calendar day.
    """
    start = col("date")
    end = col("held_until")
    month_start = col("first_day")
    next_date = lead(start).over(Window.partitionBy("account_id").orderBy(start))
    eod_balance = max_by(
        "closing_balance", struct("statement_id", "line_no", "line_id")
    )
    intervals = (
        deduplicated.groupBy("account_id", "date")
        .agg(eod_balance.alias("balance"))
        .withColumn("held_until", coalesce(date_sub(next_date, 1), start))
        .withColumn("months_on", explode(sequence(lit(0), month_diff(end, start))))
        .withColumn("first_day", add_months(trunc(start, "month"), "months_on"))
    )
    days = datediff(least(end, last_day(month_start)), greatest(start, month_start)) + 1
    return intervals.groupBy("account_id", year_month(month_start).alias("month")).agg(
        F.sum(days).cast("int").alias("days"),
        safe_divide(F.sum(col("balance") * days), F.sum(days)).alias("average_balance"),
        F.min("balance").alias("lowest_balance"),
        max_by("balance", start).alias("end_balance"),
    )


def coverage_gaps(statements: DataFrame) -> DataFrame:
    """Return the date ranges between an account's statements that no statement covers.

    Periods with the same start date are merged first, limiting each window to one row per day.
    """
    start = col("period_start")
    preceding_window = (
        Window.partitionBy("account_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        statements.filter(start <= col("period_end"))
        .groupBy("account_id", start)
        .agg(F.max("period_end").alias("period_end"))
        .withColumn(
            "gap_start", date_add(F.max("period_end").over(preceding_window), 1)
        )
        .filter(col("gap_start") < start)
        .select(
            "account_id",
            "gap_start",
            date_sub(start, 1).alias("gap_end"),
            datediff(start, "gap_start").alias("missing_days"),
        )
    )
