"""Clean raw statement lines into typed transactions, and audit the changes.

The cleaning expressions take hundreds of JVM calls to build, so they are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from ledgerloom.functions import cells
from ledgerloom.functions.cells import DAY_FIRST, MONTH_FIRST, DateFormat
from ledgerloom.functions.dates import year_month
from ledgerloom.functions.money import AMOUNT_TYPE
from ledgerloom.operators.frames import columns_except, with_computed
from ledgerloom.operators.lookups import lookup
from ledgerloom.schema import RAW_COLUMNS, TRANSACTION_KEY, require_columns


def clean_transactions(
    lines: DataFrame, date_format: DateFormat = DAY_FIRST
) -> DataFrame:
    """Replace the seven raw columns with ten typed columns; all other columns pass through.

    A line is dropped only if its booking date is invalid. Unparseable amounts become 0 and
    unparseable value dates become null. ``amount`` is positive for inflows, and zero is a credit.
    """
    return read_cells(lines, date_format).filter(isnotnull("date"))


def read_cells(lines: DataFrame, date_format: DateFormat = DAY_FIRST) -> DataFrame:
    """Like :func:`clean_transactions`, but keep lines with an invalid booking ``date`` as null."""
    require_columns(lines, RAW_COLUMNS, "The statement data")
    parsed = with_computed(lines, **_date_and_amount_columns(date_format))
    return parsed.select(
        *columns_except(lines, *RAW_COLUMNS), *_cleaned_columns(date_format)
    )


def read_cells_by_statement(lines: DataFrame, date_format: DateFormat) -> DataFrame:
    """Like :func:`read_cells`, but detect statements that are unambiguously month-first.

    Those are parsed month-first instead of day-first. Adds each booking date's ``date_layout``.
    """
    formats = cells.as_date_formats(date_format)
    swapped_formats = tuple(MONTH_FIRST if fmt == DAY_FIRST else fmt for fmt in formats)

    def parse_column(parser, name: str) -> Column:
        default = parser(col(name), formats)
        swapped = parser(col(name), swapped_formats)
        return when(isnull("_turned"), default).otherwise(swapped)

    month_first = date_order_audit(lines).filter(col("verdict") == "month_first")
    month_first_flags = lookup(
        month_first.select("statement_id", lit(True).alias("_turned"))
    )
    parsed = with_computed(
        lines.join(month_first_flags, "statement_id", "left"),
        **{
            **_date_and_amount_columns(DAY_FIRST),
            "date": parse_column(cells.parse_date, "txn_date"),
        },
    )
    parsed = with_computed(
        parsed, value_date=parse_column(cells.parse_date, "value_dt")
    )
    parsed = with_computed(
        parsed, date_layout=parse_column(cells.date_layout, "txn_date")
    )
    *leading_cols, _ = _cleaned_columns(DAY_FIRST)
    passthrough_cols = columns_except(lines, *RAW_COLUMNS)
    return parsed.select(*passthrough_cols, *leading_cols, "value_date", "date_layout")


def clean_narrations(lines: DataFrame) -> DataFrame:
    """Like :func:`clean_transactions`, but only date, month and narration; no amounts are read."""
    require_columns(lines, RAW_COLUMNS, "The statement data")
    parsed = with_computed(lines, date=_date_and_amount_columns(DAY_FIRST)["date"])
    date, month, narration, *_ = _cleaned_columns(DAY_FIRST)
    passthrough_cols = columns_except(lines, *RAW_COLUMNS)
    return parsed.filter(date.isNotNull()).select(
        *passthrough_cols, date, month, narration
    )


@cache
def lacks_valid_date(date_format: DateFormat = DAY_FIRST) -> Column:
    """Return a predicate matching the lines that :func:`clean_transactions` drops."""
    return cells.parse_date(col("txn_date"), date_format).isNull()


def get_rejected_lines(
    lines: DataFrame, date_format: DateFormat = DAY_FIRST
) -> DataFrame:
    """Return the raw lines that :func:`clean_transactions` drops, with a ``reason`` column."""
    return with_rejection_reason(lines.filter(lacks_valid_date(date_format)))


def with_rejection_reason(rejected_lines: DataFrame) -> DataFrame:
    """Add ``reason``, indicating whether the booking date is missing or unparseable."""
    reason = when(cells.is_missing(col("txn_date")), "missing_date").otherwise(
        "bad_date"
    )
    return rejected_lines.withColumn("reason", reason)


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the first line of each transaction, with its line and distinct statement counts."""
    return (
        transactions.groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("line_id").alias("line_id"),
            min_by("statement_id", "line_id").alias("statement_id"),
            min_by("line_no", "line_id").alias("line_no"),
            count("*").alias("copies"),
            count_distinct("statement_id").alias("statement_count"),
        )
        .select(
            "line_id",
            "account_id",
            "statement_id",
            "line_no",
            "date",
            "narration",
            "ref_no",
            "amount",
            "closing_balance",
            "copies",
            "statement_count",
        )
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Count dropped lines and silently coerced values per statement, in a single pass."""
    money_cols = {
        "paid": "withdrawal_amt",
        "received": "deposit_amt",
        "stated": "closing_balance",
    }
    parsed = with_computed(
        lines,
        is_kept=~lacks_valid_date(),
        **{
            name: cells.parse_money(col(raw_col))
            for name, raw_col in money_cols.items()
        },
    )

    def count_kept_if(condition: Column) -> Column:
        return count_if(col("is_kept") & condition)

    paid = zeroifnull("paid")
    received = zeroifnull("received")
    coerced_count = sum(
        count_kept_if(isnull(name) & ~cells.is_blank_money(col(raw_col)))
        for name, raw_col in money_cols.items()
    )
    return parsed.groupBy("statement_id").agg(
        count("*").alias("raw_lines"),
        count_if(~col("is_kept")).alias("dropped_lines"),
        count_kept_if(received >= paid).alias("credits"),
        count_kept_if(received < paid).alias("debits"),
        count_kept_if(received == paid).alias("zero_amounts"),
        count_kept_if((received != 0) & (paid != 0)).alias("both_sides"),
        count_kept_if(cells.parse_date(col("value_dt")).isNull()).alias(
            "null_value_dates"
        ),
        count_kept_if(cells.clean_text(col("narration")) == "").alias(
            "empty_narrations"
        ),
        coerced_count.alias("coerced_amounts"),
    )


def date_order_audit(lines: DataFrame) -> DataFrame:
    """Classify each statement's date order as day-first, month-first, mixed or unknown."""
    parsed = with_computed(
        lines,
        day_first=cells.parse_date(col("txn_date")),
        month_first=cells.parse_date(col("txn_date"), MONTH_FIRST),
    )
    day_first = col("day_first")
    month_first = col("month_first")
    counts = parsed.groupBy("statement_id").agg(
        count_if(day_first.isNotNull() & month_first.isNull()).alias("day_first_only"),
        count_if(day_first.isNull() & month_first.isNotNull()).alias(
            "month_first_only"
        ),
        count_if(day_first != month_first).alias("ambiguous"),
        count_if(day_first.isNull() & month_first.isNull()).alias("unreadable"),
    )
    has_day_first = col("day_first_only") > 0
    has_month_first = col("month_first_only") > 0
    return counts.withColumn(
        "verdict",
        when(has_day_first & has_month_first, "mixed")
        .when(has_day_first, "day_first")
        .when(has_month_first, "month_first")
        .otherwise("unknown"),
    )


@cache
def _date_and_amount_columns(date_format: DateFormat) -> dict[str, Column]:
    """Build the date and amount expressions that downstream steps filter on."""
    return {
        "date": cells.parse_date(col("txn_date"), date_format),
        "withdrawal": cells.clean_money(col("withdrawal_amt")),
        "deposit": cells.clean_money(col("deposit_amt")),
    }


@cache
def _cleaned_columns(date_format: DateFormat) -> tuple[Column, ...]:
    """Build the ten output columns. Unused ones are pruned, so they are never read or parsed."""
    amount = (col("deposit") - col("withdrawal")).cast(AMOUNT_TYPE)
    is_debit = col("withdrawal") > col("deposit")
    return (
        col("date"),
        year_month(col("date")).alias("month"),
        cells.clean_text(col("narration")).alias("narration"),
        cells.clean_text(col("ref_no")).alias("ref_no"),
        col("withdrawal"),
        col("deposit"),
        amount.alias("amount"),
        when(is_debit, "debit").otherwise("credit").alias("direction"),
        cells.clean_money(col("closing_balance")).alias("closing_balance"),
        cells.parse_date(col("value_dt"), date_format).alias("value_date"),
    )
