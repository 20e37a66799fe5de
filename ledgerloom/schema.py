"""Column and category names shared across pipeline stages.

* A *line* has the seven raw string fields, exactly as they appear on the bank statement.
* A *cleaned transaction* is a line with a valid date, parsed into ten typed columns.
* A *ledger row* is a cleaned transaction with a ``category`` and a ``merchant``.
* A *spend row* is a debit that is not categorized as income, with a positive ``spend``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

RAW_COLUMNS = (
    "txn_date",
    "narration",
    "ref_no",
    "value_dt",
    "withdrawal_amt",
    "deposit_amt",
    "closing_balance",
)

# Deduplication key for cleaned transactions, since exports may contain duplicates.
TRANSACTION_KEY = (
    "account_id",
    "date",
    "narration",
    "ref_no",
    "amount",
    "closing_balance",
)

PER_ACCOUNT = ("account_id",)

INCOME = "Income"
CATCH_ALL = "Transfer"
UNCATEGORIZED = "Uncategorized"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise if any required column is missing. The check is case-sensitive, unlike Spark's."""
    missing = sorted(set(required_columns).difference(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )


def quoted(name: str) -> str:
    """Backtick-quote a column name so ``select`` accepts any special characters in it."""
    return "`" + name.replace("`", "``") + "`"
