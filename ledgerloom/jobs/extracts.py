"""Extracts of the statement lines for use outside the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from ledgerloom.functions.cells import parse_date
from ledgerloom.operators import cleaning
from ledgerloom.operators.frames import with_computed
from ledgerloom.operators.ordering import with_global_row_number
from ledgerloom.sources.store import Store


def quarantine(lines: DataFrame, output_dir: str) -> Store:
    """Write the lines rejected by cleaning to the ``quarantine`` table, unchanged, for repair."""
    return Store(lines.sparkSession, output_dir).commit(
        {"quarantine": cleaning.get_rejected_lines(lines)}
    )


def export_by_date(lines: DataFrame, output_dir: str) -> Store:
    """Write the cleaned ``transactions`` table sorted by date, so file name order follows ``row_no``.

    Sorting scans its input twice, so only the date is parsed before the sort and the other columns
    are parsed after it.
    """
    dated_df = with_computed(lines, _day=parse_date(col("txn_date"))).filter(
        isnotnull("_day")
    )
    numbered_df = with_global_row_number(dated_df, ["_day", "line_id"], "row_no").drop(
        "_day"
    )
    return Store(lines.sparkSession, output_dir).commit(
        {"transactions": cleaning.clean_transactions(numbered_df)}
    )
