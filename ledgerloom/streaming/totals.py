"""Incremental totals by account, month and category, stored as append-only per-batch deltas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col

from ledgerloom.functions.money import total
from ledgerloom.sources.store import Store, TableWrite, append

_KEY = ("account_id", "month", "category")


def build_totals_delta(
    df: DataFrame, transactions: Column, **amounts: Column
) -> TableWrite:
    """Build a write that appends one delta row for each key whose totals change.

    ``amounts`` maps each monetary column to a row's contribution. ``transactions`` is a row's
    contribution to the transaction count, where -1 is a retraction.
    """
    measures = {"transactions": transactions, **amounts}
    deltas = _sum_deltas(
        df.select(*_KEY, *(expr.alias(name) for name, expr in measures.items()))
    )
    has_nonzero_delta = array_max(array(*map(F.abs, measures))) > 0
    return append(deltas.filter(has_nonzero_delta), "month")


def read_totals(store: Store, table: str) -> DataFrame:
    """Return the current totals, excluding keys with no remaining transactions."""
    return _sum_deltas(store.read(table)).filter(col("transactions") > 0)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    amount_cols = [
        name for name in deltas.columns if name not in (*_KEY, "transactions")
    ]
    return deltas.groupBy(*_KEY).agg(
        F.sum("transactions").alias("transactions"),
        *(total(name).alias(name) for name in amount_cols)
    )
