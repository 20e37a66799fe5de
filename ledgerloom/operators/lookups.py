"""Skew-safe joins of per-group aggregates back to rows, where one key may hold a third of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from ledgerloom.schema import quoted
from ledgerloom.session import materialize_with_metrics

BROADCAST_CONFIG_KEY = "spark.ledgerloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_BYTES_PER_CELL = 12
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


class Lookup:
    """A materialized lookup table, with its size and any ``metrics`` collected in the same pass.

    Use ``joinable`` in joins. It is broadcast if its measured size allows, which avoids shuffling
    the other side. Larger tables use a sort-merge join. Because the table is materialized, it then
    starts its own stage, which lets adaptive query execution split a skewed key across tasks; Spark
    cannot do that for a join directly on top of an aggregation.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self.rows, self.measured = materialize_with_metrics(
            df, size=F.sum(_estimate_row_bytes(df)), **metrics
        )
        limit = int(
            df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
        )
        can_broadcast = (self.measured["size"] or 0) <= limit
        self.joinable = self.rows.hint("broadcast" if can_broadcast else "merge")


def lookup(df: DataFrame) -> DataFrame:
    """Prepare ``df`` as the lookup side of a join; see :class:`Lookup`."""
    return Lookup(df).joinable


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(_BYTES_PER_CELL * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype.startswith(_VARIABLE_WIDTH_TYPES):
            size += coalesce(octet_length(col(quoted(name)).cast("string")), lit(0))
    return size
