"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

from ledgerloom.schema import quoted


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in ``excluded``, quoted so they are safe to ``select``."""
    return [quoted(name) for name in df.columns if name not in excluded]


def with_computed(
    df: DataFrame, keep_cols: Sequence[str] = ("*",), **columns: Column
) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    ``keep_cols`` lists the input columns to retain.

    Predicate pushdown copies a plain column's expression into each filter that references it.
    Generator output is never copied, and inlining a single struct preserves the rows. The step
    also gets its own codegen method, which keeps each method small enough for the JVM to compile.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*keep_cols, inline(array(fields)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_rows(spark: SparkSession, rows: Sequence[Sequence], columns: str) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)
