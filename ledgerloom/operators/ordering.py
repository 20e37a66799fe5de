"""Ranks, running totals and medians for groups of any size.

A plain window sends a whole group to one task, and the data is skewed: one pooled account or one
category can hold a third of all rows. These operators split the sort order into slices, process
each slice independently, and carry only one summary row from each slice forward to later slices.

``order_by`` is a list of columns sorted ascending; negate a numeric column to sort it descending.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    isnull,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from ledgerloom.functions.money import band
from ledgerloom.operators.frames import from_rows, union_by_name
from ledgerloom.operators.lookups import Lookup
from ledgerloom.session import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

# Spark numbers its part files with five digits; beyond this limit they would not sort by name.
_MAX_ORDERED_FILES = 100_000
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_POSITION_BITS = 33


def with_rank(df: DataFrame, groups: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add a 1-based rank as ``place``. Use only for small groups, such as one row per category."""
    if groups:
        window = Window.partitionBy(*groups).orderBy(*order_by)
        return df.withColumn("place", row_number().over(window))
    keyed_row = struct(struct(*order_by), struct("*").alias("row"))
    return (
        df.agg(sort_array(collect_list(keyed_row))["row"].alias("rows"))
        .select(posexplode("rows"))
        .select("col.*", (col("pos") + 1).alias("place"))
    )


def top(df: DataFrame, groups: Sequence[str], order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups are safe.
    """
    if not groups:
        return with_rank(df.orderBy(*order_by).limit(n), groups, order_by)
    return with_rank(df, groups, order_by).filter(col("place") <= n)


def running(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    aggs: Mapping[str, tuple[Callable[[str], Column], Column]],
    *,
    include_own_row: bool = True,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running aggregates over each group's rows in the given order.

    ``aggs`` maps each output column to ``(function, value)``, where the function is ``F.sum``,
    ``F.min`` or ``F.max``. The sort key must be unique within a group.

    ``slice_by`` must be non-decreasing in the sort order and bound the number of rows per slice.
    If omitted, range partitioning finds balanced slices by sampling, which costs an extra scan:
    pass a DataFrame that is materialized or that ends in an aggregation.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}

    values = df.withColumns({name: value for name, (_, value) in aggs.items()})
    if slice_by is None:
        values = values.repartitionByRange(*groups, *order_by)
        slice_by = spark_partition_id()
    # Materialize so both branches below see the same slices; sampled boundaries vary between runs.
    sliced = materialize(values.withColumn("_slice", slice_by))

    start = Window.unboundedPreceding
    prior_slices = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(start, -1)
    carry_rows = (
        sliced.groupBy(*groups, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
        .withColumns(
            {**aggregate_over(prior_slices), "_carries": count("*").over(prior_slices)}
        )
        .filter(col("_carries") > 0)
    )
    slice_window = (
        Window.partitionBy(*groups, "_slice")
        .orderBy(asc_nulls_last("_carries"), *order_by)
        .rowsBetween(start, 0 if include_own_row else -1)
    )
    return (
        union_by_name([sliced, carry_rows])
        .withColumns(aggregate_over(slice_window))
        .filter(isnull("_carries"))
        .drop("_slice", "_carries")
    )


def with_skewed_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    aggs: Mapping[str, tuple[Callable[[str], Column], Column]],
) -> DataFrame:
    """Like :func:`running`, but optimized for mostly small groups. Group keys must not be null.

    Only groups large enough to fill a task are sliced. The others need a single shuffle.
    """
    rows, metrics = materialize_with_metrics(df, rows=count("*"))
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy(*groups).count()
    hot_keys = Lookup(
        sizes.filter(col("count") * num_tasks > metrics["rows"]), groups=count("*")
    )

    window = (
        Window.partitionBy(*groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_aggs = {
        name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()
    }
    if not hot_keys.measured["groups"]:
        return rows.withColumns(window_aggs)
    return union_by_name(
        [
            rows.join(hot_keys.joinable, list(groups), "left_anti").withColumns(
                window_aggs
            ),
            running(
                rows.join(hot_keys.joinable, list(groups), "left_semi"),
                groups,
                order_by,
                aggs,
            ),
        ]
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, name: str, first: int = 0
) -> DataFrame:
    """Sort globally and add consecutive row numbers. Output partitions follow the sort order.

    The input is scanned twice, including one scan to sample the partition boundaries.
    """
    spark = df.sparkSession
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_ORDERED_FILES
    )
    sorted_rows = materialize(
        df.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                name: monotonically_increasing_id() % (1 << _POSITION_BITS),
            }
        )
    )
    sizes = dict(sorted(sorted_rows.groupBy("_slice").count().collect()))
    offsets = list(zip(sizes, accumulate(sizes.values(), initial=first)))
    offset_lookup = broadcast(from_rows(spark, offsets, "_slice int, _start bigint"))
    return (
        sorted_rows.join(offset_lookup, "_slice")
        .withColumn(name, col("_start") + col(name))
        .drop("_slice", "_start")
    )


def cumulative_distribution(
    counts: DataFrame, groups: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute cumulative row counts for each distinct amount within its group.

    ``counts`` has one row per group and non-negative amount in ``amount_col``, with that amount's
    frequency in ``rows_at``. Adds ``rows_below`` and ``rows_in_group``.
    """

    def count_preceding_rows(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("rows_at").over(running_window) - col("rows_at")

    banded = counts.withColumn("_band", band(col(amount_col)))
    group_window = Window.partitionBy(*groups)
    band_counts = (
        banded.groupBy(*groups, "_band")
        .agg(F.sum("rows_at").alias("rows_at"))
        .select(
            *groups,
            "_band",
            count_preceding_rows(group_window.orderBy("_band")).alias("rows_below"),
            F.sum("rows_at").over(group_window).alias("rows_in_group"),
        )
    )
    band_window = Window.partitionBy(*groups, "_band").orderBy(amount_col)
    return (
        banded.join(band_counts.hint("merge"), [*groups, "_band"])
        .withColumn("rows_below", col("rows_below") + count_preceding_rows(band_window))
        .drop("_band")
    )


def compute_doubled_medians(
    amounts: DataFrame, groups: Sequence[str], amount_col: str
) -> DataFrame:
    """Return ``middle_sum``, twice each group's exact median, from a :func:`cumulative_distribution`."""
    below = col("rows_below")
    group_size = col("rows_in_group")
    is_middle = (below * 2 <= group_size) & ((below + col("rows_at")) * 2 >= group_size)
    middle_sum = (F.min(amount_col) + F.max(amount_col)).alias("middle_sum")
    return amounts.filter(is_middle).groupBy(*groups).agg(middle_sum)
