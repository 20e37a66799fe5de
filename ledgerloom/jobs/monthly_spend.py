"""Incrementally update a monthly spend table from newly landed statement lines."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerloom.functions.cells import DAY_FIRST, DateFormat, as_date_formats
from ledgerloom.functions.money import total
from ledgerloom.operators import cleaning, spending
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.operators.frames import union_by_name
from ledgerloom.schema import PER_ACCOUNT
from ledgerloom.session import materialize_with_metrics
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.sources.tables import InputTables

log = logging.getLogger(__name__)

_TABLE = "monthly_spend"


def update(
    tables: InputTables,
    rules: RuleBook,
    store_dir: str,
    before: datetime | None = None,
    date_format: DateFormat = DAY_FIRST,
) -> Store:
    """Add unprocessed lines to the totals, optionally only those landed earlier than ``before``.

    The checkpoint tracks fully processed files, which later runs skip, and processed line ids, in
    case a file is rewritten. Each line is therefore counted exactly once, even if it arrives late.
    The checkpoint is committed with the totals, and only affected month partitions are rewritten.
    Changing the rules or date formats triggers a full recompute.
    """
    store = Store(tables.spark, store_dir)
    fingerprint = {"rules": rules.stamp(), "dates": list(as_date_formats(date_format))}
    if _TABLE in store and not fingerprint.items() <= store.notes.items():
        log.warning("The rules or date layouts have changed; counting all lines again")
        store = store.emptied()
    run_id = store.notes.get("runs", 0) + 1

    files = tables.files("statement_lines")
    new_files, metrics = materialize_with_metrics(
        files.join(store.read("loaded_files", like=files), files.columns, "left_anti"),
        oldest=F.min(unix_micros("modificationTime")),
    )
    if metrics["oldest"] is None and _TABLE in store:
        return store.commit({}, runs=run_id)
    min_modified_at = timestamp_micros(lit(metrics["oldest"] or 0))
    lines = tables.lines().filter(
        col("_metadata.file_modification_time") >= min_modified_at
    )
    if before is not None:
        lines = lines.filter(col("landed_at") < before)
        new_files = new_files.limit(0)
    lines = _filter_unprocessed_lines(lines, store)

    spend = spending.spend_rows(
        rules.categorize(cleaning.clean_transactions(lines, date_format))
    )
    checkpoint = {
        "loaded_files": append(new_files),
        "loaded_lines": append(lines.select("line_id")),
    }
    return store.commit(
        {_TABLE: _merge_spend(spend, store, run_id), **checkpoint},
        runs=run_id,
        **fingerprint
    )


def read(store: Store) -> DataFrame:
    """Read the table, marking each row as 'kept', 'inserted' or 'updated' by the latest run."""
    latest_run_id = store.notes["runs"]
    last_change = (
        when(col("last_run") < latest_run_id, "kept")
        .when(col("first_run") == latest_run_id, "inserted")
        .otherwise("updated")
    )
    return (
        store.read(_TABLE)
        .withColumn("last_change", last_change)
        .drop("first_run", "last_run")
    )


def _filter_unprocessed_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Drop processed lines, reading only stored ids in the input's id range (few for new lines)."""
    if "loaded_lines" not in store:
        return lines
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    processed_ids = store.read("loaded_lines").filter(
        col("line_id").between(min_id, max_id)
    )
    return lines.join(processed_ids, "line_id", "left_anti")


def _merge_spend(spend: DataFrame, store: Store, run_id: int) -> TableWrite:
    new_totals, metrics = materialize_with_metrics(
        spending.monthly_category_spend(spend, PER_ACCOUNT), months=collect_set("month")
    )
    new_totals = new_totals.withColumns(
        {"first_run": lit(run_id), "last_run": lit(run_id)}
    )
    merged = (
        union_by_name(
            [store.read(_TABLE, metrics["months"], like=new_totals), new_totals]
        )
        .groupBy("account_id", "month", "category")
        .agg(
            total("spend").alias("spend"),
            F.sum("transactions").alias("transactions"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )
    )
    return TableWrite(merged, "month", metrics["months"])
