"""The persisted ledger: all statement lines, cleaned and categorized once, partitioned by month.

Each row stores its ``rule_category`` and manual ``label`` alongside the effective ``category``,
so manual corrections survive both rule changes and new input lines.
"""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from ledgerloom import __version__
from ledgerloom.functions.cells import DAY_FIRST, DateFormat, as_date_formats
from ledgerloom.jobs.notices import warn_blank_keywords, warn_dropped_lines
from ledgerloom.operators import cleaning
from ledgerloom.operators.categorize import (
    RuleBook,
    is_blank_keyword,
    get_latest_labels,
    build_ledger_rows,
)
from ledgerloom.operators.frames import columns_except, from_rows
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.operators.ordering import with_global_row_number
from ledgerloom.schema import RAW_COLUMNS
from ledgerloom.session import advised_partition_bytes
from ledgerloom.sources.exports import Exports
from ledgerloom.sources.landing import parse_upload_keys
from ledgerloom.sources.store import Store, TableWrite
from ledgerloom.sources.tables import InputTables

log = logging.getLogger(__name__)

_MAX_LOGGED_CHANGES = 20
_UNDATED = "undated"
# Co-locate lines whose ids differ only in this many low bits, since adjacent lines compress well.
_LOCALITY_BITS = 8
# Rows are larger in a shuffle than in Parquet, which uses columnar compression.
_SHUFFLE_EXPANSION_FACTOR = 2


def build(
    tables: InputTables,
    rules: RuleBook,
    store_dir: str,
    date_format: DateFormat = DAY_FIRST,
    detect_month_first: bool = False,
) -> Store:
    """Write the ``ledger`` and ``quarantine`` tables, unless they are already up to date.

    With ``detect_month_first``, dates are parsed by :func:`cleaning.read_cells_by_statement`.
    """
    store = Store(tables.spark, store_dir)
    fingerprint = {
        "lines": tables.stamp("statement_lines"),
        "rules": rules.stamp(),
        "dates": [*as_date_formats(date_format), detect_month_first],
        "code": __version__,
    }
    if fingerprint.items() <= store.notes.items():
        log.info("The ledger in %s is up to date", store_dir)
        return store

    tables.require("statement_lines", RAW_COLUMNS)
    lines = tables.lines().drop("landed_at").withColumn("raw", struct("*"))
    parse_cells = (
        cleaning.read_cells_by_statement if detect_month_first else cleaning.read_cells
    )
    rows = _with_null_labels(build_ledger_rows(parse_cells(lines, date_format), rules))
    if store.notes.get("has_labels"):
        labeled = store.read("ledger").filter(isnotnull("label"))
        rows = _apply_changes(rows, lookup(labeled.select("line_id", "label")), "label")

    # Route undated lines to their own partition in the same write to avoid a second scan.
    raw = when(isnull("date"), col("raw"))
    month = coalesce("month", lit(_UNDATED))
    staged = store.staged(
        {"ledger": TableWrite(rows.withColumns({"raw": raw, "month": month}), "month")}
    )
    undated = staged.read("ledger", [_UNDATED])
    quarantine_writes = {
        "ledger": TableWrite(undated.drop("raw").limit(0), "month", [_UNDATED]),
        "quarantine": cleaning.with_rejection_reason(undated.select("raw.*")),
    }
    try:
        staged.commit(quarantine_writes, **fingerprint)
    except FileExistsError:
        log.info("Another run has just changed %s", store_dir)
        return build(tables, rules, store_dir, date_format, detect_month_first)
    warn_dropped_lines(staged.read("quarantine"))
    return staged


def build_from_exports(exports: Exports, rules: RuleBook) -> dict[str, TableWrite]:
    """Build the ``ledger`` and ``statements`` tables from CSV exports, one statement per file.

    Uploads keep their existing ids. Other files are numbered in path order and assigned to
    account 0 unless named ``<account_id>_<number>.csv``. Line ids are ordered by file, then line.
    """
    files = with_global_row_number(
        exports.accepted.select(*exports.keys), exports.keys, "number", 1
    )
    if "file_id" in exports.keys:
        statements = files.withColumn("statement_id", col("file_id"))
    else:
        account_id = zeroifnull(parse_upload_keys("file")["account_id"])
        statements = files.withColumns(
            {"account_id": account_id, "statement_id": col("number")}
        )
    line_id = shiftleft("number", 32) + col("line_no")
    lines = exports.lines.join(lookup(statements), exports.keys).select(
        line_id.alias("line_id"), "account_id", "statement_id", "line_no", *RAW_COLUMNS
    )
    rows = _with_null_labels(
        build_ledger_rows(
            cleaning.clean_transactions(lines, exports.date_format), rules
        )
    )
    return {
        "ledger": TableWrite(rows, "month"),
        "statements": TableWrite(statements.drop("number")),
    }


def read(store: Store, months: list[str] | None = None) -> DataFrame:
    """Read the ledger, optionally scanning only the given month partitions."""
    return store.read("ledger", months).drop("rule_category", "label")


def recategorize(store: Store, rules: RuleBook) -> Store:
    """Apply new rules to the stored narrations, rewriting only the affected month partitions.

    Also writes ``category_changes`` (rows whose rule category changed), ``category_moves``
    (their counts by old and new category) and ``blank_rules`` (rules without a keyword).
    """
    blank_rules = rules.table.filter(is_blank_keyword())
    warn_blank_keywords(blank_rules)
    changes = Lookup(
        rules.categorize(store.read("ledger"))
        .filter(col("category") != col("rule_category"))
        .select(
            "line_id",
            "account_id",
            "month",
            "amount",
            col("rule_category").alias("old_category"),
            col("category").alias("new_category"),
            col("rule_id").alias("new_rule_id"),
        ),
        months=collect_set("month"),
    )
    months = changes.measured["months"]
    new_categories = changes.rows.select("line_id", "month", "new_category")
    change_counts = changes.rows.groupBy("old_category", "new_category").agg(
        F.count("*").alias("transactions")
    )
    store.commit(
        {
            "ledger": _rewrite_months(store, months, new_categories, "rule_category"),
            "category_changes": changes.rows,
            "category_moves": change_counts,
            "blank_rules": blank_rules,
        },
        rules=rules.stamp(),
    )
    if log.isEnabledFor(logging.INFO):
        top_changes = store.read("category_moves").orderBy(desc("transactions"))
        for old_category, new_category, count in top_changes.take(_MAX_LOGGED_CHANGES):
            log.info("%d row(s) moved from %s to %s", count, old_category, new_category)
    return store


def apply_corrections(store: Store, labels: DataFrame) -> Store:
    """Apply manual category labels to the ledger, ignoring labels for unknown line ids."""
    changes = Lookup(
        store.read("ledger")
        .join(get_latest_labels(labels).toDF("line_id", "new_label"), "line_id")
        .filter(~equal_null("label", "new_label"))
        .select("line_id", "month", "new_label"),
        months=collect_set("month"),
    )
    months = changes.measured["months"]
    if months:
        store.commit(
            {"ledger": _rewrite_months(store, months, changes.rows, "label")},
            has_labels=True,
        )
    return store


def _with_null_labels(df: DataFrame) -> DataFrame:
    null_label = lit(None).cast("string")
    return df.withColumns({"rule_category": col("category"), "label": null_label})


def _apply_changes(df: DataFrame, changes: DataFrame, column: str) -> DataFrame:
    """Update ``column`` from ``changes``, whose rows are (line id, new value)."""
    joined = df.join(changes.toDF("line_id", "new_value"), "line_id", "left")
    return _with_new_values(joined, column)


def _rewrite_months(
    store: Store, months: list[str], changes: DataFrame, column: str
) -> TableWrite:
    """Build a partition overwrite that updates ``column`` from (line id, month, new value) rows.

    Repartitioning by month and line id co-locates each change with its row and sets the output file
    layout, so any number of changes takes one shuffle. A join would need an extra shuffle first.
    """
    combined = store.read("ledger", months).unionByName(
        changes.toDF("line_id", "month", "change"), allowMissingColumns=True
    )
    line_window = Window.partitionBy("month", "line_id", "_slice")
    merged = (
        _repartition_by_slice(
            combined, {month: store.size("ledger", [month]) for month in months}
        )
        .withColumn("new_value", F.max("change").over(line_window))
        .filter(isnull("change"))
        .drop("change", "_slice")
    )
    return TableWrite(_with_new_values(merged, column), "month", months, arranged=True)


def _repartition_by_slice(df: DataFrame, bytes_by_month: dict[str, int]) -> DataFrame:
    """Hash-partition each month by line id according to its size. ``_slice`` is the partition id.

    Range partitioning would need an extra full scan just to estimate the size of each month.
    """
    spark = df.sparkSession
    target_bytes = advised_partition_bytes(spark)
    slice_counts = [
        size * _SHUFFLE_EXPANSION_FACTOR // target_bytes + 1
        for size in bytes_by_month.values()
    ]
    slice_ranges = list(
        zip(bytes_by_month, slice_counts, accumulate(slice_counts, initial=0))
    )
    slice_ranges_df = from_rows(
        spark, slice_ranges, "month string, _count int, _first int"
    )
    block_hash = F.hash(shiftright("line_id", _LOCALITY_BITS))
    return (
        df.join(broadcast(slice_ranges_df), "month")
        .select(
            *columns_except(df),
            (col("_first") + pmod(block_hash, "_count")).alias("_slice")
        )
        .repartitionById(max(sum(slice_counts), 1), "_slice")
    )


def _with_new_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.withColumn(column, coalesce("new_value", column))
        .withColumn("category", coalesce("label", "rule_category"))
        .drop("new_value")
    )
