"""Upsert uploads into a deduplicated transaction ledger."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    least,
    lit,
    struct,
    zeroifnull,
)

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.functions.dates import year_month
from ledgerloom.jobs.notices import warn_dropped_lines, warn_rejected_files
from ledgerloom.operators import cleaning
from ledgerloom.operators.categorize import RuleBook, build_ledger_rows
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.lookups import Lookup
from ledgerloom.schema import TRANSACTION_KEY
from ledgerloom.session import new_work_folder
from ledgerloom.sources.exports import Exports, ingest_uploads
from ledgerloom.sources.store import Store, TableWrite, append

log = logging.getLogger(__name__)

_TABLE = "transactions"
_KEY = [*TRANSACTION_KEY, "month"]


class MergeCounts(NamedTuple):
    """Counts of distinct uploaded transactions that were inserted or matched an existing row."""

    inserted: int
    matched: int


def start(
    lines: DataFrame,
    rules: RuleBook,
    store_dir: str,
    date_format: DateFormat = DAY_FIRST,
) -> Store:
    """Open the ledger in ``store_dir``, initializing it from ``lines`` if it does not exist."""
    store = Store(lines.sparkSession, store_dir)
    if _TABLE in store:
        return store
    deduplicated = cleaning.deduplicate_transactions(
        cleaning.clean_transactions(lines, date_format)
    ).select(
        *TRANSACTION_KEY,
        year_month(col("date")).alias("month"),
        "line_id",
        lit(0).cast("bigint").alias("files"),
        lit(None)
        .cast("struct<uploaded_at timestamp, file_id bigint>")
        .alias("first_upload"),
    )
    return store.commit(
        {_TABLE: TableWrite(build_ledger_rows(deduplicated, rules), "month")}
    )


def merge(
    store: Store,
    uploads: DataFrame,
    rules: RuleBook,
    date_format: DateFormat = DAY_FIRST,
) -> MergeCounts:
    """Upsert uploads that have not been merged yet, rewriting only the affected month partitions.

    Merged file ids are committed with the ledger, so an interrupted or repeated merge never counts
    a file twice. Rejected files go to ``refused_files`` and undated records to ``quarantine``. A
    rejected file is retried whenever it is resubmitted, and removed from its table once fixed.
    """
    merged_files = store.read("merged_files", like=uploads.select("file_id"))
    pending_uploads = uploads.join(merged_files, "file_id", "left_anti")
    exports = ingest_uploads(
        pending_uploads, new_work_folder(store.spark, "landing"), date_format
    )
    incoming = Lookup(
        _deduplicate_uploads(exports), months=collect_set("month"), count=count("*")
    )
    months = incoming.measured["months"]
    existing = store.read(_TABLE, months)
    matched = Lookup(
        existing.join(incoming.joinable, _KEY, "left_semi"), count=count("*")
    )
    matched_count = matched.measured["count"]
    counts = MergeCounts(incoming.measured["count"] - matched_count, matched_count)

    upserted = _upsert_transactions(
        build_ledger_rows(incoming.rows, rules), matched.joinable
    )
    unchanged = existing.join(matched.joinable, _KEY, "left_anti")
    quarantine = exports.undated
    previously_rejected = store.read("refused_files", like=exports.refused)
    not_retried = previously_rejected.join(exports.files, "file_id", "left_anti")
    store.commit(
        {
            _TABLE: TableWrite(union_by_name([unchanged, upserted]), "month", months),
            "merged_files": append(exports.accepted.select("file_id")),
            "refused_files": union_by_name([not_retried, exports.refused]),
            "quarantine": append(quarantine),
        },
        last_merge=counts._asdict(),
    )
    warn_rejected_files(exports.refused, "file_id")
    warn_dropped_lines(quarantine)
    log.info("Inserted %d transaction(s) and matched %d", *counts)
    return counts


def read(store: Store) -> DataFrame:
    """Read the transactions with their line id, source file count and first source file id."""
    first_file_id = col("first_upload.file_id").alias("first_file_id")
    return store.read(_TABLE).select(
        *TRANSACTION_KEY, "category", "merchant", "line_id", "files", first_file_id
    )


def _deduplicate_uploads(exports: Exports) -> DataFrame:
    """Return each distinct uploaded transaction with its file count and earliest upload."""
    return (
        exports.transactions.join(
            exports.files.select("file_id", "uploaded_at"), "file_id"
        )
        .groupBy(*_KEY)
        .agg(
            count_distinct("file_id").alias("files"),
            F.min(struct("uploaded_at", "file_id")).alias("first_upload"),
        )
    )


def _upsert_transactions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return (
        incoming.alias("new")
        .join(existing.alias("old"), _KEY, "left")
        .select(
            *_KEY,
            "old.line_id",
            (zeroifnull("old.files") + col("new.files")).alias("files"),
            least("old.first_upload", "new.first_upload").alias("first_upload"),
            coalesce("old.category", "new.category").alias("category"),
            "new.merchant",
        )
    )
