"""Incrementally ingest CSV exports from a landing directory.

The stream emits the paths of new files, and each micro-batch parses them the same way as a batch
load. Files must appear atomically, for example by being renamed into the directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.jobs.notices import warn_rejected_files
from ledgerloom.operators.categorize import RuleBook, build_ledger_rows
from ledgerloom.operators.frames import union_by_name
from ledgerloom.session import materialize, reading_small_files
from ledgerloom.sources import exports
from ledgerloom.sources.files import list_scan_files, without_wildcards
from ledgerloom.sources.landing import parse_upload_keys
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.sources.tables import FILES_PER_BATCH, NO_FILE_AGE_LIMIT
from ledgerloom.streaming.runner import StreamJob
from ledgerloom.streaming.totals import read_totals, build_totals_delta

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def quarantine_missing_uploads(receipts: DataFrame, output_dir: str) -> Store:
    """Append uploads that had no content to the ``refused_files`` table.

    These uploads never reach the stream, so the process that lands uploads should call this, with
    an ``output_dir`` separate from the stream's.
    """
    rejected = (
        receipts.filter(~col("is_present"))
        .withColumns(exports.empty_file_rejection())
        .select("file_id", "account_id", "status", "missing_columns")
    )
    store = Store(receipts.sparkSession, output_dir)
    existing = store.read("refused_files", like=rejected)
    return store.commit(
        {"refused_files": append(rejected.join(existing, "file_id", "left_anti"))}
    )


def job(
    spark: SparkSession,
    landing_dir: str,
    rules: RuleBook,
    date_format: DateFormat = DAY_FIRST,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Build a job that ingests or rejects each ``*.csv`` file under ``landing_dir`` exactly once.

    Appends to the tables ``ledger``, ``quarantine``, ``refused_files`` and ``monthly_totals``. A
    file that is not named ``<account_id>_<file_id>.csv`` is rejected with the status 'bad_name'.
    """
    key_columns = {"file": exports.file_name(), **parse_upload_keys()}
    has_valid_name = isnotnull("file_id") & isnotnull("account_id")

    def ingest_batch(batch_df: DataFrame, store: Store) -> dict[str, TableWrite]:
        paths_df = batch_df.select("path").coalesce(
            spark.sparkContext.defaultParallelism
        )
        # Safe to collect: a batch has at most ``files_per_batch`` paths.
        paths = [row.path for row in paths_df.collect()]
        parsed = exports.parse_files(
            batch_df.sparkSession, paths, key_columns, date_format
        )
        parsed = replace(parsed, lines=parsed.lines.filter(has_valid_name))
        empty_files = _find_empty_files(batch_df.sparkSession, landing_dir).withColumns(
            key_columns
        )
        file_statuses = union_by_name(
            [parsed.files, empty_files.select(*parsed.files.columns)]
        )
        rejected = materialize(
            file_statuses.withColumn(
                "status", when(has_valid_name, col("status")).otherwise("bad_name")
            )
            .filter(col("status") != "ok")
            .join(store.read("refused_files", like=file_statuses), "file", "left_anti")
        )
        warn_rejected_files(rejected, "file")

        transactions = parsed.transactions.drop("file", "line_id")
        ledger_rows = materialize(build_ledger_rows(transactions, rules))
        return {
            "ledger": append(ledger_rows, "month"),
            "quarantine": append(parsed.undated),
            "refused_files": append(rejected),
            "monthly_totals": build_totals_delta(
                ledger_rows,
                transactions=lit(1),
                money_in=greatest(col("amount"), lit(0)),
                money_out=greatest(-col("amount"), lit(0)),
            ),
        }

    options = {
        **exports.CSV_FILES,
        **NO_FILE_AGE_LIMIT,
        "maxFilesPerTrigger": files_per_batch,
    }
    files = spark.readStream.load(
        without_wildcards(landing_dir), "binaryFile", _FILE_SCHEMA, **options
    )
    return StreamJob(files.select("path"), ingest_batch)


def read(store: Store) -> DataFrame:
    """Return transaction counts, money in and money out by account, month and category."""
    return read_totals(store, "monthly_totals")


def _find_empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find zero-byte files in the file listing, since they trigger a batch but produce no rows."""
    with reading_small_files(spark):
        scan = spark.read.load(
            without_wildcards(landing_dir), "binaryFile", **exports.CSV_FILES
        )
    non_empty_files = scan.select(col("_metadata.file_path").alias("path"))
    paths_df = non_empty_files.coalesce(spark.sparkContext.defaultParallelism)
    return (
        list_scan_files(scan)
        .withColumn("file", exports.file_name())
        .join(paths_df.select(exports.file_name().alias("file")), "file", "left_anti")
        .withColumn("is_present", lit(True))
        .withColumns(exports.empty_file_rejection())
    )
