"""Queries over uploaded CSV exports. Each writes the uploads to a landing folder and reads them."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import exports, ledger, merging, reports
from ledgerloom.plans import inputs
from ledgerloom.session import new_work_folder
from ledgerloom.sources.exports import Exports, ingest_uploads


def load_statement_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load uploads into one cleaned table, quarantining rejected files and undated records."""
    store = exports.load(
        _ingest_uploads(spark, data_dir), folder or new_work_folder(spark, "load")
    )
    return store.read("transactions")


def validate_statement_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report each upload's validation status, missing columns and records that would be dropped."""
    folder = folder or new_work_folder(spark, "validate")
    results_df = exports.validate(_ingest_uploads(spark, data_dir), folder).read(
        "verdicts"
    )
    return results_df.select(
        "file_id", "status", "missing_columns", "records", "dropped_records"
    )


def analyze_statement_files(
    spark: SparkSession, data_dir: str, folder: str | None = None, top_n: int = 10
) -> DataFrame:
    """Compute summary metrics, top merchants and the outlier count separately for each upload."""
    analysis = exports.analyze(
        _ingest_uploads(spark, data_dir),
        inputs.rules(spark, data_dir),
        folder or new_work_folder(spark, "analyze"),
        top_n,
    )
    return exports.build_overview(analysis, "file_id")


def explore_statement_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store uploads as one ledger, run the exploratory analysis and return one row per metric."""
    folder = folder or new_work_folder(spark, "explore")
    rules = inputs.rules(spark, data_dir)
    ledger_df = ledger.read(
        exports.build_ledger(
            _ingest_uploads(spark, data_dir), rules, f"{folder}/ledger"
        )
    )
    return reports.get_review_metrics(
        reports.explore(ledger_df, f"{folder}/review", stored=True), ledger_df
    )


def merge_uploads_into_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge all uploads into the stored ledger and return the deduplicated transactions."""
    rules = inputs.rules(spark, data_dir)
    folder = folder or new_work_folder(spark, "merge")
    store = merging.start(inputs.lines(spark, data_dir), rules, folder)
    merging.merge(store, inputs.table(spark, data_dir, "statement_files"), rules)
    return merging.read(store)


def _ingest_uploads(spark: SparkSession, data_dir: str) -> Exports:
    uploads_df = inputs.table(spark, data_dir, "statement_files")
    return ingest_uploads(uploads_df, new_work_folder(spark, "landing"))
