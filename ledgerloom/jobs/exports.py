"""Batch jobs that validate, load and analyse CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    sort_array,
    struct,
    zeroifnull,
)

from ledgerloom.jobs import ledger as stored_ledger
from ledgerloom.jobs.notices import warn_dropped_lines, warn_rejected_files
from ledgerloom.operators import outliers, reporting, spending
from ledgerloom.operators.categorize import RuleBook, build_ledger_rows
from ledgerloom.session import materialize_as_parquet
from ledgerloom.sources.exports import Exports
from ledgerloom.sources.store import Store, TableWrite

PREVIEW_OUTLIERS = 10


def validate(exports: Exports, output_dir: str) -> Store:
    """Write the ``verdicts`` table: whether each file loads and how many records would be dropped."""
    return Store(exports.files.sparkSession, output_dir).commit(
        {"verdicts": exports.verdicts()}
    )


def load(exports: Exports, output_dir: str) -> Store:
    """Write the cleaned ``transactions`` table, along with ``refused_files`` and ``quarantine``."""
    transactions = exports.transactions.drop("line_id", "line_no")
    return _publish(exports, output_dir, {"transactions": transactions})


def build_ledger(exports: Exports, rules: RuleBook, output_dir: str) -> Store:
    """Write the exports as a ledger that all reports can read, overwriting any existing one."""
    return _publish(
        exports, output_dir, stored_ledger.build_from_exports(exports, rules)
    )


def analyze(
    exports: Exports,
    rules: RuleBook,
    output_dir: str,
    top_n: int = 10,
    full_report: bool = False,
    threshold: float = outliers.DEFAULT_THRESHOLD,
) -> Store:
    """Analyse each file independently and write ``summary``, ``top_merchants`` and ``outliers``.

    If ``full_report`` is set, also write the category tables and formatted pages, and use the
    report's outlier limit instead of the preview limit.
    """
    keys = exports.keys
    ledger = materialize_as_parquet(
        build_ledger_rows(exports.transactions, rules).select(
            *keys, *reporting.LEDGER_COLUMNS
        )
    )
    report = reporting.Report(ledger, keys, threshold).keeping_outliers()
    outlier_counts = report.outliers.groupBy(*keys).count()
    files = exports.accepted.join(outlier_counts, keys, "left").select(
        *keys, zeroifnull("count").alias("outlier_count")
    )
    tables = {
        "summary": spending.summarize_monthly_sums(report.sums, keys, including=files),
        **report.highlights(
            top_n, reporting.MAX_OUTLIERS_PER_PAGE if full_report else PREVIEW_OUTLIERS
        ),
    }
    if full_report:
        tables |= report.category_tables()
        tables["summary_page"] = reporting.summary_page(tables["summary"], keys)
        tables["outlier_page"] = reporting.outlier_page(tables["outliers"], keys)
    return _publish(exports, output_dir, tables)


def build_overview(analysis: Store, key: str) -> DataFrame:
    """Return one row per file of an :func:`analyze` run: measures, top merchants and outlier count."""
    ranked_merchants = sort_array(collect_list(struct("place", "merchant")))["merchant"]
    merchants_by_file = (
        analysis.read("top_merchants").groupBy(key).agg(ranked_merchants.alias("names"))
    )
    return (
        analysis.read("summary")
        .join(merchants_by_file, key, "left")
        .select(
            key,
            *spending.SUMMARY_MEASURES,
            coalesce("names", array()).alias("top_merchants"),
            "outlier_count",
        )
    )


def _publish(
    exports: Exports, output_dir: str, tables: dict[str, TableWrite | DataFrame]
) -> Store:
    reject_tables = {"refused_files": exports.refused, "quarantine": exports.undated}
    store = (
        Store(exports.files.sparkSession, output_dir)
        .emptied()
        .commit({**tables, **reject_tables})
    )
    warn_rejected_files(store.read("refused_files"), exports.keys[0])
    warn_dropped_lines(store.read("quarantine"))
    return store
