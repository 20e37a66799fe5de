"""CLI command handlers. Each handler's docstring is used as its help text."""

import re
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnotnull

from ledgerloom.jobs import exports, ledger, merging, monthly_spend, reports
from ledgerloom.models.categorizer import Categorizer
from ledgerloom.operators import cleaning, reporting, spending
from ledgerloom.operators.categorize import RuleBook, categorize_with_account_rules
from ledgerloom.plans import catalog
from ledgerloom.session import new_work_folder, reading_small_files
from ledgerloom.sources.exports import Exports, read_exports
from ledgerloom.sources.files import FileSystem
from ledgerloom.sources.rules import built_in_rules, read_rules
from ledgerloom.sources.store import Store, TableWrite
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming import (
    alerts,
    balances,
    bursts,
    entries,
    health,
    transfers,
    uploads,
)
from ledgerloom.streaming.runner import StreamJob

# Limits terminal output only; the output tables include every file.
_MAX_FILES_SHOWN = 20

FEED_JOBS = (
    "ledger",
    "monthly-spend",
    "alerts",
    "health",
    "balances",
    "bursts",
    "transfers",
)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Show summary metrics, top merchants and outliers for each CSV export."""
    if args.report and not args.output:
        input_path = FileSystem(spark, args.input).qualified(args.input)
        output_dir = re.sub(r"(?i)\.csv$", "", input_path) + "_report"
    else:
        output_dir = args.output or new_work_folder(spark, "analysis")
    analysis = exports.analyze(
        _load_exports(spark, args),
        _rules(spark, args),
        output_dir,
        args.top_n,
        args.report,
        args.threshold,
    )
    pages = reporting.summary_page(analysis.read("summary"), ["file", "outlier_count"])
    preview_pages = pages.orderBy("file").take(_MAX_FILES_SHOWN + 1)
    if not preview_pages:
        raise ValueError(f"{args.input} holds no export with all seven columns")

    for page in preview_pages[:_MAX_FILES_SHOWN]:
        print(f"\n{page.file}")
        for name in (*pages.columns[2:], "outlier_count"):
            print(f"  {name.replace('_', ' '):20}{page[name]}")
        merchants, outliers = (
            analysis.read(table).filter(col("file") == page.file).orderBy("place")
            for table in ("top_merchants", "outliers")
        )
        print("Top merchants")
        merchants.drop("file").show(args.top_n, truncate=False)
        if page.outlier_count:
            print("Highest outliers")
            reporting.outlier_page(outliers).show(
                exports.PREVIEW_OUTLIERS, truncate=False
            )
    if len(preview_pages) > _MAX_FILES_SHOWN:
        print(
            f"Only the first {_MAX_FILES_SHOWN} files are shown; the tables have them all"
        )
    _print_tables(analysis)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Report whether each CSV export can be loaded and how many records would be dropped."""
    _print_tables(exports.validate(_load_exports(spark, args), args.output))


def load(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV exports into one typed table."""
    _print_tables(exports.load(_load_exports(spark, args), args.output))


def build_ledger(spark: SparkSession, args: Namespace) -> None:
    """Clean and categorize all statement lines into the stored ledger, unless it is up to date."""
    tables = InputTables(spark, args.data)
    rules = _rules(spark, args)
    _print_tables(
        ledger.build(
            tables, rules, args.ledger, args.date_format, args.detect_month_first
        )
    )


def import_exports(spark: SparkSession, args: Namespace) -> None:
    """Clean and categorize CSV exports, overwriting the stored ledger."""
    _print_tables(
        exports.build_ledger(
            _load_exports(spark, args), _rules(spark, args), args.ledger
        )
    )


def explore_exports(spark: SparkSession, args: Namespace) -> None:
    """Import CSV exports and review the resulting ledger, in one run."""
    import_exports(spark, args)
    explore(spark, args)


def recategorize(spark: SparkSession, args: Namespace) -> None:
    """Apply edited rules to the stored ledger."""
    _print_tables(ledger.recategorize(Store(spark, args.ledger), _rules(spark, args)))


def apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Apply manual category corrections to the stored ledger."""
    labels = InputTables(spark, args.data).read("category_labels")
    _print_tables(ledger.apply_corrections(Store(spark, args.ledger), labels))


def account_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the report tables for every account from the stored ledger."""
    ledger_df = ledger.read(Store(spark, args.ledger))
    _print_tables(
        reports.account_reports(ledger_df, args.output, args.top_n, stored=True)
    )


def month_report(spark: SparkSession, args: Namespace) -> None:
    """Write the report tables for one month from the stored ledger."""
    _print_tables(
        reports.month_report(
            Store(spark, args.ledger), args.month, args.output, args.top_n
        )
    )


def explore(spark: SparkSession, args: Namespace) -> None:
    """Review the stored ledger: categories, rule coverage, spend, outliers and savings."""
    _print_tables(
        reports.explore(
            ledger.read(Store(spark, args.ledger)), args.output, stored=True
        )
    )


def pivot(spark: SparkSession, args: Namespace) -> None:
    """Write monthly spend pivoted by the categories in the data, including user-defined ones."""
    tables = InputTables(spark, args.data)
    lines = tables.lines()
    if args.account is not None:
        lines = lines.filter(col("account_id") == args.account)
    categorized_df = categorize_with_account_rules(
        cleaning.clean_transactions(lines, args.date_format),
        tables.read("account_rules"),
        _rules(spark, args),
    )
    _print_tables(
        reports.write_category_pivots(
            spending.spend_rows(categorized_df), args.output, pooled=True
        )
    )


def merge_uploads(spark: SparkSession, args: Namespace) -> None:
    """Merge new uploads into the stored deduplicated transactions."""
    tables = InputTables(spark, args.data)
    rules = _rules(spark, args)
    store = merging.start(tables.lines(), rules, args.output, args.date_format)
    merging.merge(store, tables.read("statement_files"), rules, args.date_format)
    _print_tables(store)


def update_monthly_spend(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored monthly spend with lines that landed since the last run."""
    tables = InputTables(spark, args.data)
    rules = _rules(spark, args)
    _print_tables(
        monthly_spend.update(tables, rules, args.output, date_format=args.date_format)
    )


def learn_categories(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the ledger's corrections before a given month and evaluate it on the rest."""
    labeled_df = Store(spark, args.ledger).read("ledger").filter(isnotnull("label"))
    is_train = col("month") < args.month
    model = Categorizer.fit(labeled_df.filter(is_train))
    _print_tables(
        model.publish(Store(spark, args.model), held_out=labeled_df.filter(~is_train))
    )


def predict_categories(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to the stored ledger, or to one month of it."""
    months = [args.month] if args.month else None
    ledger_df = Store(spark, args.ledger).read("ledger", months)
    predictions = (
        Categorizer.load(Store(spark, args.model))
        .predict(ledger_df)
        .select("line_id", "month", "rule_category", "predicted_category", "confidence")
    )
    _print_tables(
        Store(spark, args.output).commit(
            {"predictions": TableWrite(predictions, "month", months)}
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load each export named <account_id>_<file_id>.csv that appears in a landing folder."""
    with reading_small_files(spark):
        _run_stream_job(
            uploads.job(spark, args.input, _rules(spark, args), args.date_format), args
        )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep tables in sync with the bank's live feed."""
    _run_stream_job(_build_feed_job(spark, args), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and store its result or show the first rows."""
    result = catalog()[args.name](spark, args.data)
    if args.output:
        _print_tables(Store(spark, args.output).commit({args.name: result}))
    else:
        result.show(truncate=60)


def _load_exports(spark: SparkSession, args: Namespace) -> Exports:
    return read_exports(spark, args.input, args.date_format)


def _rules(spark: SparkSession, args: Namespace) -> RuleBook:
    """Load ``--rules`` if given, falling back to the active rules in ``--data``, then the built-ins."""
    if args.rules:
        return RuleBook(read_rules(spark, args.rules))
    if "data" in args:
        return RuleBook(InputTables(spark, args.data).rules())
    return RuleBook(built_in_rules(spark))


def _build_feed_job(spark: SparkSession, args: Namespace) -> StreamJob:
    tables = InputTables(spark, args.data)
    feed = tables.feed()
    date_format = args.date_format
    match args.job:
        case "ledger":
            return entries.ledger_job(feed, _rules(spark, args), date_format)
        case "monthly-spend":
            return entries.monthly_spend_job(feed, _rules(spark, args), date_format)
        case "alerts":
            rules = _rules(spark, args)
            history = spending.spend_rows(
                rules.categorize(
                    cleaning.clean_transactions(tables.lines(), date_format)
                )
            )
            return alerts.job(feed, history, rules, date_format=date_format)
        case "health":
            return health.job(feed, date_format)
        case "balances":
            return balances.job(feed, date_format)
        case "bursts":
            return bursts.job(feed, date_format)
        case "transfers":
            return transfers.job(feed, date_format)
    raise ValueError(f"There is no feed job called {args.job}")


def _run_stream_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.output, args.every).awaitTermination()
    else:
        _print_tables(job.catch_up(args.output))


def _print_tables(store: Store) -> None:
    print(f"Tables in {store.folder}: {', '.join(store.tables)}")
