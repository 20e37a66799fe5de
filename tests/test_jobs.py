"""Test table-writing jobs: reuse, idempotency and crash recovery. All statements are synthetic."""

import os
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ledgerloom.functions.cells import COMMON_DATE_FORMATS
from ledgerloom.jobs import exports, extracts, ledger, merging, monthly_spend, reports
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.plans import inputs
from ledgerloom.schema import MissingColumnsError
from ledgerloom.sources.exports import ingest_uploads
from ledgerloom.sources.files import FileSystem
from ledgerloom.sources.rules import rules_from_mapping
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import InputTables
from tests.support import (
    HEADER,
    NOON,
    run_reference_sql,
    make_table_df,
    line,
    collect_tuples,
    make_upload,
    write_table,
    write_tables,
)

LINES = [
    line(1, -10, narration="PETROL", txn_date="05/02/2025"),
    line(2, -20, narration="TEA"),
    line(3, -30, narration="TEA"),
    line(4, txn_date="Total"),
]


@contextmanager
def stopping_before_the_commit():
    """Simulate a crash after the job writes its data files but before it commits."""
    with patch.object(FileSystem, "create_text", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@pytest.fixture
def tables(spark, tmp_path):
    return InputTables(spark, write_tables(tmp_path / "data", statement_lines=LINES))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "kept")


def test_ledger_is_rebuilt_only_when_input_changes(spark, tables, rules, folder):
    with stopping_before_the_commit():
        ledger.build(tables, rules, folder)
    assert "ledger" not in Store(spark, folder)

    store = ledger.build(tables, rules, folder)
    assert collect_tuples(ledger.read(store), "line_id") == [(1,), (2,), (3,)]
    assert collect_tuples(store.read("quarantine"), "line_id", "reason") == [
        (4, "bad_date")
    ]
    assert ledger.build(tables, rules, folder).paths("ledger") == store.paths("ledger")

    write_tables(tables.folder, statement_lines=LINES[1:])
    assert collect_tuples(
        ledger.read(ledger.build(tables, rules, folder)), "line_id"
    ) == [(2,), (3,)]


def test_concurrent_builds_commit_one_complete_ledger(spark, tables, rules, folder):
    original_require = tables.require

    def require_with_concurrent_build(*args):
        ledger.build(InputTables(spark, tables.folder), rules, folder)
        original_require(*args)

    with patch.object(tables, "require", require_with_concurrent_build):
        store = ledger.build(tables, rules, folder)
    assert store.commits == 1
    assert collect_tuples(ledger.read(store), "line_id") == [(1,), (2,), (3,)]


def test_build_rejects_input_with_missing_raw_column(tables, rules, folder):
    path = tables.path("statement_lines")
    pq.write_table(pq.read_table(path).drop_columns("deposit_amt"), path)
    with pytest.raises(MissingColumnsError, match="deposit_amt"):
        ledger.build(tables, rules, folder)


def test_corrections_persist_across_recategorization_and_rebuild(
    spark, tables, rules, folder, caplog
):
    store = ledger.build(tables, rules, folder)
    february_paths = store.paths("ledger", ["2025-02"])
    labels = [{"line_id": 2, "category": "Gifts", "labeled_at": NOON}]
    ledger.apply_corrections(store, make_table_df(spark, "category_labels", labels))
    updated_rules = RuleBook(
        rules_from_mapping(spark, {"Fuel": ["PETROL", ""], "Drinks": ["TEA"]})
    )
    expected = [(1, "Fuel"), (2, "Gifts"), (3, "Drinks")]

    ledger.recategorize(store, updated_rules)
    assert collect_tuples(ledger.read(store), "line_id", "category") == expected
    assert collect_tuples(store.read("category_moves")) == [
        ("Uncategorized", "Drinks", 2)
    ]
    assert store.paths("ledger", ["2025-02"]) == february_paths
    assert "Rule 2 (Fuel) has no keyword and is ignored" in caplog.messages

    assert ledger.recategorize(store, updated_rules).read("category_changes").isEmpty()
    assert collect_tuples(ledger.read(store), "line_id", "category") == expected

    write_tables(tables.folder, statement_lines=[*LINES, line(5, narration="TEA")])
    rebuilt_store = ledger.build(tables, updated_rules, folder)
    assert collect_tuples(ledger.read(rebuilt_store), "line_id", "category") == [
        *expected,
        (5, "Drinks"),
    ]


def test_recategorize_preserves_duplicates_and_rows_with_null_id_or_narration(
    spark, tables, rules, folder
):
    edge_cases = [
        LINES[1],
        line(None, narration="TEA"),
        line(5, narration=None),
        line(1, narration="TEA"),
    ]
    write_tables(tables.folder, statement_lines=[*LINES, *edge_cases])
    store = ledger.build(tables, rules, folder)
    original_dtypes = store.read("ledger").dtypes

    ledger.recategorize(store, RuleBook(rules_from_mapping(spark, {"Drinks": ["TEA"]})))
    assert store.read("ledger").dtypes == original_dtypes
    assert store.read("category_changes").count() == 6
    assert collect_tuples(ledger.read(store), "line_id", "month", "category") == [
        (1, "2025-02", "Uncategorized"),
        *[(line_id, "2025-03", "Drinks") for line_id in (1, 2, 2, 3)],
        (5, "2025-03", "Uncategorized"),
        (None, "2025-03", "Drinks"),
    ]


def test_month_report_reads_only_requested_partition(tables, rules, folder, tmp_path):
    store = ledger.build(tables, rules, folder)
    assert all(
        "month=2025-03" in path for path in ledger.read(store, ["2025-03"]).inputFiles()
    )
    report = reports.month_report(store, "2025-03", str(tmp_path / "report"))
    assert collect_tuples(
        report.read("summary"), "transaction_count", "total_spend"
    ) == [(2, 50)]

    overwritten_report = reports.month_report(store, "1999-01", report.folder)
    assert collect_tuples(overwritten_report.read("summary")) == [
        (0, 0, 0, 0, 0, 0.0, 0.0)
    ]
    assert overwritten_report.read("top_merchants").isEmpty()


@pytest.mark.parametrize(
    "month", ["2025-3", "2025-13", "03-2025", "2025-03-01", "2025-03\n", ""]
)
def test_validate_month_rejects_malformed_values(month):
    with pytest.raises(ValueError, match="yyyy-MM"):
        reports.validate_month(month)


def test_explore_writes_and_logs_findings(spark, awkward_dir, folder, caplog):
    caplog.set_level("INFO", "ledgerloom")
    report = reports.explore(inputs.ledger(spark, awkward_dir), folder)
    row_count = run_reference_sql("build_ledger", awkward_dir).num_rows
    uncategorized = run_reference_sql(
        "uncategorized_transactions", awkward_dir
    ).to_pandas()
    outliers = run_reference_sql("category_outliers", awkward_dir).to_pandas()
    spend = run_reference_sql("spend_transactions", awkward_dir).to_pandas()

    assert collect_tuples(report.read("findings")) == [
        (
            row_count,
            16,
            len(uncategorized),
            len(outliers),
            len(uncategorized) / row_count,
        )
    ]
    assert collect_tuples(
        report.read("earliest_uncategorized"), "place", "line_id"
    ) == list(enumerate(uncategorized.sort_values(["date", "line_id"]).line_id[:10], 1))
    assert collect_tuples(report.read("outliers"), "place", "line_id") == list(
        enumerate(outliers.sort_values("place").line_id[:15], 1)
    )
    latest_months = {
        month for (month,) in collect_tuples(report.read("latest_months"), "month")
    }
    assert latest_months == set(sorted(spend.month.unique())[-5:])
    assert report.read("scored_spend").count() == len(spend)
    assert report.read("net_savings").count() == spend.month.nunique()
    assert f"The ledger has {row_count} rows and 16 columns" in caplog.messages


def test_exported_files_are_globally_sorted_by_row_number(spark, awkward_dir, folder):
    export = extracts.export_by_date(inputs.lines(spark, awkward_dir), folder)
    (path,) = export.paths("transactions")
    files = sorted(Path(path).glob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    expected = run_reference_sql("tidy_transactions", awkward_dir).to_pylist()
    expected.sort(key=lambda row: (row["date"], row["line_id"]))
    assert len(files) > 1
    assert rows == [{"row_no": row_no, **row} for row_no, row in enumerate(expected)]


def test_monthly_spend_counts_each_line_once(tables, rules, folder):
    late_line = line(5, -5, narration="TEA", landed_at=NOON + timedelta(days=90))
    columns = ("month", "category", "spend", "transactions", "last_change")

    february_paths = monthly_spend.update(tables, rules, folder).paths(
        "monthly_spend", ["2025-02"]
    )
    write_tables(
        tables.folder,
        statement_lines=[*LINES, line(6, -7, narration="RENT"), late_line],
    )
    with stopping_before_the_commit():
        monthly_spend.update(tables, rules, folder)
    store = monthly_spend.update(tables, rules, folder)
    expected = [
        ("2025-02", "Fuel", 10, 1, "kept"),
        ("2025-03", "Rent", 7, 1, "inserted"),
        ("2025-03", "Uncategorized", 55, 3, "updated"),
    ]
    assert collect_tuples(monthly_spend.read(store), *columns) == expected
    assert store.paths("monthly_spend", ["2025-02"]) == february_paths

    rerun_df = monthly_spend.read(monthly_spend.update(tables, rules, folder))
    assert collect_tuples(rerun_df, *columns) == [
        (*row[:4], "kept") for row in expected
    ]


def test_monthly_spend_ingests_late_arriving_lines_without_rereading_old_files(
    spark, rules, tmp_path
):
    tables = InputTables(spark, tmp_path)
    folder = str(tmp_path / "kept")
    old_file, late_file = (
        Path(tables.path("statement_lines"), f"{name}.parquet") for name in "ab"
    )
    write_table(old_file, "statement_lines", [line(9, -10)])
    monthly_spend.update(tables, rules, folder)

    # Corrupt the file but preserve its size and mtime, so only reading it would reveal the change.
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_table(
        late_file,
        "statement_lines",
        [line(1, -5, landed_at=NOON - timedelta(seconds=1))],
    )
    for _ in range(2):
        store = monthly_spend.update(tables, rules, folder)
        assert collect_tuples(monthly_spend.read(store), "spend", "transactions") == [
            (15, 2)
        ]


def test_monthly_spend_is_recomputed_when_rules_change(spark, tables, rules, folder):
    monthly_spend.update(tables, rules, folder)
    updated_rules = RuleBook(
        rules_from_mapping(spark, {"Car": ["PETROL"], "Drinks": ["TEA"]})
    )
    store = monthly_spend.update(tables, updated_rules, folder)
    assert collect_tuples(monthly_spend.read(store), "category", "spend") == [
        ("Car", 10),
        ("Drinks", 50),
    ]


def test_rejected_upload_is_merged_once_fixed(spark, rules, folder):
    store = merging.start(make_table_df(spark, "statement_lines", LINES), rules, folder)
    for text, inserted, rejected in [
        (None, 0, [(1,)]),
        (f"{HEADER}\n01/04/2025,RENT,,,5,,", 1, []),
    ]:
        uploads_df = make_table_df(spark, "statement_files", [make_upload(1, text)])
        assert merging.merge(store, uploads_df, rules).inserted == inserted
        assert collect_tuples(store.read("refused_files"), "file_id") == rejected


def test_date_formats_are_detected_per_statement(spark, rules, folder, tmp_path):
    raw_dates = [
        (1, "5/3/2025"),
        (1, "05-03-2025"),
        (1, "5.3.2025"),
        (1, "05/03/25"),
        (1, "2025-3-05"),
        (2, "03/05/2025"),
        (2, "03/25/2025"),
        (2, "05/03/25"),
        (1, "31-02-2025"),
        (1, "2025-03-05 "),
        (1, "5/3/025"),
        (1, None),
    ]
    lines = [
        line(line_id, statement_id=statement_id, txn_date=raw_date, value_dt=raw_date)
        for line_id, (statement_id, raw_date) in enumerate(raw_dates)
    ]
    tables = InputTables(spark, write_tables(tmp_path / "data", statement_lines=lines))
    assert ledger.build(tables, rules, folder).read("ledger").count() == 2

    store = ledger.build(
        tables, rules, folder, COMMON_DATE_FORMATS, detect_month_first=True
    )
    rows = sorted(ledger.read(store).collect())
    assert [row.date_layout for row in rows] == [
        *COMMON_DATE_FORMATS,
        "M/d/yyyy",
        "M/d/yyyy",
        "d/M/yy",
    ]
    assert [row.date.day for row in rows] == [5, 5, 5, 5, 5, 5, 25, 5]
    assert all(row.month == "2025-03" and row.value_date == row.date for row in rows)
    assert collect_tuples(store.read("quarantine"), "line_id", "txn_date") == [
        (line_id, raw_date) for line_id, (_, raw_date) in enumerate(raw_dates[8:], 8)
    ]


def test_merge_is_idempotent_and_order_independent(spark, rules, folder):
    existing_record = "05/03/2025, TEA ,,,20.00,,"
    new_record = "01/04/2025,RENT,,,500,,"
    first_upload = make_upload(
        8, "\n".join([HEADER, existing_record, new_record, new_record, "Total"])
    )
    second_upload = make_upload(
        3, "\n".join([HEADER, new_record]), uploaded_at=NOON + timedelta(hours=1)
    )
    invalid_upload = make_upload(5, "Date;Narration")
    store = merging.start(make_table_df(spark, "statement_lines", LINES), rules, folder)

    def merge(*uploads):
        return merging.merge(
            store, make_table_df(spark, "statement_files", uploads), rules
        )

    assert merge(second_upload) == (1, 0)
    with stopping_before_the_commit():
        merge(first_upload, invalid_upload)
    assert merge(first_upload, second_upload, invalid_upload) == (0, 2)
    assert merge(first_upload, second_upload, invalid_upload) == (0, 0)
    assert collect_tuples(
        merging.read(store), "amount", "line_id", "files", "first_file_id"
    ) == [
        (-500, None, 2, 8),
        (-30, 3, 0, None),
        (-20, 2, 1, 8),
        (-10, 1, 0, None),
    ]
    assert collect_tuples(store.read("refused_files"), "file_id") == [(5,)]
    assert collect_tuples(store.read("quarantine"), "file_id", "txn_date") == [
        (8, "Total")
    ]


def test_load_quarantines_invalid_lines_and_rejects_invalid_files(
    spark, folder, tmp_path, caplog
):
    uploads = [
        make_upload(1, f"{HEADER}\n05/03/2025,TEA\nTotal\n"),
        make_upload(2, HEADER.replace("Narration", "Details")),
        make_upload(3, None),
    ]
    ingested = ingest_uploads(
        make_table_df(spark, "statement_files", uploads), str(tmp_path / "in")
    )
    store = exports.load(ingested, folder)
    assert collect_tuples(store.read("transactions"), "file_id", "narration") == [
        (1, "TEA")
    ]
    assert collect_tuples(store.read("quarantine"), "file_id", "txn_date") == [
        (1, "Total")
    ]
    assert collect_tuples(store.read("refused_files"), "file_id", "status") == [
        (2, "bad_header"),
        (3, "missing"),
    ]
    assert caplog.messages == [
        "Refused file 2: it lacks narration",
        "Refused file 3: it is missing",
        "Dropped 1 line(s) without a valid date",
    ]
