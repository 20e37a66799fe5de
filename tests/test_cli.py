"""End-to-end CLI tests, from arguments to output tables. All statements are synthetic."""

import re

import pytest

from ledgerloom.cli import main
from ledgerloom.sources.store import Store
from tests.support import (
    HEADER,
    NOON,
    line,
    message,
    collect_tuples,
    make_upload,
    write_tables,
)

STATEMENT = "\n".join(
    [
        HEADER,
        '01/03/2025,NEFT CR-1-MILLS LTD-SALARY,,,,"1,00,000.00",',
        *(
            f"{day}/03/2025,UPI-CORNER KIRANA-k@bank-B1-1-Bill,,,{100 + day},,"
            for day in range(1, 10)
        ),
        "15/03/2025,UPI-GRAND KIRANA-g@bank-B1-1-Bill,,,9055,,",
        "Total",
    ]
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_analyze_prints_summary_and_writes_report_next_to_input(
    spark, run, tmp_path, capsys, caplog
):
    (tmp_path / "march.csv").write_text(STATEMENT)
    assert (
        run("analyze", "--input", tmp_path / "march.csv", "--top-n", 1, "--report") == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("Rs 100,000.00", "90.0%", "Grand Kirana", "9,055")
    )
    assert "Corner Kirana" not in stdout
    assert "Dropped 1 line(s) without a valid date" in caplog.messages

    report = Store(spark, tmp_path / "march_report")
    assert collect_tuples(report.read("category_totals"), "category", "spend") == [
        ("Groceries", 10_000)
    ]
    assert collect_tuples(report.read("outlier_page"), "date_text", "z_text") == [
        ("2025-03-15", "2.85")
    ]


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    assert run("analyze", "--input", tmp_path / "absent.csv") == 1
    assert "absent.csv was not found" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(run, tmp_path, capsys):
    assert run("query", "summary_stats", "--data", tmp_path) == 1
    assert "statement_lines.parquet" in capsys.readouterr().err


def test_load_accepts_custom_date_format(spark, run, tmp_path):
    (tmp_path / "short.csv").write_text(STATEMENT.replace("/03/2025", "-03-25"))
    path_args = ("--input", tmp_path / "short.csv", "--output", tmp_path / "out")
    assert run("load", *path_args, "--date-format", "d-MM-yy") == 0
    transactions_df = Store(spark, tmp_path / "out").read("transactions")
    assert collect_tuples(transactions_df, "month") == [("2025-03",)] * 11


def test_imports_export_directory_and_generates_all_reports(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    for name, month in (("march.csv", "03"), ("7_1.csv", "04")):
        text = re.sub(r"(\d+)/03/", lambda match: f"{match[1]:0>2}-{month}-", STATEMENT)
        (tmp_path / "in" / name).write_text(text)
    ledger_args = ("--ledger", tmp_path / "ledger")
    export_args = ("--input", tmp_path / "in", "--date-format", "dd-MM-yyyy")
    assert run("import-exports", *export_args, *ledger_args) == 0
    expected_spend = {
        ("explore-exports", *export_args): [20_000],
        ("month-report", "--month", "2025-04"): [10_000],
        ("account-reports",): [10_000, 10_000],
    }
    for (report, *extra_args), spend in expected_spend.items():
        assert (
            run(report, *ledger_args, *extra_args, "--output", tmp_path / report) == 0
        )
        totals_df = Store(spark, tmp_path / report).read("category_totals")
        assert [row.spend for row in totals_df.collect()] == spend
    rows = Store(spark, tmp_path / "ledger").read("ledger").collect()
    assert len({row.line_id for row in rows}) == len(rows) == 22
    assert {row.account_id for row in rows} == {0, 7}


def test_pivot_has_one_column_per_account_category(spark, run, tmp_path):
    categories = ["Total", "pets", "Pets", "Misc. `odd`"]
    data_dir = write_tables(
        tmp_path / "data",
        statement_lines=[
            line(9, account_id=2),
            *(line(n, -1 - n, narration=f"#{n}") for n in range(4)),
        ],
        account_rules=[
            dict(
                account_rule_id=n,
                account_id=1,
                priority=0,
                category=name,
                keyword=f"#{n}",
            )
            for n, name in enumerate(categories)
        ],
    )
    assert (
        run("pivot", "--data", data_dir, "--account", 1, "--output", tmp_path / "out")
        == 0
    )
    assert Store(spark, tmp_path / "out").read("pivot").first().asDict() == {
        "month": "2025-03",
        "total": 10,
        "Misc. `odd`": 4,
        "Pets": 3,
        "Total (2)": 1,
        "pets (2)": 2,
    }
    assert (
        run("pivot", "--data", data_dir, "--account", 404, "--output", tmp_path / "out")
        == 0
    )
    assert Store(spark, tmp_path / "out").read("pivot").columns == ["month", "total"]


def test_logs_path_of_file_with_missing_columns(run, tmp_path, caplog):
    (tmp_path / "other.csv").write_text(STATEMENT.replace("Value Dt", "Value Date"))
    assert run("analyze", "--input", tmp_path) == 1
    assert (
        f"Refused file {tmp_path / 'other.csv'}: it lacks value_date" in caplog.messages
    )
    assert [path.name for path in tmp_path.iterdir()] == ["other.csv"]


def test_rejects_malformed_month(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "month-report",
            "--ledger",
            tmp_path,
            "--month",
            "March",
            "--output",
            tmp_path,
        )
    assert "yyyy-MM" in capsys.readouterr().err


def test_model_trained_on_corrections_predicts_in_later_run(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        statement_lines=[line(1), line(2, txn_date="01/04/2025")],
        category_labels=[{"line_id": 1, "category": "Gifts", "labeled_at": NOON}],
    )
    ledger_args = ("--ledger", tmp_path / "ledger")
    model_args = ("--model", tmp_path / "model")
    month_args = ("--month", "2025-04")
    output_dir = tmp_path / "out"
    assert run("build-ledger", "--data", data_dir, *ledger_args) == 0
    assert run("apply-corrections", "--data", data_dir, *ledger_args) == 0
    assert (
        run("predict-categories", *ledger_args, *model_args, "--output", output_dir)
        == 1
    )
    assert run("learn-categories", *ledger_args, *model_args, *month_args) == 0
    assert (
        run(
            "predict-categories",
            *ledger_args,
            *model_args,
            *month_args,
            "--output",
            output_dir,
        )
        == 0
    )
    predictions_df = Store(spark, output_dir).read("predictions")
    assert collect_tuples(predictions_df, "line_id", "predicted_category") == [
        (2, "Gifts")
    ]


def test_feed_jobs_and_named_queries_write_output_tables(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", statement_lines=[line(1)], bank_feed=[message(1)] * 2
    )
    assert (
        run("follow", "health", "--data", data_dir, "--output", tmp_path / "health")
        == 0
    )
    assert (
        run("query", "top_merchants", "--data", data_dir, "--output", tmp_path / "top")
        == 0
    )
    hourly_df = Store(spark, tmp_path / "health").read("hours")
    assert collect_tuples(hourly_df, "deliveries", "messages") == [(2, 1)]
    assert collect_tuples(Store(spark, tmp_path / "top").read("top_merchants")) == [
        ("Shop", 1, 1, 1)
    ]


def test_reports_reflect_latest_recategorization(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", statement_lines=[line(1, -5), line(2, -7)]
    )
    (tmp_path / "rules.json").write_text('{"Shopping": ["shop"]}')
    ledger_args = ("--ledger", tmp_path / "ledger")
    assert run("build-ledger", "--data", data_dir, *ledger_args) == 0
    assert run("recategorize", *ledger_args, "--rules", tmp_path / "rules.json") == 0
    for report, *extra_args in [
        ["account-reports"],
        ["explore"],
        ["month-report", "--month", "2025-03"],
    ]:
        assert (
            run(report, *ledger_args, *extra_args, "--output", tmp_path / report) == 0
        )
        totals_df = Store(spark, tmp_path / report).read("category_totals")
        assert collect_tuples(totals_df, "category", "spend") == [("Shopping", 12)]


@pytest.mark.parametrize(
    "command, source, table, rows",
    [
        ("validate", "input", "verdicts", 1),
        ("watch", "input", "ledger", 11),
        ("merge-uploads", "data", "transactions", 12),
        ("update-monthly-spend", "data", "monthly_spend", 1),
    ],
)
def test_ingestion_commands_write_output_tables(
    spark, run, tmp_path, command, source, table, rows
):
    write_tables(
        tmp_path / "in",
        statement_lines=[line(1)],
        statement_files=[make_upload(2, STATEMENT)],
    )
    (tmp_path / "in" / "1_2.csv").write_text(STATEMENT)
    assert (
        run(command, f"--{source}", tmp_path / "in", "--output", tmp_path / "out") == 0
    )
    assert Store(spark, tmp_path / "out").read(table).count() == rows
