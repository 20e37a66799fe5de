"""Test query plan properties that affect scalability but are not visible in query results."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from ledgerloom.jobs import reports
from ledgerloom.jobs.ledger import apply_corrections, build, recategorize
from ledgerloom.operators import balances, outliers
from ledgerloom.operators.categorize import RuleBook
from ledgerloom.operators.lookups import BROADCAST_CONFIG_KEY, lookup
from ledgerloom.plans import catalog, inputs
from ledgerloom.session import (
    CHECKPOINT_SETTING,
    materialize,
    new_work_folder,
    reading_small_files,
    get_shared_folder,
    working_copy,
)
from ledgerloom.sources.rules import rules_from_mapping
from ledgerloom.sources.store import Store, TableWrite
from ledgerloom.sources.tables import InputTables
from tests.support import NOON, make_table_df, line, collect_tuples, write_tables

MONEY_COLUMNS = {"withdrawal_amt", "deposit_amt"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def one_busy_account(spark, settings):
    """Return a skewed DataFrame whose rows share one account, statement, date and category."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "20")
    amount = (col("id") % 977 + 1).cast("decimal(18, 2)")
    return spark.range(20_000, numPartitions=10).withColumns(
        {
            **dict.fromkeys(["line_id", "line_no"], col("id")),
            **dict.fromkeys(["account_id", "statement_id", "category"], lit(1)),
            **dict.fromkeys(["amount", "spend", "closing_balance"], amount),
            "date": lit("2025-03-05").cast("date"),
        }
    )


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("extract_merchants", {"line_id", "txn_date", "narration"}, 0),
        ("categorize_transactions", {"line_id", "txn_date", "narration"}, 0),
        (
            "monthly_category_spend",
            {"account_id", "txn_date", "narration", *MONEY_COLUMNS},
            1,
        ),
        ("top_merchants", {"txn_date", "narration", *MONEY_COLUMNS}, 1),
        ("summary_stats", {"txn_date", *MONEY_COLUMNS}, 2),
    ],
)
@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_core_queries_scan_once_and_use_no_python_udfs(
    spark, samples, plan_of, name, columns, shuffles, size
):
    plan = plan_of(catalog()[name](spark, str(samples / size)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert "Python" not in plan
    assert plan.count("MF SIP") <= 1, "the keywords are searched more than once"


@pytest.mark.parametrize(
    "report, scans", [(reports.account_reports, 3), (reports.explore, 5)]
)
def test_reports_scan_ledger_expected_number_of_times(
    spark, awkward_dir, tmp_path, report, scans
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ledger_df = materialize(inputs.ledger(spark, awkward_dir))
    report(
        ledger_df.mapInArrow(count_rows, ledger_df.schema), str(tmp_path), stored=True
    )
    assert rows_read.value == scans * ledger_df.count()


def test_updates_too_large_to_broadcast_shuffle_ledger_once(
    spark, settings, plan_of, rules, tmp_path, monkeypatch
):
    lines = [
        line(1, narration="XYZ"),
        line(2, narration="TEA"),
        line(3, narration="TEA"),
    ]
    tables = InputTables(spark, write_tables(tmp_path / "data", statement_lines=lines))
    store = build(tables, rules, str(tmp_path / "ledger"))
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_and_count_shuffles(writer, path, **options):
        if path.startswith(f"{store.folder}/ledger/"):
            shuffles.append(
                len(re.findall(r"\) Exchange\nInput .*narration", plan_of(writer._df)))
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffles)
    settings(BROADCAST_CONFIG_KEY, "0")
    labels = [{"line_id": 2, "category": "Gifts", "labeled_at": NOON}]
    apply_corrections(store, make_table_df(spark, "category_labels", labels))
    recategorize(store, RuleBook(rules_from_mapping(spark, {"Drinks": ["TEA"]})))
    assert shuffles == [1, 1]
    expected = [(1, "Uncategorized"), (2, "Gifts"), (3, "Drinks")]
    assert collect_tuples(store.read("ledger"), "line_id", "category") == expected


def test_recategorize_scans_ledger_once_to_detect_changes_and_once_to_write(
    spark, rules, tmp_path, monkeypatch
):
    lines = [
        line(line_id, narration="TEA" if line_id % 2 else "XYZ")
        for line_id in range(10)
    ]
    tables = InputTables(spark, write_tables(tmp_path / "data", statement_lines=lines))
    store = build(tables, rules, str(tmp_path / "ledger"))
    rows_read = spark.sparkContext.accumulator(0)
    original_read = store.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count_rows(table, *months):
        df = original_read(table, *months)
        return df.mapInArrow(count_rows, df.schema) if table == "ledger" else df

    monkeypatch.setattr(store, "read", read_and_count_rows)
    recategorize(store, RuleBook(rules_from_mapping(spark, {"Drinks": ["TEA"]})))
    assert rows_read.value == 2 * len(lines)


def test_skewed_partition_is_rewritten_in_parallel(
    spark, settings, one_busy_account, tmp_path
):
    ledger_df = one_busy_account.withColumns(
        {
            **dict.fromkeys(["narration", "category", "rule_category"], lit("TEA")),
            "label": lit(None).cast("string"),
            "month": when(col("line_id") < 2000, "2025-02").otherwise("2025-03"),
        }
    )
    store = Store(spark, tmp_path).commit({"ledger": TableWrite(ledger_df, "month")})
    settings(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", store.size("ledger") // 4
    )
    recategorize(store, RuleBook(rules_from_mapping(spark, {"Drinks": ["TEA"]})))
    rewritten_df = store.read("ledger").where(col("category") == "Drinks")
    rows_per_file = rewritten_df.select(input_file_name()).toPandas().value_counts()
    assert rows_per_file.sum() == 20_000
    assert len(rows_per_file) <= 10 and rows_per_file.max() < 0.3 * rows_per_file.sum()


def test_working_copy_is_deleted_on_exit(spark):
    with working_copy(spark.range(3)) as df:
        copy_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert not copy_dir.parent.exists() and copy_dir.parents[1].exists()


def test_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    spend_df = catalog()["spend_transactions"](spark, awkward_dir)
    assert "EqualTo(account_id,7)" in plan_of(spend_df.where(col("account_id") == 7))


@pytest.mark.parametrize(
    "operator",
    [
        balances.running_balance,
        lambda df: balances.balance_breaks(df, lines_per_slice=500),
        outliers.scored,
        lambda df: outliers.rank_outliers(
            outliers.scored(df, threshold=1), ["account_id"]
        ),
    ],
    ids=["running balance", "balance breaks", "scores", "ranks"],
)
def test_skewed_account_is_distributed_across_tasks(one_busy_account, operator):
    result_df = operator(one_busy_account).withColumn("task", spark_partition_id())
    rows_per_task = result_df.toPandas().task.value_counts()
    assert rows_per_task.max() < 0.3 * rows_per_task.sum()


@pytest.mark.parametrize(
    "width, join", [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, settings, plan_of, width, join
):
    settings(BROADCAST_CONFIG_KEY, "50000")
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), width))
    assert join in plan_of(spark.range(100).join(lookup(lookup_df), "id"))


def test_small_file_settings_are_temporary_and_do_not_override_session_config(spark):
    open_cost_key = "spark.sql.files.openCostInBytes"
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark.newSession()
    session.conf.unset(open_cost_key)
    session.conf.set(parallelism_key, "7")
    with reading_small_files(session):
        assert (session.conf.get(open_cost_key), session.conf.get(parallelism_key)) == (
            "512k",
            "7",
        )
    assert (
        session.conf.get(open_cost_key, None),
        session.conf.get(parallelism_key),
    ) == (None, "7")


def test_work_folders_are_under_shared_checkpoint_dir(spark):
    assert new_work_folder(spark, "test").startswith(spark.conf.get(CHECKPOINT_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
