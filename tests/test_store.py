"""Test atomic commits and partition-level writes in the table store."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgerloom.operators.frames import from_rows
from ledgerloom.sources.store import Store, TableWrite, append
from tests.support import collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *records: from_rows(spark, records, "month string, size int")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "results [1]")


def test_overwrites_only_specified_partitions(spark, store, rows):
    quarter_df = rows(("2025-01", 1), ("2025-02", 2), ("2025-03", 3))
    store.commit({"t": TableWrite(quarter_df, "month")}, runs=1)
    january_paths = store.paths("t", ["2025-01"])
    store.commit(
        {"t": TableWrite(rows(("2025-02", 20)), "month", ["2025-02", "2025-03"])}
    )

    reopened = Store(spark, store.folder)
    assert collect_tuples(reopened.read("t")) == [("2025-01", 1), ("2025-02", 20)]
    assert collect_tuples(reopened.read("t", ["2025-03"])) == []
    assert reopened.paths("t", ["2025-01"]) == january_paths
    assert reopened.notes == {"runs": 1}


def test_failed_commit_publishes_no_tables(spark, store, rows):
    store.commit({"a": rows(("2025-01", 1))}, runs=1)
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("size"))
    with pytest.raises(PySparkException):
        store.commit({"a": rows(("2025-01", 2)), "b": failing_df}, runs=2)

    reopened = Store(spark, store.folder)
    assert (reopened.tables, reopened.notes) == (["a"], {"runs": 1})
    assert collect_tuples(reopened.read("a")) == [("2025-01", 1)]


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_store = Store(spark, store.folder)
    store.commit({}, writer="first")
    with pytest.raises(FileExistsError):
        concurrent_store.commit({}, writer="second")
    assert Store(spark, store.folder).notes == {"writer": "first"}


def test_store_opens_at_latest_commit(spark, store):
    for commit_number in range(1, 19):
        store.commit({}, number=commit_number)
        assert Store(spark, store.folder).notes == {"number": commit_number}


def test_append_does_not_rewrite_existing_files(store, rows):
    for size in range(4):
        previous_paths = {table: store.paths(table) for table in store.tables}
        new_df = rows(("2025-01", size))
        store.commit({"by_month": append(new_df, "month"), "plain": append(new_df)})
    for table in store.tables:
        assert collect_tuples(store.read(table)) == [
            ("2025-01", size) for size in range(4)
        ]
        assert store.paths(table)[:-1] == previous_paths[table]


def test_staged_writes_are_isolated_until_committed(spark, store, rows):
    staged_store = store.staged({"t": rows(("2025-01", 1))})
    assert "t" not in store and "t" not in Store(spark, store.folder)
    staged_store.commit({"copy": staged_store.read("t")})
    assert Store(spark, store.folder).tables == ["copy", "t"]


def test_table_overwrite_does_not_delete_files(store, rows):
    store.commit({"t": rows(("2025-01", 1))})
    snapshot_df = store.read("t")
    unrelated_file = Path(store.folder, "t", "notes.txt")
    unrelated_file.write_text("mine")
    store.commit({"t": rows(("2025-01", 2))})
    assert collect_tuples(snapshot_df) == [("2025-01", 1)]
    assert collect_tuples(store.read("t")) == [("2025-01", 2)]
    assert unrelated_file.exists()
