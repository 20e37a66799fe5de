"""Helpers for building test data and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.operators.frames import from_rows
from ledgerloom.plans import sql
from ledgerloom.sources.tables import SCHEMAS

HEADER = (
    "Date,Narration,Chq./Ref.No.,Value Dt,Withdrawal Amt.,Deposit Amt.,Closing Balance"
)
NOON = datetime(2026, 4, 1, 12, tzinfo=UTC)


def arrow_schema(table_name):
    schema_ddl = SCHEMAS[table_name].replace("timestamp", "timestamptz")
    connection = duckdb.connect()
    connection.execute(f"SET TimeZone = 'UTC'; CREATE TABLE shape ({schema_ddl})")
    return connection.sql("FROM shape").to_arrow_table().schema


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table_name)), path)


def write_tables(data_dir, **rows):
    """Write each table's row dicts as Parquet and return the directory. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            f"{data_dir}/{table_name}.parquet", table_name, rows.get(table_name, ())
        )
    return str(data_dir)


def make_table_df(spark, table_name, rows):
    """Build a DataFrame with the table's schema from row dicts. Missing columns are null."""
    names = arrow_schema(table_name).names
    return from_rows(
        spark, [[row.get(name) for name in names] for row in rows], SCHEMAS[table_name]
    )


def cells(amount, day="05/03/2025", narration="UPI-SHOP-shop@bank-B1-1-Bill"):
    amount_column = "withdrawal_amt" if str(amount).startswith("-") else "deposit_amt"
    return {
        "txn_date": day,
        "narration": narration,
        amount_column: str(amount).lstrip("-"),
    }


def line(line_id, amount=-1, **columns):
    """Build a synthetic statement line from a signed amount."""
    defaults = {
        "account_id": 1,
        "statement_id": 1,
        "line_no": line_id,
        "landed_at": NOON,
    }
    return {"line_id": line_id, **defaults, **cells(amount), **columns}


def message(message_id, minute=0, amount=-1, **columns):
    """Build a synthetic feed message that by default posts its own entry and arrives with no delay."""
    sent_at = NOON + timedelta(minutes=minute)
    defaults = {"entry_id": message_id, "account_id": 1, "change_type": "post"}
    timestamps = {"sent_at": sent_at, "received_at": sent_at}
    return {
        "message_id": message_id,
        **defaults,
        **timestamps,
        **cells(amount),
        **columns,
    }


def make_upload(file_id, text, **columns):
    """Build a synthetic upload record."""
    defaults = {"account_id": 1, "file_name": "statement.csv", "uploaded_at": NOON}
    return {"file_id": file_id, "csv_text": text, **defaults, **columns}


def run_reference_sql(name, data_dir):
    """Run the named SQL statement in DuckDB on a data directory and return an Arrow table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(sql.statement(name)).to_arrow_table()


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_equal(one, other):
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row):
    exact_key = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
