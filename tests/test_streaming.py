"""Test that streaming matches batch results regardless of arrival order, restarts and replays."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from ledgerloom.plans import catalog, live
from ledgerloom.sources.landing import land_uploads
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import InputTables
from ledgerloom.streaming import balances, bursts, entries, health, transfers, uploads
from tests import awkward
from tests.support import (
    HEADER,
    assert_same_rows,
    run_reference_sql,
    make_table_df,
    message,
    collect_tuples,
    make_upload,
    write_table,
)

FEED_QUERIES = [
    "stream_feed_ledger",
    "stream_monthly_spend",
    "stream_outlier_alerts",
    "stream_feed_health",
    "stream_account_balance",
    "stream_spend_bursts",
    "stream_transfer_pairs",
]


class FeedHarness:
    """Add feed files to a data directory and resume a streaming query after each one."""

    def __init__(self, spark, query, data_dir, **tables):
        self.kept = f"{data_dir}/kept"
        self._folder, self._files = data_dir, 0
        self.resume = lambda: query(spark, str(data_dir), self.kept)
        for table in ("statement_lines", "category_rules"):
            write_table(f"{data_dir}/{table}.parquet", table, tables.get(table, ()))

    def deliver(self, *messages):
        self._files += 1
        path = f"{self._folder}/bank_feed.parquet/{self._files}.parquet"
        write_table(path, "bank_feed", messages)
        return self.resume()


def drop_last_commit(store_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(store_dir, "_stream", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Run each job on the randomly ordered edge-case feed in three runs, replaying the second."""
    tables = awkward.tables(seed=1)

    def run_stream(name, data_dir):
        messages = random.Random(name).sample(
            tables["bank_feed"], len(tables["bank_feed"])
        )
        feed = FeedHarness(spark, catalog()[name], data_dir, **tables)
        feed.deliver(*messages[0::3])
        feed.deliver(*messages[1::3])
        drop_last_commit(feed.kept)
        return feed.deliver(*messages[2::3]).toArrow(), Store(spark, feed.kept)

    with ThreadPoolExecutor(len(FEED_QUERIES)) as pool:
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in FEED_QUERIES
        }


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_stream_matches_batch_despite_reordering_restarts_and_replays(
    followed, awkward_dir, name
):
    result, store = followed[name].result()
    assert store.notes["batch"] == 2
    assert_same_rows(result, run_reference_sql(name, awkward_dir))


def test_undated_messages_are_quarantined_once(followed, awkward_dir):
    _, store = followed["stream_feed_ledger"].result()
    assert collect_tuples(store.read("quarantine"), "message_id") == sorted(
        (row["message_id"],)
        for row in run_reference_sql("cleaned_rows", awkward_dir).to_pylist()
        if row["change_type"] in ("post", "amend") and row["date"] is None
    )


def test_amendments_retract_old_amounts_and_stale_messages_are_ignored(spark, tmp_path):
    feed = FeedHarness(spark, live.stream_monthly_spend, tmp_path)
    columns = ("month", "spend", "transactions")
    early_void = message(1, 9, entry_id=20, change_type="void")
    assert collect_tuples(feed.deliver(message(10, 0, -5), early_void), *columns) == [
        ("2025-03", 5, 1)
    ]

    amendment = message(
        2, 1, -7, entry_id=10, change_type="amend", txn_date="01/04/2025"
    )
    assert collect_tuples(feed.deliver(amendment, message(20, 0, -99)), *columns) == [
        ("2025-04", 7, 1)
    ]
    assert collect_tuples(feed.deliver(), *columns) == [("2025-04", 7, 1)]


def test_late_debit_merges_two_sessions_into_a_burst(spark, tmp_path):
    feed = FeedHarness(spark, live.stream_spend_bursts, tmp_path)
    assert feed.deliver(message(1, 700), message(2, 760), message(3, 791)).isEmpty()
    assert collect_tuples(
        feed.deliver(message(4, 730), message(1, 700)), "debits", "total"
    ) == [(3, 3)]


def test_stream_fails_when_checkpoint_is_lost(spark, tmp_path):
    feed = FeedHarness(spark, live.stream_feed_health, tmp_path)
    Store(spark, feed.kept).commit({}, batch=7)
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        feed.deliver(message(1))


def test_running_job_picks_up_new_files(spark, tmp_path):
    def write_feed_file(message_id):
        write_table(tmp_path / "draft", "bank_feed", [message(1), message(message_id)])
        (tmp_path / "draft").rename(
            tmp_path / "bank_feed.parquet" / f"{message_id}.parquet"
        )

    (tmp_path / "bank_feed.parquet").mkdir()
    store_dir = str(tmp_path / "kept")
    query = health.job(InputTables(spark, tmp_path).feed()).start(
        store_dir, every="200 milliseconds"
    )
    try:
        for message_id in (2, 3):
            write_feed_file(message_id)
            # The first call may return based on a listing that began just before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        health.read(Store(spark, store_dir)), "deliveries", "messages"
    ) == [(4, 3)]


def test_uploads_are_ingested_exactly_once(spark, rules, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "kept")
    standard_csv = f"{HEADER}\n05/03/2025,RENT,,,100,,\nTotal\n"
    wide_csv = "\n".join(
        "," * 20 + record for record in (HEADER, "06/03/2025,RENT,,,,30,")
    )

    def ingest(*upload_rows):
        receipts = land_uploads(
            make_table_df(spark, "statement_files", upload_rows), landing_dir
        )
        quarantine_store = uploads.quarantine_missing_uploads(
            receipts, str(tmp_path / "missing")
        )
        return (
            uploads.job(spark, landing_dir, rules).catch_up(store_dir),
            quarantine_store,
        )

    ingest(make_upload(1, standard_csv), make_upload(2, None))
    drop_last_commit(store_dir)
    store, quarantine_store = ingest(
        make_upload(1, standard_csv),
        make_upload(2, None),
        make_upload(3, standard_csv),
        make_upload(4, wide_csv),
        make_upload(5, "Date;Narration"),
        make_upload(6, ""),
    )
    assert collect_tuples(uploads.read(store)) == [(1, "2025-03", "Rent", 3, 30, 200)]
    assert collect_tuples(store.read("ledger"), "file_id") == [(1,), (3,), (4,)]
    assert collect_tuples(store.read("quarantine"), "file_id") == [(1,), (3,)]
    assert collect_tuples(store.read("refused_files"), "file_id", "status") == [
        (5, "bad_header"),
        (6, "bad_header"),
    ]
    assert collect_tuples(
        quarantine_store.read("refused_files"), "file_id", "status"
    ) == [(2, "missing")]


def test_every_landing_file_is_ingested_or_rejected(spark, rules, tmp_path):
    landing_dir = tmp_path / "landing [1] 5%"
    valid_csv = f"{HEADER}\n05-03-2025,RENT,,,100,,"
    landing_dir.mkdir()

    def ingest(files):
        for name, text in files.items():
            (landing_dir / name).write_bytes(text.encode())
        return uploads.job(spark, str(landing_dir), rules, "d-M-yyyy").catch_up(
            str(tmp_path / "kept")
        )

    oversized_header = "\r".join([HEADER] * 45_000).lower()
    ingest(
        {
            "1_1.CSV": valid_csv,
            "statement_2025_03.csv": valid_csv,
            "märz.csv": valid_csv,
            "1_3.csv": oversized_header,
        }
    )
    ingest({"1_2.csv": ""})
    store = ingest({"2_4.csv": valid_csv})
    assert collect_tuples(store.read("ledger"), "account_id", "file_id") == [
        (1, 1),
        (2, 4),
    ]
    rejected = collect_tuples(store.read("refused_files"), "file", "status")
    assert [(Path(file).name, status) for file, status in rejected] == [
        ("1_2.csv", "bad_header"),
        ("1_3.csv", "bad_header"),
        ("märz.csv", "bad_name"),
        ("statement_2025_03.csv", "bad_name"),
    ]


def deliver_many(spark, data_dir, count, **overrides):
    """Write ``count`` synthetic messages to the feed. Column overrides may reference ``id``."""
    template_df = make_table_df(spark, "bank_feed", [message(0, closing_balance="5")])
    exploded_df = template_df.withColumn(
        "id", explode(sequence(lit(1).cast("bigint"), lit(count)))
    )
    messages_df = exploded_df.withColumns(
        {"message_id": col("id"), "entry_id": col("id"), **overrides}
    )
    Path(data_dir, "bank_feed.parquet").mkdir()
    pq.write_table(
        messages_df.drop("id").toArrow(), f"{data_dir}/bank_feed.parquet/many.parquet"
    )


def rows_per_file(directory):
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (entries.ledger_job, "entries"),
        (entries.monthly_spend_job, "monthly_spend"),
        (lambda feed, rules: balances.job(feed), "balances"),
        (lambda feed, rules: bursts.job(feed), "runs"),
    ],
)
def test_rows_written_are_proportional_to_batch_size(
    spark, settings, rules, tmp_path, job, table
):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    store_dir = str(tmp_path / "kept")
    deliver_many(spark, tmp_path, 100_000, account_id=col("id"))
    streaming_job = job(InputTables(spark, tmp_path).feed(), rules)
    streaming_job.catch_up(store_dir)
    assert max(rows_per_file(f"{store_dir}/{table}").values()) < 30_000

    existing_files = rows_per_file(store_dir)
    update = message(0, 1, -7, entry_id=5, account_id=5, closing_balance="6")
    write_table(tmp_path / "bank_feed.parquet" / "one.parquet", "bank_feed", [update])
    streaming_job.catch_up(store_dir)
    assert (
        1
        <= sum(
            count
            for file, count in rows_per_file(store_dir).items()
            if file not in existing_files
        )
        <= 3
    )


def test_transfer_pairs_for_skewed_join_key_are_distributed_across_tasks(
    spark, tmp_path
):
    is_credit = col("id") > 1000
    deliver_many(
        spark,
        tmp_path,
        2000,
        account_id=when(is_credit, 0).otherwise(col("id")),
        deposit_amt=when(is_credit, "2"),
        ref_no=lit("0" * 12),
    )
    job = transfers.job(InputTables(spark, tmp_path).read("bank_feed"))
    pairs_df = job.step(job.stream, Store(spark, tmp_path / "kept"))["pairs"].rows
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1_000_000 and max(rows_per_task) < 300_000
