"""Streaming jobs that apply posts, amendments and voids to the ledger and monthly spend tables.

Each micro-batch appends its entries, and reads resolve each entry to its latest version. Voided
entries and entries without a valid date are stored as tombstones, so that an older, late-arriving
message cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, max_by, struct

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.operators import cleaning, spending
from ledgerloom.operators.categorize import RuleBook, build_ledger_rows
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.lookups import Lookup
from ledgerloom.session import materialize
from ledgerloom.sources.store import Store, TableWrite, append
from ledgerloom.streaming.messages import MessageDeduplicator, has_bad_date
from ledgerloom.streaming.runner import StreamJob
from ledgerloom.streaming.totals import read_totals, build_totals_delta

# Columns stored per entry so that its contribution to monthly spend can be retracted later.
_TOTALS_INPUT_COLUMNS = (
    "entry_id",
    "message_id",
    "sent_at",
    "stands",
    "account_id",
    "month",
    "category",
    "amount",
)


def ledger_job(
    feed: DataFrame, rules: RuleBook, date_format: DateFormat = DAY_FIRST
) -> StreamJob:
    """Build a job that maintains ``entries`` and adds messages with bad dates to ``quarantine``."""

    def update_ledger(batch_df: DataFrame, store: Store) -> dict[str, TableWrite]:
        entries = build_ledger_rows(_clean_entries(batch_df, date_format), rules)
        rejected = cleaning.with_rejection_reason(
            batch_df.filter(has_bad_date(date_format))
        )
        return {
            "entries": append(entries),
            **MessageDeduplicator(rejected, store, "quarantine").remembered(),
        }

    return StreamJob(feed, update_ledger)


def monthly_spend_job(
    feed: DataFrame, rules: RuleBook, date_format: DateFormat = DAY_FIRST
) -> StreamJob:
    """Build a job that maintains ``monthly_spend`` and the ``entries`` needed for retractions."""

    def update_monthly_spend(
        batch_df: DataFrame, store: Store
    ) -> dict[str, TableWrite]:
        incoming = Lookup(
            rules.categorize(_clean_entries(batch_df, date_format)).select(
                *_TOTALS_INPUT_COLUMNS
            ),
            ids=array(F.min("entry_id"), F.max("entry_id")),
        )
        stored = store.read("entries", like=incoming.rows)
        in_range = stored.filter(col("entry_id").between(*incoming.measured["ids"]))
        previous = materialize(
            _get_latest_entries(
                in_range.join(incoming.joinable, "entry_id", "left_semi")
            )
        )
        updated = _get_latest_entries(union_by_name([incoming.rows, previous]))
        changelog = union_by_name(
            [updated.withColumn("sign", lit(1)), previous.withColumn("sign", lit(-1))]
        )
        spend_delta = build_totals_delta(
            spending.spend_rows(changelog.filter("stands")),
            transactions=col("sign"),
            spend=col("spend") * col("sign"),
        )
        return {"entries": append(incoming.rows), "monthly_spend": spend_delta}

    return StreamJob(feed, update_monthly_spend)


def read_ledger(store: Store) -> DataFrame:
    """Return the latest version of each entry as a ledger row, excluding tombstones."""
    return (
        _get_latest_entries(store.read("entries"))
        .filter("stands")
        .drop("sent_at", "stands")
    )


def read_monthly_spend(store: Store) -> DataFrame:
    """Return the spend of active entries by account, month and category."""
    return read_totals(store, "monthly_spend").select(
        "account_id", "month", "category", "spend", "transactions"
    )


def _clean_entries(batch_df: DataFrame, date_format: DateFormat) -> DataFrame:
    """Parse the batch's latest message for each entry and flag active entries in ``stands``."""
    is_active = (col("change_type") != "void") & isnotnull("date")
    latest = cleaning.read_cells(
        _get_latest_entries(batch_df.drop("received_at")), date_format
    )
    return latest.withColumn("stands", is_active).drop("change_type")


def _get_latest_entries(df: DataFrame) -> DataFrame:
    """Return each entry's latest row by ``sent_at``, breaking ties by highest ``message_id``."""
    payload = struct(*(name for name in df.columns if name != "entry_id"))
    latest = max_by(payload, struct("sent_at", "message_id")).alias("latest")
    return df.groupBy("entry_id").agg(latest).select("entry_id", "latest.*")
