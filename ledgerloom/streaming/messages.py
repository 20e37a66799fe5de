"""Message filtering, storage and deduplication shared by the feed's streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.functions.dates import DAY, WEEK, epoch_period
from ledgerloom.operators import cleaning
from ledgerloom.operators.lookups import Lookup
from ledgerloom.session import materialize
from ledgerloom.sources.store import Store, TableWrite, append


def arrival_delay() -> Column:
    """Return the delay from ``sent_at`` to ``received_at`` in microseconds."""
    return unix_micros("received_at") - unix_micros("sent_at")


def is_late() -> Column:
    """True for a message that arrived more than a day after it was sent."""
    return arrival_delay() > DAY


def is_post() -> Column:
    """True for a message that creates an entry."""
    return col("change_type") == "post"


def has_bad_date(date_format: DateFormat = DAY_FIRST) -> Column:
    """True for a non-void message whose booking date is missing or invalid."""
    return (col("change_type") != "void") & cleaning.lacks_valid_date(date_format)


def get_on_time_posts(
    feed: DataFrame, date_format: DateFormat = DAY_FIRST
) -> DataFrame:
    """Return cleaned post messages, excluding late arrivals."""
    return cleaning.clean_transactions(feed.filter(is_post() & ~is_late()), date_format)


class MessageDeduplicator:
    """Deduplicate messages within a batch and against a table of previously seen messages.

    ``rows`` must have ``message_id`` and ``sent_at``. Duplicates share both values, so the lookup
    only reads the batch's week partitions and ``sent_at`` range.

    ``counted`` has one row per message, with its ``deliveries`` in this batch and an ``is_new``
    flag. ``earliest`` and ``latest`` bound the range in microseconds (None for an empty batch).
    """

    def __init__(self, rows: DataFrame, store: Store, table: str):
        self._store, self._table = store, table
        batch = Lookup(
            rows.groupBy(
                *rows.columns, epoch_period("sent_at", WEEK).alias("week")
            ).agg(count("*").alias("deliveries")),
            earliest=F.min(unix_micros("sent_at")),
            latest=F.max(unix_micros("sent_at")),
            weeks=collect_set("week"),
        )
        self.earliest = batch.measured["earliest"]
        self.latest = batch.measured["latest"]
        self._weeks = batch.measured["weeks"]
        self._shape = batch.rows.drop("deliveries")
        self.counted = batch.rows.withColumn("is_new", lit(True))
        if table in store:
            duplicates = self.stored_nearby().join(
                batch.joinable, "message_id", "left_semi"
            )
            seen_ids = duplicates.select("message_id", lit(False).alias("is_new"))
            self.counted = materialize(
                batch.rows.join(seen_ids, "message_id", "left").fillna(True, "is_new")
            )

    @property
    def new(self) -> DataFrame:
        """The messages not seen in any previous batch."""
        return self.counted.filter("is_new").select(*self._shape.columns)

    def stored_nearby(self, margin_micros: int = 0) -> DataFrame:
        """Return a superset of the stored messages within ``margin_micros`` of this batch's."""
        if self.earliest is None:
            return self._shape.limit(0)
        margin_weeks = -(-margin_micros // WEEK)
        weeks = {
            week + offset
            for week in self._weeks
            for offset in range(-margin_weeks, margin_weeks + 1)
        }
        start = timestamp_micros(lit(self.earliest - margin_micros))
        end = timestamp_micros(lit(self.latest + margin_micros))
        stored = self._store.read(self._table, weeks, like=self._shape)
        return stored.filter(col("sent_at").between(start, end))

    def remembered(self) -> dict[str, TableWrite]:
        """Return the write that appends the new messages to the table, partitioned by week."""
        return {self._table: append(self.new, "week")}
