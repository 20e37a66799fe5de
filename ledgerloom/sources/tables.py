"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from ledgerloom.schema import RAW_COLUMNS, require_columns
from ledgerloom.sources.files import without_wildcards

_RAW_COLUMNS_DDL = ", ".join(f"{col} string" for col in RAW_COLUMNS)

SCHEMAS = {
    "statement_lines": (
        "line_id bigint, account_id bigint, statement_id bigint, line_no int, "
        f"landed_at timestamp, {_RAW_COLUMNS_DDL}"
    ),
    "statements": (
        "statement_id bigint, account_id bigint, period_start date, period_end date, "
        "opening_balance decimal(18, 2)"
    ),
    "statement_files": (
        "file_id bigint, account_id bigint, file_name string, uploaded_at timestamp, "
        "csv_text string"
    ),
    "bank_feed": (
        "message_id bigint, entry_id bigint, account_id bigint, change_type string, "
        f"sent_at timestamp, received_at timestamp, {_RAW_COLUMNS_DDL}"
    ),
    "accounts": (
        "account_id bigint, holder_id bigint, account_type string, city string, opened_on date"
    ),
    "category_rules": (
        "rule_id bigint, rule_set string, priority int, category string, keyword string"
    ),
    "account_rules": (
        "account_rule_id bigint, account_id bigint, priority int, category string, keyword string"
    ),
    "category_labels": "line_id bigint, category string, labeled_at timestamp",
    "spend_reviews": "line_id bigint, verdict string, reviewed_at timestamp",
}

FILES_PER_BATCH = 10_000

# By default, a file stream ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class InputTables:
    """Reader for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._pattern(table))

    def lines(self) -> DataFrame:
        """Read the statement lines."""
        return self.read("statement_lines")

    def rules(self, rule_set: str = "live") -> DataFrame:
        """Read the shared category rules in the given rule set."""
        return self.read("category_rules").filter(F.col("rule_set") == rule_set)

    def feed(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read ``bank_feed`` as a stream; files added to its directory arrive as new messages."""
        # A streaming source path must be a directory or a glob. A glob also matches a single file.
        pattern = self._pattern("bank_feed").removesuffix(".parquet") + "[.]parquet"
        return (
            self.spark.readStream.schema(SCHEMAS["bank_feed"])
            .options(maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT)
            .parquet(pattern)
        )

    def require(self, table: str, columns: Iterable[str]) -> None:
        """Validate that the schema stored in the files contains the required columns.

        Reading with the declared schema would silently fill a missing column with nulls.
        """
        require_columns(self.spark.read.parquet(self._pattern(table)), columns, table)

    def files(self, table: str) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modificationTime`` without opening it."""
        listing = self.spark.read.load(
            self._pattern(table), "binaryFile", recursiveFileLookup=True
        )
        return listing.drop("content").coalesce(
            self.spark.sparkContext.defaultParallelism
        )

    def stamp(self, table: str) -> str:
        """Return a fingerprint of the table's :meth:`files` listing."""
        file_count, digest = (
            self.files(table)
            .agg(count("*"), bit_xor(xxhash64("path", "length", "modificationTime")))
            .first()
        )
        return f"{file_count}:{digest}"

    def _pattern(self, table: str) -> str:
        return without_wildcards(self.path(table))
