"""Reader for CSV bank exports with per-file headers.

Spark applies one header to every file in a directory and would silently misalign a file with a
different column order. This reader validates each file's first record as its header and uses it to
locate the seven required columns. A typical export is parsed in a single task, with no shuffle;
a very large one is split across tasks, with the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    url_decode,
    when,
    zeroifnull,
)

from ledgerloom.functions.cells import DAY_FIRST, DateFormat
from ledgerloom.operators import cleaning
from ledgerloom.operators.frames import with_computed
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import materialize_as_parquet, reading_small_files
from ledgerloom.sources import csv_text
from ledgerloom.sources.files import FileSystem, list_scan_files, without_wildcards
from ledgerloom.sources.landing import land_uploads, parse_upload_keys

CSV_FILES = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}

LARGEST_WHOLE_FILE = 16 << 20

# Accepted header names for each raw column: (bank's name, normalized name).
HEADER_NAMES = {
    "txn_date": ("Date", "date"),
    "narration": ("Narration", "narration"),
    "ref_no": ("Chq./Ref.No.", "ref_no"),
    "value_dt": ("Value Dt", "value_date"),
    "withdrawal_amt": ("Withdrawal Amt.", "withdrawal"),
    "deposit_amt": ("Deposit Amt.", "deposit"),
    "closing_balance": ("Closing Balance", "closing_balance"),
}


@dataclass(frozen=True)
class Exports:
    """A set of parsed export files, each identified by the ``keys`` columns.

    ``files`` has one row per file, with its ``status`` ('ok', 'bad_header' or 'missing') and
    ``missing_columns``. ``lines`` has the data records of the 'ok' files: a unique ``line_id``, the
    1-based ``line_no`` within the file, and the seven raw columns, with dates in ``date_format``.
    """

    keys: list[str]
    files: DataFrame
    lines: DataFrame
    date_format: DateFormat = DAY_FIRST

    @property
    def transactions(self) -> DataFrame:
        """The records with a valid date, as cleaned transactions."""
        return cleaning.clean_transactions(self.lines, self.date_format)

    @property
    def undated(self) -> DataFrame:
        """The raw records without a valid date, with a rejection ``reason``."""
        return cleaning.get_rejected_lines(self.lines.drop("line_id"), self.date_format)

    @property
    def accepted(self) -> DataFrame:
        """The files that have all seven required columns."""
        return self.files.filter(F.col("status") == "ok")

    @property
    def refused(self) -> DataFrame:
        """The files that are missing or lack required columns."""
        return self.files.filter(F.col("status") != "ok")

    def verdicts(self) -> DataFrame:
        """Return ``files`` with ``records`` and ``dropped_records`` counts for accepted files."""
        is_undated = cleaning.lacks_valid_date(self.date_format)
        count_exprs = {"records": count("*"), "dropped_records": count_if(is_undated)}
        counts_by_file = self.lines.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        return self.files.join(counts_by_file, self.keys, "left").withColumns(
            {
                name: when(F.col("status") == "ok", zeroifnull(name))
                for name in count_exprs
            }
        )

    def among(self, expected: DataFrame) -> "Exports":
        """Reconcile against the expected files, rejecting those that produced no records.

        ``expected`` must contain the key columns and ``is_present``.
        """
        files = expected.join(self.files, self.keys, "left").withColumns(
            {
                name: when(isnull("status"), rejection).otherwise(F.col(name))
                for name, rejection in empty_file_rejection().items()
            }
        )
        return replace(self, files=files.drop("is_present"))


def empty_file_rejection() -> dict[str, Column]:
    """Return the ``status`` and ``missing_columns`` expressions for a missing or empty file."""
    all_columns = ",".join(
        sorted(normalized for _, normalized in HEADER_NAMES.values())
    )
    return {
        "status": when(F.col("is_present"), "bad_header").otherwise("missing"),
        "missing_columns": when(F.col("is_present"), all_columns),
    }


def read_exports(
    spark: SparkSession, path: str, date_format: DateFormat = DAY_FIRST
) -> Exports:
    """Read one CSV file, or all ``*.csv`` files under a directory, keyed by path in ``file``."""
    options = CSV_FILES if FileSystem(spark, path).is_folder(path) else {}
    keys = {"file": file_name()}
    return parse_files(spark, [path], keys, date_format, with_empty=True, **options)


def ingest_uploads(
    uploads: DataFrame, landing_dir: str, date_format: DateFormat = DAY_FIRST
) -> Exports:
    """Land uploads in an empty directory and parse them, keyed by file_id and account_id."""
    manifest = land_uploads(uploads, landing_dir)
    exports = parse_files(
        uploads.sparkSession,
        [landing_dir],
        parse_upload_keys(),
        date_format,
        **CSV_FILES,
    )
    return exports.among(manifest)


def file_name() -> Column:
    """Return a scan's ``path`` URL-decoded and without the ``file:`` scheme."""
    decoded = url_decode(F.replace("path", lit("+"), lit("%2B")))
    return regexp_replace(decoded, "^file:/+", "/")


def parse_files(
    spark: SparkSession,
    paths: Sequence[str],
    keys: Mapping[str, Column],
    date_format: DateFormat = DAY_FIRST,
    with_empty: bool = False,
    **options,
) -> Exports:
    """Parse the export files at ``paths``. ``keys`` are expressions over the ``path`` column.

    Spark lists zero-byte files but never scans them, so they are omitted unless ``with_empty`` is
    set.
    """

    def scan(file_format: str, **extra) -> DataFrame:
        return spark.read.load(
            list(map(without_wildcards, paths)), file_format, **options, **extra
        )

    is_large = F.col("_metadata.file_size") > LARGEST_WHOLE_FILE
    with reading_small_files(spark):
        files = scan("binaryFile")
        records = _parse_whole_files(files.filter(~is_large))
        if not files.filter(is_large).isEmpty():
            lines = scan("text", lineSep="\n").filter(is_large)
            records = records.unionByName(_parse_split_files(lines))
        parsed = materialize_as_parquet(
            with_computed(records, cells=_record_cells()).select(
                *(key.alias(name) for name, key in keys.items()),
                monotonically_increasing_id().alias("line_id"),
                zeroifnull("number").alias("line_no"),
                *_named_cells(),
                "missing_columns",
            )
        )
    status = (
        when(isnull("missing_columns"), "ok").otherwise("bad_header").alias("status")
    )
    file_statuses = parsed.filter("line_no = 0").select(
        *keys, status, "missing_columns"
    )
    lines = parsed.filter("line_no > 0").drop("missing_columns")
    exports = Exports(list(keys), file_statuses, lines, date_format)
    if not with_empty:
        return exports
    listed_files = list_scan_files(files).withColumns({**keys, "is_present": lit(True)})
    return exports.among(listed_files.drop("path"))


def _parse_whole_files(files: DataFrame) -> DataFrame:
    """Return one header row per file, plus its data records if the header is valid."""
    records = csv_text.split_records(make_valid_utf8(F.col("content").cast("string")))
    file_records = with_computed(
        files, [], path=F.col("_metadata.file_path"), records=records
    )
    validated = _with_header_check(file_records.withColumn("record", get("records", 0)))
    accepted_records = when(isnull("missing_columns"), F.col("records"))
    exploded = posexplode_outer(accepted_records).alias("number", "record")
    return validated.select("path", "at", "missing_columns", exploded)


def _parse_split_files(lines: DataFrame) -> DataFrame:
    records = csv_text.records_from_lines(lines)
    headers = _with_header_check(records.filter("number = 0"))
    return records.join(
        lookup(headers.select("path", "at", "missing_columns")), "path"
    ).filter((F.col("number") == 0) | isnull("missing_columns"))


def _with_header_check(headers: DataFrame) -> DataFrame:
    """Parse the header in ``record`` and add column positions (``at``) and ``missing_columns``."""
    positions, missing = _header_check()
    parsed = headers.withColumn("names", transform(_record_cells(), csv_text.unquoted))
    return with_computed(parsed, at=positions).withColumn("missing_columns", missing)


@cache
def _record_cells() -> Column:
    return csv_text.split_cells(F.col("record"))


@cache
def _header_check() -> tuple[Column, Column]:
    """Build expressions for each column's first position in ``names`` and the missing columns."""

    def position(name: str) -> Column:
        return nullifzero(array_position("names", name)).cast("int")

    positions = [
        least(*map(position, names)).alias(col) for col, names in HEADER_NAMES.items()
    ]
    name_pairs = sorted(
        (normalized, col) for col, (_, normalized) in HEADER_NAMES.items()
    )
    missing = [when(isnull(f"at.{col}"), normalized) for normalized, col in name_pairs]
    return struct(*positions), nullif(concat_ws(",", *missing), lit(""))


@cache
def _named_cells() -> tuple[Column, ...]:
    return tuple(
        csv_text.unquoted(try_element_at("cells", F.col(f"at.{col}"))).alias(col)
        for col in HEADER_NAMES
    )
