"""The landing directory: one CSV file per upload, named by account ID and file ID."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
)

from ledgerloom.session import materialize
from ledgerloom.sources.files import FileSystem

_LANDED_FILE_PATTERN = r"(?i)/(-?[0-9]+)_(-?[0-9]+)\.csv\z"
_FILES_PER_FOLDER = 10_000
_NUM_FOLDERS = 4096


def parse_upload_keys(path_col: str = "path") -> dict[str, Column]:
    """Extract the file and account IDs from a landed file's path; null if it does not match."""
    return {
        "file_id": regexp_extract(path_col, _LANDED_FILE_PATTERN, 2).try_cast("bigint"),
        "account_id": regexp_extract(path_col, _LANDED_FILE_PATTERN, 1).try_cast(
            "bigint"
        ),
    }


def land_uploads(uploads: DataFrame, landing_dir: str) -> DataFrame:
    """Write each upload's ``csv_text``, byte for byte, to ``<n>/<account_id>_<file_id>.csv``.

    Executors write through Arrow file systems because Spark's writers can neither set a file name
    nor leave the last line unchanged. Each file is written under a hidden name and then renamed, so
    readers never see a partial file. Existing files are skipped, which makes retries idempotent.

    Returns a manifest with one row per upload: its remaining columns, plus ``is_present``, which is
    false if ``csv_text`` was null.
    """
    fs = FileSystem(uploads.sparkSession, landing_dir)
    fs.make_folder(landing_dir)
    landing_uri = fs.for_arrow(landing_dir)
    file_columns = ["subfolder", "name", "csv_text"]

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = ArrowFileSystem.from_uri(landing_uri)
        for batch in batches:
            for subfolder in batch["subfolder"].unique():
                arrow_fs.create_dir(f"{root}/{subfolder}")
            for subfolder, name, text in zip(*batch.select(file_columns).columns):
                target_path = f"{root}/{subfolder}/{name}"
                if text.is_valid and not arrow_fs.get_file_info(target_path).is_file:
                    temp_path = f"{root}/{subfolder}/.{uuid.uuid4().hex}"
                    with arrow_fs.open_output_stream(temp_path) as out:
                        out.write(text.as_buffer())
                    arrow_fs.move(temp_path, target_path)
            yield batch.drop_columns(file_columns)

    files = uploads.withColumns(
        {
            "is_present": isnotnull("csv_text"),
            "subfolder": pmod(
                floor(col("file_id") / _FILES_PER_FOLDER), lit(_NUM_FOLDERS)
            ),
            "name": concat("account_id", lit("_"), "file_id", lit(".csv")),
        }
    )
    return materialize(files.mapInArrow(write_files, files.drop(*file_columns).schema))
