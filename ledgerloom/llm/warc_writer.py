"""Write web pages to WARC archives, using revisits for duplicates and segments for large pages.

A content block too large for one record is split: the first segment keeps the header fields, and
``continuation`` records reference it as their origin. These may roll over into the next file.

Duplicates are detected from digests alone, so pages are not shuffled as long as the set of
duplicate digests is small enough to broadcast.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from ledgerloom.llm import warc_format
from ledgerloom.llm.words import BLOCK_BYTES, iter_blocks
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import materialize
from ledgerloom.sources.files import FileSystem

# The standard WARC profile URI for a revisit whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for file rollover, record segmentation and HTTP chunking."""

    file_bytes: int = 32 << 20
    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write a record per ``(page_id, url, html)`` to a new directory; return ``(file, records)``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id is
    written as a response and the rest as revisits of it. Each record is a separate gzip member.

    Null HTML is treated as empty, and a null id or URL is omitted from the record. Null ids sort
    first. Every row is written, and rows that tie for the largest id are all responses. Other
    columns are ignored, and empty input produces an empty directory.

    Files are renamed into place only when complete, and a retried task writes the same files.
    """
    fs = FileSystem(pages.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    fs.make_folder(output_dir)
    output_uri = fs.for_arrow(output_dir)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = chain.from_iterable(
            block.to_pylist() for block in iter_blocks(batches, "payload")
        )
        records = chain.from_iterable(
            _page_records(
                page, f"{output_uri} {date} {partition_id} {row_index}", date, layout
            )
            for row_index, page in enumerate(rows)
        )
        for filename, record_count in _write_files(
            records, output_uri, partition_id, layout.file_bytes
        ):
            yield pa.record_batch({"file": [filename], "records": [record_count]})

    return materialize(
        _with_originals(pages, min_revisit_bytes)
        .sortWithinPartitions("page_id", "url", "payload")
        .mapInArrow(write_partition, "file string, records bigint")
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page's id and URL."""
    payload = coalesce("html", lit("")).cast("binary")
    digest = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    hashed_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        digest.alias("content"),
    )
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("last"),
            F.count("content").alias("copies"),
        )
        .filter("copies > 1")
    )
    original = when(~equal_null("last.page_id", "page_id"), col("last"))
    return hashed_df.join(lookup(duplicates_df), "content", "left").select(
        "page_id", "url", "payload", original.alias("original")
    )


def _page_records(
    page: dict, id_seed: str, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    def build_header(record_type: str, segment_number: int) -> dict:
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{id_seed} {segment_number}")
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": _escape_uri(page["url"]),
            "WARC-Segment-Number": (
                segment_number if len(block) > segment_bytes else None
            ),
        }

    original = page["original"]
    segment_bytes = layout.segment_bytes
    body = (
        b""
        if original
        else warc_format.encode_chunked(page["payload"], layout.chunk_bytes)
    )
    block = warc_format.HTTP_HEADER + body
    first_header = build_header("revisit" if original else "response", 1) | {
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(page['payload']).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        first_header |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    yield warc_format.serialize_record(first_header, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation_header = build_header("continuation", number) | {
            "WARC-Segment-Origin-ID": first_header["WARC-Record-ID"],
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc_format.serialize_record(
            continuation_header, block[start : start + segment_bytes]
        )


def _escape_uri(url: str | None) -> str | None:
    """Percent-encode a URL so that characters such as newlines cannot corrupt the record header."""
    return url and quote(url, _URI_SAFE_CHARACTERS)


def _write_files(
    records: Iterator[bytes], output_uri: str, partition_id: int, file_bytes: int
) -> Iterator[tuple[str, int]]:
    fs, output_dir = ArrowFileSystem.from_uri(output_uri)
    for file_index, first_record in zip(count(), records):
        filename = f"pages-{partition_id:06d}-{file_index:04d}.warc.gz"
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        record_count = bytes_written = 0
        with fs.open_output_stream(temp_path, buffer_size=BLOCK_BYTES) as out:
            for record in chain([first_record], records):
                bytes_written += out.write(
                    gzip.compress(record, compresslevel=1, mtime=0)
                )
                record_count += 1
                if bytes_written >= file_bytes:
                    break
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield filename, record_count
