"""Read WARC archives and reassemble segmented records.

A record's segments may be spread across files. They are grouped by origin id and sorted by segment
number. All segments must be present, and their lengths must sum to the declared total. Any chunked
transfer encoding is then decoded to get the payload.

Only segments are shuffled, with one group per record. Each file is read in full by a single task.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm import warc_format
from ledgerloom.llm.warc_format import MalformedError
from ledgerloom.llm.words import BLOCK_BYTES, iter_blocks
from ledgerloom.operators.lookups import lookup
from ledgerloom.sources.files import without_wildcards

# Map output columns to WARC header fields.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_NUMBER_FIELDS = {"page_id": "page-id", "refers_to": "refers-to-page-id"}

_HEADER_TYPES = {
    **dict.fromkeys(["file", *_TEXT_FIELDS], pa.string()),
    **dict.fromkeys(_NUMBER_FIELDS, pa.int64()),
}
_RECORD_SCHEMA = pa.schema(
    {**_HEADER_TYPES, "payload": pa.binary(), "problem": pa.string()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "head": pa.struct(_HEADER_TYPES),
        "block": pa.binary(),
    }
)
_BYTES_PER_HEADER = 1000


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    The columns are ``file`` (of the first segment), ``record_id``, ``record_type``, ``url``,
    ``date``, ``content_type``, ``stated_digest``, ``page_id``, ``refers_to`` and ``payload``.
    Revisit records have no payload of their own; see :func:`resolve_revisits`.

    Corrupt data never fails the job. A record with invalid segments or framing has ``problem`` set
    and a null payload, and a file that cannot be fully read adds one such row. Duplicate segments
    are dropped.
    """

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unsegmented = (
            record for record in _read_raw_records(batches) if record["origin"] is None
        )
        return _to_record_batches(
            map(_decode_record, unsegmented), "payload", _RECORD_SCHEMA
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            record
            for record in _read_raw_records(batches)
            if record["origin"] is not None
        )
        return _to_record_batches(segments, "block", _SEGMENT_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            block.to_pylist() for block in iter_blocks(batches, "block")
        )
        return _to_record_batches(
            map(_decode_record, records), "payload", _RECORD_SCHEMA
        )

    reader = spark.read.option("pathGlobFilter", "*.{warc,warc.gz}")
    archives_df = reader.load(without_wildcards(input_dir), "binaryFile").select(
        "path", "content"
    )
    reassembled_df = _reassemble_segments(
        archives_df.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return archives_df.mapInArrow(read_unsegmented, schema).union(
        reassembled_df.mapInArrow(decode, schema)
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from a response with the same digest, or set ``problem``.

    ``records`` is scanned twice, so reduce payloads to what is needed and materialize it first.
    """

    def resolve_column(name: str) -> Column:
        return when(is_revisit, col("_response")[name]).otherwise(col(name))

    columns, record_type, digest = (
        list(columns),
        col("record_type"),
        col("stated_digest"),
    )
    is_revisit = record_type == "revisit"
    response = when((record_type == "response") & isnull("problem"), struct(*columns))
    responses_df = (
        records.groupBy(digest.alias("_digest"))
        .agg(when(bool_or(is_revisit), any_value(response, True)).alias("_response"))
        .dropna()
    )
    is_orphan = is_revisit & isnull("_response")
    return (
        records.join(
            lookup(responses_df), when(is_revisit, digest) == col("_digest"), "left"
        )
        .withColumns({name: resolve_column(name) for name in columns})
        .withColumn(
            "problem", coalesce("problem", when(is_orphan, "its response is missing"))
        )
        .drop("_digest", "_response")
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate and validate segments, returning ``(head, block, problem)`` per origin id."""
    segment_numbers = col("parts.number")
    distinct_parts = F.filter(
        "parts", lambda part, i: ~part.eqNullSafe(get("parts", i - 1))
    )
    # Casting binary to string preserves the bytes.
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    is_incomplete = segment_numbers != sequence(lit(1), size(segment_numbers))
    problem = (
        when(is_incomplete, "segments are missing or in conflict")
        .when(isnull("total"), "the last segment is missing")
        .when(
            length("block") != col("total"), "the segments differ from the total length"
        )
    )
    return (
        segments.groupBy("origin")
        .agg(
            min_by("head", zeroifnull("number")).alias("head"),
            F.max("total").alias("total"),
            sort_array(collect_list(struct("number", "block"))).alias("parts"),
        )
        .withColumn("parts", distinct_parts)
        .withColumn("block", block)
        .select("head", "block", problem.alias("problem"))
    )


def _read_raw_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the undecoded records of each file. ``origin`` is set only for segments."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BytesIO(content.as_buffer())
            stream = gzip.open(stream) if path.endswith(".gz") else stream
            try:
                for fields, block in warc_format.parse_records(stream):
                    yield _build_raw_record(path, fields, block)
            except (MalformedError, OSError, EOFError, zlib.error) as error:
                yield {
                    "origin": None,
                    "head": {"file": path},
                    "problem": f"unreadable: {error}",
                }


def _build_raw_record(path: str, fields: dict[str, str], block: bytes) -> dict:
    def parse_int_field(name: str) -> int | None:
        digits = re.fullmatch("-?[0-9]{1,19}", fields.get(name, ""))
        return int(digits[0]) if digits and -(2**63) <= int(digits[0]) < 2**63 else None

    header = {column: fields.get(name) for column, name in _TEXT_FIELDS.items()}
    header |= {
        "file": path,
        **{column: parse_int_field(name) for column, name in _NUMBER_FIELDS.items()},
    }
    is_segment = (
        "warc-segment-number" in fields or header["record_type"] == "continuation"
    )
    origin_id = fields.get("warc-segment-origin-id") or header["record_id"] or path
    return {
        "origin": origin_id if is_segment else None,
        "number": parse_int_field("warc-segment-number"),
        "total": parse_int_field("warc-segment-total-length"),
        "head": header,
        "block": block,
        "problem": None,
    }


def _decode_record(record: dict) -> dict:
    header = record["head"]
    payload = None
    problem = record["problem"]
    if not problem and header["record_type"] != "revisit":
        is_http = (header["content_type"] or "").lower().startswith("application/http")
        try:
            payload = (
                warc_format.extract_http_payload(record["block"])
                if is_http
                else record["block"]
            )
        except MalformedError as error:
            problem = str(error)
    return {**header, "payload": payload, "problem": problem}


def _to_record_batches(
    rows: Iterable[dict], binary_column: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[binary_column] or b"") + _BYTES_PER_HEADER
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
