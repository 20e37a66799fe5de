"""Test WARC round trips and parsing of hand-built files. All pages and corruption are synthetic."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from ledgerloom.llm.warc_format import (
    MalformedError,
    extract_http_payload,
    serialize_record,
)
from ledgerloom.llm.warc_reader import read_archives, resolve_revisits
from ledgerloom.llm.warc_writer import ArchiveLayout, write_archives
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, with_clashing_columns

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEADERS
    + b"4;note=1\r\nsome\r\nA\r\n more\r\n0\r\n\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"some more\r\n0\r\n"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        from_rows(spark, rows, "page_id bigint, url string, html string")
    )


def segments(record_id, total=len(MESSAGE)):
    response = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation = {
        "WARC-Type": "continuation",
        "warc-segment-origin-id": f"\r\n {record_id}",
    }
    starts = range(0, len(MESSAGE), 9)
    headers = [
        response,
        *[continuation] * (len(starts) - 2),
        {**continuation, "WARC-Segment-Total-Length": total},
    ]
    return [
        serialize_record(
            {**header, "WARC-Segment-Number": number}, MESSAGE[start : start + 9]
        )
        for number, (header, start) in enumerate(zip(headers, starts), 1)
    ]


def test_chunked_decoding_strips_extensions_and_trailers():
    assert extract_http_payload(MESSAGE) == PAYLOAD
    assert extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + MESSAGE) == MESSAGE


@pytest.mark.parametrize(
    "body", [b"", b"4\r\nsome\r\n", b"5\r\nsome\r\n0\r\n\r\n", b"-1\r\n"]
)
def test_malformed_chunks_raise_error(body):
    with pytest.raises(MalformedError):
        extract_http_payload(CHUNKED_HEADERS + body)


@pytest.mark.parametrize("layout", [ArchiveLayout(), ArchiveLayout(20_000, 61, 7)])
def test_pages_round_trip(spark, tmp_path, layout):
    large = "é" * 500
    small = "x" * 999
    tied = "tied" * 300
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"
    revisits = [(1, large, 7), (3, large, 7), (None, large, 7), (-1, tied, 0)]
    responses = [
        (7, large),
        (4, small),
        (5, small),
        (0, tied),
        (0, tied),
        (None, warc_like_html),
    ]
    pages = [
        *revisits,
        *((*page, None) for page in [*responses, *enumerate(EDGE_CASE_TEXTS, 10)]),
    ]
    urls = ["http://example.com/ü", None, "http://example.com/\r\nPage-ID: 99", ""] * 9
    rows = [(page_id, url, html) for (page_id, html, _), url in zip(pages, urls)]
    output_dir = str(tmp_path / "archives [1]")
    manifest_df = write_archives(make_pages_df(spark, rows), output_dir, layout)
    assert {row.file for row in manifest_df.collect()} == {
        path.name for path in Path(output_dir).iterdir()
    }

    records = resolve_revisits(read_archives(spark, output_dir)).collect()
    assert len({row.record_id for row in records}) == len(records)
    assert all(
        row.stated_digest == f"sha1:{hashlib.sha1(row.payload).hexdigest()}"
        for row in records
    )
    assert sorted_rows(
        (row.page_id, row.payload.decode(), row.refers_to, row.record_type, row.problem)
        for row in records
    ) == sorted_rows(
        (
            page_id,
            html or "",
            original_id,
            "response" if original_id is None else "revisit",
            None,
        )
        for page_id, html, original_id in pages
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), output_dir)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    records = [
        *segments("whole"),
        segments("whole")[3],
        *(record for i, record in enumerate(segments("gap")) if i != 4),
        *segments("unfinished")[:-1],
        *segments("too long", total=len(MESSAGE) - 1),
        *segments("headless")[1:],
    ]
    random.Random(0).shuffle(records)
    resource = serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "note"}, b"plain"
    )
    orphan = serialize_record(
        {"WARC-Type": "revisit", "WARC-Payload-Digest": "sha1:0"}, b""
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + orphan + resource + resource[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    result_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert sorted_rows(
        result_df.select("record_id", "payload", "problem").collect()
    ) == sorted_rows(
        [
            (None, None, "its response is missing"),
            ("whole", PAYLOAD, None),
            ("note", b"plain", None),
            ("gap", None, "segments are missing or in conflict"),
            (None, None, "segments are missing or in conflict"),
            ("unfinished", None, "the last segment is missing"),
            ("too long", None, "the segments differ from the total length"),
            (None, None, "unreadable: the file ends inside a record"),
        ]
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path / "none")).isEmpty()
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()
