"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_CRLF = b"\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedError(ValueError):
    """Raised when a WARC record or HTTP message has invalid framing."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedError("no record starts here")
        fields, name = {}, ""
        while header_line := stream.readline().rstrip(_CRLF).decode(errors="replace"):
            if header_line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {header_line.strip()}".strip()
            else:
                name, _, value = header_line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        if not re.fullmatch("0*[0-9]{1,9}", fields.get("content-length", "")):
            raise MalformedError("a record states no usable length")
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise MalformedError("the file ends inside a record")
        yield fields, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, stripping any chunked framing, extensions and trailers."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise MalformedError("the HTTP head has no end")
    offset = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while chunk_header := _CHUNK_HEADER_PATTERN.match(message, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if message[end : end + 2] != _CRLF:
            break
        chunks.append(message[chunk_header.end() : end])
        offset = end + 2
    raise MalformedError("the chunked framing is broken")
