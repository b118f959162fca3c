"""Serialisation and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH_PATTERN = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?([^#]*)"
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 used for WARC payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def serialize_transaction(
    page: dict[str, Any], date: str, compression_level: int
) -> bytes:
    """Serialise a page's request, response or revisit, and metadata as separate gzip members.

    The last byte is always zero: it is the most significant byte of the gzip trailer's length
    field, and the final record is small.
    """
    uri = quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)
    host, path = _HOST_AND_PATH_PATTERN.match(uri).groups("")
    payload = page["text"]
    capture_id = uuid.UUID(page["capture"], version=3)
    refers_to = page["original"] and f"<{uuid.UUID(page['original'], version=3).urn}>"

    def build_headers(record_type: str, content_type: str) -> dict[str, str | None]:
        is_capture = record_type in ("response", "revisit")
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{(capture_id if is_capture else uuid.uuid3(capture_id, record_type)).urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": None if is_capture else f"<{capture_id.urn}>",
            "Content-Type": content_type,
        }

    http_request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_response_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    capture_headers = {
        **build_headers(
            "revisit" if refers_to else "response", "application/http; msgtype=response"
        ),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": refers_to and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": refers_to,
    }
    metadata_fields = (
        "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    )
    records = (
        _serialize_record(
            build_headers("request", "application/http; msgtype=request"),
            http_request.encode(),
        ),
        _serialize_record(
            capture_headers,
            http_response_head.encode() + (b"" if refers_to else payload),
        ),
        _serialize_record(
            build_headers("metadata", "application/warc-fields"),
            metadata_fields.encode(),
        ),
    )
    return b"".join(
        zlib.compress(record, compression_level, _GZIP_WBITS) for record in records
    )


def _parse_fields(raw_fields: bytes) -> dict[str, str]:
    """Parse header fields, lowercasing names and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    name = None
    for line in raw_fields.decode(errors="replace").split("\n"):
        if name and line[:1] in (" ", "\t"):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _parse_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    content_type = headers.get("content-type", "").lower()
    start_line = None
    fields = {}
    if content_type.startswith("application/http"):
        http_head, block = (*_BLANK_LINE_PATTERN.split(block, maxsplit=1), b"")[:2]
        first_line, _, raw_fields = http_head.partition(b"\n")
        start_line = first_line.decode(errors="replace").strip()
        fields = _parse_fields(raw_fields)
    elif content_type.startswith("application/warc-fields"):
        fields = _parse_fields(block)

    def get_uri_header(name: str) -> str | None:
        return headers[name].strip("<>") if name in headers else None

    return {
        "record_id": get_uri_header("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": get_uri_header("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": re.findall(
            r"[^<>,\s]+", headers.get("warc-concurrent-to", "")
        ),
        "refers_to": get_uri_header("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(block),
        "payload_digest": digest(block),
        "payload": block,
    }


def records(source: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the records of a plain or gzipped WARC, ending with an ``error`` row if it is corrupt."""
    stream = io.BufferedReader(source)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no WARC record starts here")
            header_lines = []
            while (line := stream.readline(_MAX_LINE_BYTES)).strip():
                header_lines.append(line)
            headers = _parse_fields(b"".join(header_lines))
            yield _parse_record(
                headers, _read_exactly(stream, headers.get("content-length", ""))
            )
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": str(exc)}


def _read_exactly(stream: BinaryIO, content_length: str) -> bytes:
    """Read `content_length` bytes in chunks, so a corrupt length can't cause a huge allocation."""
    if not content_length.isdecimal():
        raise ValueError("a record has no valid Content-Length")
    chunks, remaining_bytes = [], int(content_length)
    while remaining_bytes:
        chunks.append(stream.read(min(remaining_bytes, _MAX_LINE_BYTES)))
        if not chunks[-1]:
            raise EOFError("the archive ends inside a record")
        remaining_bytes -= len(chunks[-1])
    return b"".join(chunks)
