"""Test reading and writing WARC files. The pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from shelfrank.llm import queries, warc
from shelfrank.operators.frames import create_local_df
from tests.llm.corpora import generate_prose, load_sample_rows
from tests.support import append_parquet_file, get_data_dir, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/x?y=1#z", "<p>same</p>"),
    (9, "http://b.example/ü ß\r\nWARC-Type: warcinfo", "<p>same</p>"),
    (5, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://[broken", ""),
    (4, "http://c.example", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0😀"),
    (6, "http://d.example", generate_prose(100_000, 1)),
]


def build_expected_rows(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    latest_page_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if latest_page_ids[payload] == page_id
            else ("revisit", latest_page_ids[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]


def record(
    record_type: str, record_id: str, *headers: str, block: bytes = b""
) -> bytes:
    lines = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_query_handles_edge_case_pages(spark, tmp_path, pages):
    append_parquet_file(
        tmp_path,
        "pages",
        [(*page, "extra") for page in pages * 2],
        f"{PAGES_SCHEMA}, capture string",
    )
    actual_df = queries.archived_pages(spark, str(tmp_path)).drop("request_line")
    assert rows_of(actual_df) == build_expected_rows(pages)


def test_query_matches_reference_on_sample_pages(spark):
    actual_df = queries.archived_pages(spark, get_data_dir("sf0.001")).drop(
        "request_line"
    )
    assert rows_of(actual_df) == build_expected_rows(
        load_sample_rows("pages", "page_id", "url", "html")
    )


def test_writes_one_gzip_member_per_record_and_round_trips_payloads(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    captured_at = datetime(2024, 5, 1, tzinfo=UTC)
    pages = [*EDGE_CASE_PAGES, (None, "http://e.example", "<p>same</p>")]
    warc.write_archives(
        create_local_df(spark, pages, PAGES_SCHEMA),
        str(archive_dir),
        captured_at,
        pages_per_file=2,
    )
    members = []
    for file in archive_dir.glob("part-*"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(pages)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    captures_df = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir), stream_above=5_000)
    )
    actual = captures_df.withColumn(
        "page_id", warc.extract_page_id("metadata")
    ).collect()
    assert {row.page_id: row.response.payload.decode() for row in actual} == {
        page_id: html or "" for page_id, _, html in pages
    }
    (first_capture,) = [row for row in actual if row.page_id == 1]
    assert first_capture.captured_at.timestamp() == captured_at.timestamp()
    assert first_capture.requests[0][1:] == (
        "GET /x?y=1 HTTP/1.1",
        {"host": "a.example"},
    )


def test_resolves_bidirectional_links_across_files_despite_truncation(spark, tmp_path):
    content_type = "Content-Type: application/http"
    response = record(
        "response",
        "r1",
        "WARC-Concurrent-To:\r\n <q1>",
        content_type,
        block=b"HTTP/1.1 200\n\nhi",
    )
    (tmp_path / "a.warc").write_bytes(
        record("warcinfo", "info")
        + response
        + record("revisit", "r2", "WARC-Refers-To: <lost>")
    )
    other_records = [
        response,
        record("request", "q1"),
        record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
        record(
            "metadata", "m2", "WARC-Concurrent-To: <r1>", "WARC-Concurrent-To: <r2>"
        ),
        record("request", "orphan", "WARC-Concurrent-To: <lost>"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(other_records)))
    (tmp_path / "cut.warc").write_bytes(record("response", "r3") + response[:-6])

    records_df = warc.read_records(spark, str(tmp_path))
    assert rows_of(records_df.select("error").dropna()) == [
        ("the archive ends inside a record",)
    ]
    columns = (
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "response.payload",
    )
    assert rows_of(warc.assemble_captures(records_df).select(*columns)) == [
        ("r1", ["q1"], ["m1", "m2"], b"hi"),
        ("r2", [], ["m2"], None),
        ("r3", [], [], b""),
    ]
