"""Tests for reading and writing WARC archives. The handwritten records, including corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest

from shardfold.llm import queries
from shardfold.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shardfold.llm.warc_format import (
    MalformedRecordError,
    format_record,
    http_payload,
    parse_records,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;name=value\r\nhello\r\nA\r\n, \r\n0\r\n\r\n!\r\n0\r\nTrailer: yes\r\n\r\n"
)


def build_warc_segment(
    origin_id: str, segment_number: int, block: bytes, total: int | None = None
) -> bytes:
    header = f"WARC-Type: response\r\nWARC-Record-ID: {origin_id}\r\nContent-Type:\r\n application/http\r\n"
    if segment_number > 1:
        header = f"warc-type: continuation\r\nWARC-Segment-Origin-ID: {origin_id}\r\n"
    if total is not None:
        header += f"WARC-Segment-Total-Length: {total}\r\n"
    header += (
        f"WARC-Segment-Number: {segment_number}\r\nContent-Length: {len(block)}\r\n"
    )
    return b"WARC/1.0\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def segments(
    origin_id: str,
    message: bytes = CHUNKED_RESPONSE,
    total: int = len(CHUNKED_RESPONSE),
) -> list[bytes]:
    *blocks, last_block = (
        message[start : start + 8] for start in range(0, len(message), 8)
    )
    leading_segments = [
        build_warc_segment(origin_id, segment_number, block)
        for segment_number, block in enumerate(blocks, 1)
    ]
    return [
        *leading_segments,
        build_warc_segment(origin_id, len(leading_segments) + 1, last_block, total),
    ]


def test_archived_pages_query_matches_reference_sql(spark, source, tmp_path):
    pages = [
        (
            page_id,
            None,
            [None, "", "<p>é</p>", generate_text(9000), str(page_id)][page_id % 5],
        )
        for page_id in range(20)
    ]
    documents(spark, pages, PAGE_SCHEMA).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    for input_dir in (source, str(tmp_path)):
        expected = run_duckdb_query(
            input_dir, "pages", queries.expected_sql("archived_pages")
        )
        assert_rows_equal(queries.archived_pages(spark, input_dir), expected)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    records = [
        *segments("<whole>") * 2,
        *segments("<no head>")[1:],
        *segments("<no middle>")[:3],
        *segments("<no middle>")[4:],
        *segments("<no end>")[:-1],
        *segments("<too short>", total=len(CHUNKED_RESPONSE) + 1),
        *segments("<forked>"),
        build_warc_segment("<forked>", 2, b"other"),
        *segments("<bad chunk>", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::-2]))
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[-2::-2]))
    )
    expected = [
        ("<whole>", b"hello, \r\n0\r\n\r\n!", None),
        *(
            (origin_id, None, "a segment is missing")
            for origin_id in ("<no head>", "<no middle>", "<no end>")
        ),
        ("<too short>", None, "the segments don't have the stated total length"),
        ("<forked>", None, "segments of the same number differ"),
        ("<bad chunk>", None, "the chunked framing is broken"),
    ]
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        expected,
    )


def test_reports_digest_mismatches_missing_responses_and_truncated_files(
    spark, tmp_path
):
    pages_df = documents(
        spark, [(1, "u", "kept"), (2, "u", "altered"), (3, "u", "altered")], PAGE_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "sound"), NOON)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "sound").glob("*.gz")
    )
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged/all.warc").write_bytes(content.replace(b"altered", b"ALTERED"))
    (tmp_path / "damaged/cut.warc.gz").write_bytes(gzip.compress(content)[:40])
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "damaged")))
    errors_by_page = dict(resolved_df.select("page_id", "problem").collect())
    assert "cut.warc.gz can't be read to its end" in errors_by_page.pop(None)
    assert errors_by_page == {
        1: None,
        2: "the payload doesn't have the stated digest",
        3: "the revisited record is missing",
    }


def test_revisit_without_record_reference_resolves_by_digest(spark, tmp_path):
    def build_record(
        page_id: int, record_type: str, digest: str | None, block: bytes = b""
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": page_id,
            "Page-ID": page_id,
            "WARC-Payload-Digest": digest,
        }
        return format_record(fields, block)

    sha1 = hashlib.sha1(b"hello").digest()
    hex_digest = f"sha1:{sha1.hex()}"
    base32_digest = f"sha1:{base64.b32encode(sha1).decode()}"
    responses = build_record(1, "response", hex_digest, b"hello") + build_record(
        2, "response", hex_digest, b"other"
    )
    revisits = (
        build_record(3, "revisit", hex_digest)
        + build_record(4, "revisit", base32_digest)
        + build_record(5, "revisit", None)
    )
    (tmp_path / "crawl.warc").write_bytes(responses + revisits)
    expected = [
        (1, None, b"hello", None),
        (2, None, None, "the payload doesn't have the stated digest"),
        (3, 1, b"hello", None),
        (4, 1, b"hello", None),
        (5, None, None, "the revisited record is missing"),
    ]
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        resolved_df.select("page_id", "refers_to", "payload", "problem"), expected
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"5\r\nhel", b"x\r\n", b"-1\r\n\r\n0\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        http_payload(CHUNKED_HEADERS + body)
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_layout_limits_file_and_segment_sizes_and_skips_dedup_for_small_payloads(
    large_spark, tmp_path
):
    pages_df = documents(
        large_spark,
        [
            (1, "u", "hi"),
            (2, "u", "hi"),
            (3, "u", generate_text(900)),
            (4, "u", generate_text(900)),
        ],
        PAGE_SCHEMA,
    )
    layout = ArchiveLayout(
        archive_bytes=1000, segment_bytes=200, chunk_bytes=33, revisit_from_bytes=3
    )
    manifest_df = write_archives(pages_df, str(tmp_path), NOON, layout)
    assert_rows_equal(
        manifest_df, [(path.name, path.stat().st_size) for path in tmp_path.iterdir()]
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    records = list(parse_records(io.BytesIO(content)))
    assert manifest_df.count() > 5 and max(len(block) for _, block in records) == 200
    assert set(
        to_multiset(fields["warc-record-id"] for fields, _ in records).values()
    ) == {1}
    resolved_df = resolve_revisits(read_archives(large_spark, str(tmp_path))).select(
        "page_id", "refers_to", "payload"
    )
    assert_rows_equal(
        resolved_df,
        [
            (1, None, b"hi"),
            (2, None, b"hi"),
            (3, None, generate_text(900).encode()),
            (4, 3, generate_text(900).encode()),
        ],
    )


def test_archive_round_trip_handles_edge_cases_and_empty_input(spark, tmp_path):
    long_text = generate_text(400_000)
    delimiter_text = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0😀"
    rows = [
        (None, None, None),
        (2, "", ""),
        (3, "http://é/a b\r\nX: y", delimiter_text),
        *[(4, "u", long_text)] * 2,
    ]
    write_archives(
        with_conflicting_columns(documents(spark, rows, PAGE_SCHEMA)),
        str(tmp_path / "odd pages"),
        NOON,
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "odd pages")))
    expected = [
        (None, "about:blank", "revisit", 2, b""),
        (2, "about:blank", "response", None, b""),
        (
            3,
            "http://%C3%A9/a%20b%0D%0AX:%20y",
            "response",
            None,
            delimiter_text.encode(),
        ),
        (4, "u", "response", None, long_text.encode()),
        (4, "u", "revisit", 4, long_text.encode()),
    ]
    assert_rows_equal(
        resolved_df.select("page_id", "url", "record_type", "refers_to", "payload"),
        expected,
    )
    assert write_archives(
        documents(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), NOON
    ).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).isEmpty()
