"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP/1.1 responses they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Fields = Mapping[str, object]

_MAX_LINE_BYTES = 2**20
_READ_BYTES = 2**24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_SHA1 = re.compile("SHA-?1:(?:(?P<base32>[A-Z2-7]{32})|(?P<hex>[0-9A-F]{40}))")
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?(\r?\n)")


class MalformedRecordError(ValueError):
    """Raised when the input violates the WARC or HTTP format. The message describes the violation."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode("ascii")


def parse_sha1_digest(digest: str) -> str | None:
    """Convert a labelled base32 or hex SHA-1 digest to unlabelled base32. Return None for any other digest."""
    if not (match := _SHA1.fullmatch(digest.upper())):
        return None
    return match["base32"] or base64.b32encode(bytes.fromhex(match["hex"])).decode(
        "ascii"
    )


def record_id(name: str) -> str:
    """Derive a deterministic record id from `name`, so that a retried task writes the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(fields: Fields, block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode("utf-8"),
        len(block),
        block,
    )


def format_segments(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a single record if the block fits in one segment, otherwise a first segment and its continuations."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{fields['WARC-Record-ID']}#{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block. Only one record is in memory at a time."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no record starts here")
        fields = _parse_fields(stream)
        remaining_bytes = parse_unsigned_int(fields.get("content-length"))
        if remaining_bytes is None:
            raise MalformedRecordError("a record has no length")
        parts = []
        while remaining_bytes:
            if not (part := stream.read(min(remaining_bytes, _READ_BYTES))):
                raise MalformedRecordError("a record is cut off")
            parts.append(part)
            remaining_bytes -= len(part)
        yield fields, b"".join(parts)


def parse_unsigned_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) <= 18 else None


def http_head(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode(
        "ascii"
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def http_payload(message: bytes) -> bytes:
    """Return the message body, decoding any chunked transfer encoding. Chunk extensions and trailers are skipped."""
    if not (header_end := _HEADER_END.search(message)):
        raise MalformedRecordError("the HTTP head has no end")
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while chunk_header := _CHUNK_START.match(message, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        end = chunk_header.end() + size
        line_break = chunk_header[2]
        if not message.startswith(line_break, end):
            break
        chunks.append(message[chunk_header.end() : end])
        position = end + len(line_break)
    raise MalformedRecordError("the chunked framing is broken")


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode("utf-8", "replace")) not in ("\r\n", "\n"):
        if not line:
            raise MalformedRecordError("a record is cut off")
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
