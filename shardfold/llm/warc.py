"""Read and write web pages as WARC archives, with support for revisit and segmented records.

The writer deduplicates payloads, stores them with chunked transfer encoding, and splits long records into
segments, which may span files. The reader groups segments by origin id, sorts them by segment number,
validates their total length, and decodes the chunked encoding. Only segments are shuffled; unsegmented
records are decoded in the task that reads them. Corrupt data is reported in a `problem` column and is
never returned as content.

Input pages have `page_id`, `url` and `html`; other columns are ignored. Null html becomes an empty payload,
and html is never truncated. A null or empty url becomes `about:blank`, and characters that are invalid in a
URI are percent-encoded. Null ids sort last and are read back as null. For duplicate rows, one is written as
the response and the rest as revisits. An empty table produces a folder with no archives.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shardfold.llm import warc_format
from shardfold.llm.arrays import text_batch_slices
from shardfold.llm.corpus import sanitize_text
from shardfold.llm.warc_format import (
    MalformedRecordError,
    record_id,
    sha1_base32,
    parse_unsigned_int,
)
from shardfold.llm.workers import (
    create_output_folder,
    open_file,
    ship_package,
    repartition_files,
    task_file,
)
from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import union_all
from shardfold.sources.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = warc_format.http_head("text/html; charset=utf-8")
_MAX_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 1024

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "segments": pa.int64(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "fields": pa.string(),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for archives. Payloads smaller than `revisit_from_bytes` are not deduplicated."""

    archive_bytes: int = 2**30
    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    revisit_from_bytes: int = 0


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per page into a new folder of `.warc.gz` files, and return their names and sizes.

    Among pages with identical payloads, the smallest id is written as the response and the rest as revisits.
    Files are named by partition id and written in a deterministic order, so task retries are idempotent.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = create_output_folder(spark, location)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"pages-{TaskContext.get().partitionId():06d}"
        gzip_members = (
            zlib.compress(record, level=1, wbits=31)
            for row_index, capture in enumerate(_rows(batches, "payload"))
            for record in _format_capture(
                capture, folder, f"{prefix}#{row_index}", warc_date, layout
            )
        )
        for file_index, member in enumerate(gzip_members):
            file_name = f"{prefix}-{file_index:05d}.warc.gz"
            with task_file(folder, file_name) as stream:
                size = stream.write(member)
                while size < layout.archive_bytes and (
                    next_member := next(gzip_members, None)
                ):
                    size += stream.write(next_member)
            yield pa.record_batch({"file": [file_name], "bytes": [size]})

    captures = _classify_captures(
        pages, layout.revisit_from_bytes
    ).sortWithinPartitions("page_id", "url", "content", "role")
    return materialize(
        captures.mapInArrow(write_partition, "file string, bytes bigint"), "archives"
    )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files from any writer, returning one row per logical record.

    The columns are record_id, record_type, page_id, url, refers_to_record, payload, payload_bytes,
    payload_digest (base32 SHA-1), segments and problem. Revisits carry only their declared digest, and records with
    a problem have no payload. A truncated file yields the records read so far plus one row describing the problem.
    """
    ship_package(spark)
    listing = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    paths = repartition_files(listing.select("path"), "path")
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = paths.mapInArrow(partial(_scan, segments=False), schema)
    segments = paths.mapInArrow(
        partial(_scan, segments=True), from_arrow_schema(_SEGMENT_SCHEMA)
    )
    # Each group is one record. collect_set deduplicates segments from files delivered more than once.
    sorted_segments = F.sort_array(
        F.collect_set(
            F.struct("number", "total", "fields", F.col("block").cast("string"))
        )
    )
    segments_type = (
        "array<struct<number: bigint, total: bigint, fields: string, block: binary>>"
    )
    grouped = segments.groupBy("origin").agg(
        sorted_segments.cast(segments_type).alias("segments")
    )
    records = unsegmented.unionByName(grouped.mapInArrow(_reassemble_batches, schema))
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's page id as `refers_to`.

    A revisit with no record reference is joined by digest to the response with the smallest page id.
    Drop `payload` beforehand if sizes and digests are enough. One response may have any number of revisits.
    """
    records = materialize(records, "records")
    payload_columns = [
        column
        for column in ("payload", "payload_bytes", "payload_digest")
        if column in records.columns
    ]
    valid_originals = records.where(
        F.isnull("problem") & (F.col("record_type") != "revisit")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn(
        "sought", F.coalesce("refers_to_record", "payload_digest")
    )
    key_columns = (
        ["record_id"]
        if revisits.where(F.isnull("refers_to_record")).isEmpty()
        else ["record_id", "payload_digest"]
    )
    keyed_originals = valid_originals.withColumn(
        "name", F.explode(F.array(*key_columns))
    )
    first_original = F.min(
        F.struct(F.isnull("page_id"), "page_id", *payload_columns)
    ).alias("original")
    revisits = attach(
        revisits,
        Lookup(keyed_originals.groupBy("name").agg(first_original), {"name": "sought"}),
    ).withColumns(
        {
            **{column: F.col("original")[column] for column in payload_columns},
            "refers_to": F.col("original.page_id"),
            "problem": F.coalesce(
                "problem",
                F.when(F.isnull("original"), "the revisited record is missing"),
            ),
        }
    )
    return union_all(
        [records.where(~is_revisit), revisits.drop("sought", "original")],
        fill_missing=True,
    )


def _classify_captures(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return one row per page with its `role`: original, revisit, or small (below the deduplication threshold)."""
    payload = sanitize_text("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1, which the format calls for, has known collisions.
        F.sha2(payload, 256).alias("content"),
    )
    large_pages = (
        pages.where(F.length("payload") >= revisit_from_bytes)
        if revisit_from_bytes
        else pages
    )
    sort_keys = (F.isnull("page_id"), "page_id", "url")
    first_pages = large_pages.groupBy("content").agg(
        F.min(F.struct(*sort_keys, "payload")).alias("first")
    )
    originals = first_pages.select(
        "content",
        "first.page_id",
        "first.url",
        "first.payload",
        F.lit("original").alias("role"),
    )

    with_row_ids = large_pages.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "row": F.monotonically_increasing_id()}
    )
    visits = materialize(with_row_ids.drop("payload"), "visits")
    groups = visits.groupBy("content").agg(
        F.min(F.struct(*sort_keys, "row")).alias("first"), F.count("*").alias("size")
    )
    duplicate_groups = groups.where("size > 1").selectExpr(
        "content", "first.row AS first_row", "first.url AS first_url"
    )
    revisits = attach(
        visits, Lookup(materialize(duplicate_groups, "shared"), {"content": "content"})
    ).where("row != first_row")
    parts = [
        originals,
        revisits.drop("row", "first_row").withColumns(
            {"payload": F.lit(b""), "role": F.lit("revisit")}
        ),
    ]
    if revisit_from_bytes:
        parts.append(
            pages.where(F.length("payload") < revisit_from_bytes).withColumn(
                "role", F.lit("small")
            )
        )
    return union_all(parts, fill_missing=True)


def _format_capture(
    capture: Mapping,
    folder: str,
    position_key: str,
    warc_date: str,
    layout: ArchiveLayout,
) -> Iterator[bytes]:
    """Serialize a capture as WARC records.

    An original's id is derived from its payload hash so that revisits can compute it. Other ids use `position_key`.
    """
    fields = {
        "WARC-Type": "revisit" if capture["role"] == "revisit" else "response",
        "WARC-Record-ID": record_id(
            f"{folder}/{capture['content'] if capture['role'] == 'original' else position_key}"
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _as_uri(capture["url"]),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if capture["role"] == "revisit":
        fields |= {
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['sha1']).decode('ascii')}",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(f"{folder}/{capture['content']}"),
            "WARC-Refers-To-Target-URI": _as_uri(capture["first_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
        yield warc_format.format_record(fields, _HTTP_HEAD)
    else:
        fields["WARC-Payload-Digest"] = f"sha1:{sha1_base32(capture['payload'])}"
        block = _HTTP_HEAD + warc_format.encode_chunked(
            capture["payload"], layout.chunk_bytes
        )
        yield from warc_format.format_segments(fields, block, layout.segment_bytes)


def _as_uri(url: str) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") or "about:blank"


def _scan(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    """Stream the listed files, returning raw segments if `segments` is set and decoded unsegmented records otherwise."""

    def scan_file(path: str) -> Iterator[dict]:
        with open_file(path) as file:
            try:
                for index, (fields, block) in enumerate(
                    warc_format.parse_records(_open_decompressed(file))
                ):
                    if segments == (
                        "warc-segment-number" in fields
                        or fields.get("warc-type") == "continuation"
                    ):
                        yield (
                            _parse_segment(fields, block, f"{path}#{index}")
                            if segments
                            else _decode_record(fields, block)
                        )
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                if not segments:
                    yield {"problem": f"{path} can't be read to its end: {error}"}

    rows = (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in scan_file(path)
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA if segments else _RECORD_SCHEMA)


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    stream = io.BufferedReader(file, 2**20)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _parse_segment(fields: Mapping[str, str], block: bytes, position_key: str) -> dict:
    """Build a segment row. A segment with no origin id falls back to `position_key` and forms its own group."""
    is_continuation = fields.get("warc-type") == "continuation"
    return {
        "origin": fields.get(
            "warc-segment-origin-id" if is_continuation else "warc-record-id"
        )
        or position_key,
        "number": parse_unsigned_int(fields.get("warc-segment-number")),
        "total": parse_unsigned_int(fields.get("warc-segment-total-length")),
        "fields": None if is_continuation else json.dumps(fields),
        "block": block,
    }


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = (
        group for batch in batches for group in zip(batch["origin"], batch["segments"])
    )
    return _to_record_batches(
        (
            _reassemble_record(origin.as_py(), segments.as_py())
            for origin, segments in groups
        ),
        _RECORD_SCHEMA,
    )


def _reassemble_record(origin_id: str, segments: list[dict]) -> dict:
    header_json = segments[0]["fields"]
    fields = json.loads(header_json) if header_json else {"warc-record-id": origin_id}
    block = b"".join(segment["block"] for segment in segments)
    numbers = [segment["number"] for segment in segments]
    if len(set(numbers)) < len(numbers):
        record = _extract_metadata(fields) | {
            "problem": "segments of the same number differ"
        }
    elif (
        not header_json
        or numbers != list(range(1, len(numbers) + 1))
        or segments[-1]["total"] is None
    ):
        record = _extract_metadata(fields) | {"problem": "a segment is missing"}
    elif segments[-1]["total"] != len(block):
        record = _extract_metadata(fields) | {
            "problem": "the segments don't have the stated total length"
        }
    else:
        record = _decode_record(fields, block)
    return record | {"segments": len(segments)}


def _extract_metadata(fields: Mapping[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "segments": 1,
    }


def _decode_record(fields: Mapping[str, str], block: bytes) -> dict:
    record = _extract_metadata(fields)
    declared_digest = warc_format.parse_sha1_digest(
        fields.get("warc-payload-digest", "")
    )
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared_digest}
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = warc_format.http_payload(block) if is_http else block
    except MalformedRecordError as error:
        return record | {"problem": str(error)}
    digest = sha1_base32(payload)
    if declared_digest not in (None, digest):
        return record | {"problem": "the payload doesn't have the stated digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _rows(batches: Iterable[pa.RecordBatch], large_column: str) -> Iterator[dict]:
    for batch in batches:
        for row_slice in text_batch_slices(batch[large_column], _MAX_BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_ROW + len(
            row.get("payload") or row.get("block") or b""
        )
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
