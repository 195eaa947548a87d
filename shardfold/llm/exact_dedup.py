"""Incremental exact deduplication for a corpus ingested in batches.

Each batch is stored as an immutable snapshot: its distinct texts bucketed by digest, plus binary fuse
filters over those digests. Duplicates within a batch are grouped when its snapshot is written. To find
duplicates across batches, the batch's digests are probed against each earlier snapshot's filters, and only
the positives are joined to that snapshot's buckets for a byte-level comparison. Each text is shuffled only
once, at ingestion. When all batches are grouped together, no later batch is compared against the newest,
so it is prefiltered first and only its candidate duplicates are shuffled into its snapshot.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts
form one group. There is no length limit, and empty input produces empty output. See `corpus` for the
handling of null IDs, duplicate rows and additional columns; one copy of a duplicated row is kept.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.llm.corpus import (
    mark_canonical_rows,
    select_id_and_text,
    filter_canonical_rows,
    row_key,
    split_by_digest,
)
from shardfold.llm.fuse_filter import FuseFilter
from shardfold.llm.workers import ship_package
from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import shuffle_partitions, run_concurrently, union_all
from shardfold.sources import files
from shardfold.sources.buckets import open_bucketed, save_bucketed
from shardfold.sources.workspace import new_scratch_folder, materialize, save

# Target number of digests per task when building or probing a filter.
DIGESTS_PER_TASK = 1_000_000

_BUCKETS_SCHEMA = "digest bigint, body string, text_sha256 string"
_FILTERS_SCHEMA = "part bigint, filter binary"


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts of one batch. Filters are partitioned by `digest mod parts`."""

    buckets: DataFrame
    filters: DataFrame
    parts: int
    texts: int


def write_snapshot(docs: DataFrame, location: str) -> Snapshot:
    """Write a batch to a new directory. Metadata is written last, so a partial snapshot can't be opened."""
    spark = docs.sparkSession
    ship_package(spark)
    normalized = select_id_and_text(docs).select(_normalize_text().alias("body"))
    # Partial aggregation deduplicates texts before the shuffle. A set has multiple entries only on a hash collision.
    grouped = normalized.groupBy(_digest("body").alias("digest")).agg(
        F.collect_set("body").alias("bodies")
    )
    distinct_texts = grouped.select(
        "digest", F.explode("bodies").alias("body")
    ).withColumn("text_sha256", F.sha2("body", 256))
    num_buckets = shuffle_partitions(spark)
    buckets = save_bucketed(
        distinct_texts, f"{location}/buckets", ["digest"], num_buckets
    )

    num_texts = buckets.count()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_texts / DIGESTS_PER_TASK)
    )
    digests = buckets.select(
        F.pmod("digest", F.lit(num_partitions)).alias("part"), "digest"
    )
    filters = save(
        digests.groupBy("part").applyInArrow(_build_filter, _FILTERS_SCHEMA),
        f"{location}/filters",
    )
    metadata = {"buckets": num_buckets, "parts": num_partitions, "texts": num_texts}
    files.create_text(spark, f"{location}/snapshot.json", json.dumps(metadata))
    return Snapshot(buckets, filters, num_partitions, num_texts)


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    metadata = json.loads(files.read_text(spark, f"{location}/snapshot.json"))
    schema = StructType.fromDDL(_BUCKETS_SCHEMA)
    buckets = open_bucketed(
        spark, f"{location}/buckets", schema, ["digest"], metadata["buckets"]
    )
    filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{location}/filters")
    return Snapshot(buckets, filters, metadata["parts"], metadata["texts"])


def prefilter_snapshot(incoming: Snapshot, existing: Snapshot) -> DataFrame:
    """Return incoming digests that may be in `existing`, with no false negatives and a 1/256 false positive rate.

    Filters are shuffled to their digests because their total size grows with the corpus. If a filter has
    more digests to probe than one task should hold, it is replicated across several tasks.
    """
    return _prefilter_digests(incoming.buckets, incoming.texts, existing)


def _prefilter_digests(rows: DataFrame, count: int, existing: Snapshot) -> DataFrame:
    ship_package(rows.sparkSession)
    num_shards = existing.parts * max(
        1, math.ceil(count / (existing.parts * DIGESTS_PER_TASK))
    )
    digests = rows.select(F.pmod("digest", F.lit(num_shards)).alias("lot"), "digest")
    shard_ids = F.sequence("part", F.lit(num_shards - 1), F.lit(existing.parts))
    filters = existing.filters.select(F.explode(shard_ids).alias("lot"), "filter")
    return (
        digests.groupBy("lot")
        .cogroup(filters.groupBy("lot"))
        .applyInArrow(_probe_filters, "digest bigint")
    )


def find_existing_texts(incoming: Snapshot, existing: Snapshot) -> DataFrame:
    """Return the `text_sha256` of each incoming text with a byte-for-byte match in the existing snapshot."""
    candidates = incoming.buckets.join(
        prefilter_snapshot(incoming, existing), "digest", "left_semi"
    )
    stored = existing.buckets.select(
        F.col("digest").alias("stored_digest"), F.col("body").alias("stored_body")
    )
    # An equality predicate would make `body` a join key and force a shuffle of both bucketed sides.
    same_bytes = F.col("body").between(F.col("stored_body"), F.col("stored_body"))
    join_condition = (F.col("digest") == F.col("stored_digest")) & same_bytes
    return candidates.join(stored, join_condition, "left_semi").select("text_sha256")


def group_exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """Return one row per document across all batches: doc_id, keep_id, group_size, kept, text_sha256 and row_key.

    The duplicate with the most characters is kept because it preserves the formatting. Ties go to the smallest ID.
    """
    spark, (*previous_batches, latest_batch) = batches[0].sparkSession, batches
    snapshots = run_concurrently(
        spark,
        *(
            partial(write_snapshot, docs, new_scratch_folder(spark, "snapshot"))
            for docs in previous_batches
        ),
    )
    digests = materialize(
        union_all(
            _build_dedup_keys(docs, batch_id) for batch_id, docs in enumerate(batches)
        ),
        "digests",
    )
    if previous_batches:
        candidates = _find_duplicate_candidates(
            latest_batch,
            digests.filter(F.col("batch") == len(previous_batches)),
            snapshots,
        )
        snapshots.append(
            write_snapshot(candidates, new_scratch_folder(spark, "snapshot"))
        )
    dedup_keys = digests.drop("digest")
    cross_batch_matches = [
        find_existing_texts(incoming, existing).withColumns(
            {"batch": F.lit(batch_id), "origin": F.lit(origin)}
        )
        for batch_id, incoming in enumerate(snapshots)
        for origin, existing in enumerate(snapshots[:batch_id])
    ]
    origin = F.col("batch")
    if cross_batch_matches:
        first_seen = (
            union_all(cross_batch_matches)
            .groupBy("batch", "text_sha256")
            .agg(F.min("origin").alias("origin"))
        )
        first_seen = first_seen.select("batch", _text_key("text_sha256"), "origin")
        join_keys = {"batch": "batch", "text_key": "text_key"}
        dedup_keys, origin = attach(
            dedup_keys, Lookup(materialize(first_seen, "origins"), join_keys)
        ), F.coalesce("origin", "batch")
    # Each duplicate group corresponds to one entry in the snapshot where its text first appeared.
    marked_rows = mark_canonical_rows(
        dedup_keys.withColumn("origin", origin),
        ["origin", "text_key"],
        [-F.col("characters")],
    )
    text_sha256 = F.lower(F.hex("text_key")).alias("text_sha256")
    return marked_rows.select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256, "row_key"
    )


def ingest_batch(
    docs: DataFrame, location: str, existing_locations: Sequence[str]
) -> DataFrame:
    """Add a batch to a stored corpus: write its snapshot to `location` and return the new documents.

    The result has one row, with all columns, for each text not found in the snapshots at `existing_locations`.
    """
    incoming = write_snapshot(docs, location)
    dedup_keys = _build_dedup_keys(docs, batch=0).drop("digest")
    marked_rows = mark_canonical_rows(dedup_keys, ["text_key"], [-F.col("characters")])
    if existing_locations:
        existing_texts = union_all(
            find_existing_texts(incoming, open_snapshot(docs.sparkSession, path))
            for path in existing_locations
        )
        seen_keys = materialize(
            existing_texts.distinct().select(
                _text_key("text_sha256"), F.lit(True).alias("seen")
            ),
            "seen",
        )
        marked_rows = attach(marked_rows, Lookup(seen_keys, {"text_key": "text_key"}))
        marked_rows = marked_rows.withColumn("kept", F.col("kept") & F.isnull("seen"))
    return filter_canonical_rows(docs, marked_rows)


def split_into_batches(docs: DataFrame) -> list[DataFrame]:
    """Split all rows into two batches at the approximate median ID. The split point doesn't affect the results."""
    median_id = docs.agg(
        F.percentile_approx(F.col("doc_id").cast("bigint"), 0.5, 100)
    ).first()[0]
    if median_id is None:
        return [docs]
    return [
        docs.filter(F.col("doc_id") <= median_id),
        docs.filter((F.col("doc_id") > median_id) | F.isnull("doc_id")),
    ]


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the canonical row of each duplicate group, preserving all columns."""
    return filter_canonical_rows(docs, group_exact_duplicates(split_into_batches(docs)))


def _find_duplicate_candidates(
    docs: DataFrame, dedup_keys: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return documents whose digest passes any snapshot's filters, plus a few false positives. No text is shuffled."""
    digests = dedup_keys.select("digest").distinct()
    count = dedup_keys.count()
    positives = materialize(
        union_all(
            _prefilter_digests(digests, count, snapshot) for snapshot in snapshots
        ),
        "positives",
    )
    hashed_docs = (
        select_id_and_text(docs)
        .withColumn("body", _normalize_text())
        .select("doc_id", "text", _digest("body").alias("digest"))
    )
    candidates, _ = split_by_digest(hashed_docs, positives, positives.count(), "digest")
    return candidates


def _normalize_text() -> Column:
    # Spaces are frequent enough to be worth removing without a regular expression.
    return F.regexp_replace(F.replace("text", F.lit(" ")), r"[\x09-\x0D]+", "")


def _digest(column: str) -> Column:
    return F.xxhash64(column)


def _text_key(sha256: Column | str) -> Column:
    # This key is shuffled several times for every document, and binary takes half the space of hex.
    return F.unhex(sha256).alias("text_key")


def _build_dedup_keys(docs: DataFrame, batch: int) -> DataFrame:
    normalized = select_id_and_text(docs).withColumn("body", _normalize_text())
    return normalized.select(
        "doc_id",
        row_key().alias("row_key"),
        F.length("text").alias("characters"),
        _digest("body").alias("digest"),
        _text_key(F.sha2("body", 256)),
        F.lit(batch).alias("batch"),
    )


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
    return pa.table({"part": digests["part"][:1], "filter": [fuse_filter.to_bytes()]})


def _probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows or not digests.num_rows:
        return pa.table({"digest": pa.array([], pa.int64())})
    may_match = FuseFilter.from_bytes(filters["filter"][0].as_py()).may_contain(
        digests["digest"].to_numpy()
    )
    return digests.select(["digest"]).filter(may_match)
