"""Store a tokenised corpus as compressed wavelet-matrix shards that support decoding, counting and search.

Documents are sorted by ascending id. Each shard is a single file of complete documents: a magic string
followed by sections, each an 8-byte length and a checksummed Zstandard frame. The sections contain the
document table, the alphabet and the bit planes. The `manifest` table lists each shard with the global position
of its first token. It is written last, so a partially written corpus cannot be opened.

A null or empty text is stored as just the end token. Documents are never split across shards, and empty
input produces a corpus with no shards. See `corpus` for the handling of null ids, duplicate rows and extra
columns; rows with the same id are ordered by text hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfold.llm.arrays import to_binary_array, sizes_to_offsets
from shardfold.llm.corpus import select_id_and_text
from shardfold.llm.tokens import ID_TYPE, EncodedDocuments, encode_documents
from shardfold.llm.wavelet import BitPlane, WaveletMatrix
from shardfold.llm.workers import (
    create_output_folder,
    open_file,
    ship_package,
    repartition_files,
    task_file,
)
from shardfold.sources import files
from shardfold.sources.workspace import materialize

# Target tokens per shard. A shard is closed after the document that reaches this count.
SHARD_TOKENS = 2**21

_MAGIC = b"WAVELET1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("tokens", "<u4")])


@dataclass(frozen=True)
class Shard:
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def write(self, stream: BinaryIO) -> None:
        columns = [
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            np.diff(self.bounds),
        ]
        documents = np.rec.fromarrays(
            [np.asarray(column) for column in columns], dtype=_DOCUMENT_DTYPE
        )
        planes = (plane.packed for plane in self.matrix.planes)
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        stream.write(_MAGIC)
        for section in (
            documents.tobytes(),
            self.matrix.alphabet.astype(ID_TYPE).tobytes(),
            *planes,
        ):
            frame = compressor.compress(section)
            stream.write(len(frame).to_bytes(8, "little") + frame)

    @classmethod
    def read(cls, stream: BinaryIO) -> Shard:
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("this is not a token shard")
        sections = []
        while length_prefix := stream.read(8):
            sections.append(
                zstandard.decompress(
                    stream.read(int.from_bytes(length_prefix, "little"))
                )
            )
        table_bytes, alphabet_bytes, *planes = sections
        documents = np.frombuffer(table_bytes, _DOCUMENT_DTYPE)
        alphabet = np.frombuffer(alphabet_bytes, ID_TYPE)
        if not planes or len(alphabet) > 2 ** len(planes):
            raise ValueError("the token shard is cut off")
        offsets = sizes_to_offsets(documents["tokens"])
        matrix = WaveletMatrix(
            alphabet, tuple(BitPlane(packed, int(offsets[-1])) for packed in planes)
        )
        return cls(
            pa.array(documents["doc_id"].copy(), mask=documents["id_is_null"].copy()),
            offsets,
            matrix,
        )


class TokenCorpus:
    """Query interface for stored token shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        ship_package(spark)
        self.location = files.qualify_path(spark, location)
        self.manifest = spark.read.parquet(f"{location}/manifest")

    def documents(self) -> DataFrame:
        """Return one row per document with doc_id, `start` position, n_tokens and binary-encoded token `ids`."""

        def decode_shard(shard: Shard, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary_array(shard.matrix.decode(), shard.bounds),
            }

        return self._ask(
            self.manifest,
            decode_shard,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the occurrences of each token in a small set, without decoding any shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard, start: int) -> dict:
            return {
                "token": unique_tokens,
                "n": np.array(
                    [shard.matrix.count(token) for token in unique_tokens], np.int64
                ),
            }

        shard_counts_df = self._ask(
            self.manifest, count_tokens, "token bigint, n bigint"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with the doc_id and the `offset` within that document."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._ask(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the `token` at a few positions, ignoring any out of range. Only matching shards are read."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: Shard, start: int) -> dict:
            matched_positions = unique_positions[
                (unique_positions >= start)
                & (unique_positions < start + len(shard.matrix))
            ]
            return {
                "position": matched_positions,
                "token": shard.matrix.access(matched_positions - start).astype(
                    np.int64
                ),
            }

        last_position = F.col("start") + F.col("tokens") - 1
        matched_shards_df = self.manifest.filter(
            F.exists(
                F.lit(unique_positions),
                lambda position: position.between(F.col("start"), last_position),
            )
        )
        return self._ask(
            matched_shards_df, look_up_tokens, "position bigint, token bigint"
        )

    def _ask(
        self, shards_df: DataFrame, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        corpus_dir = self.location

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(f"{corpus_dir}/{entry['file']}") as stream:
                        shard = Shard.read(stream)
                    yield pa.record_batch(query_fn(shard, entry["start"]))

        return repartition_files(shards_df, "file").mapInArrow(query_shards, schema)


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenCorpus:
    """Tokenise the documents, append `end_id` to each, and write them as shards to a new directory."""
    spark = docs.sparkSession
    ship_package(spark)
    output_dir = create_output_folder(spark, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard_index, shard in enumerate(
            _iter_shards(
                encode_documents(batches, tokenizer_file, end_id), shard_tokens
            )
        ):
            file_name = f"tokens-{partition_id:06d}-{shard_index:05d}.wavelet"
            num_tokens = len(shard.matrix)
            with task_file(output_dir, file_name) as stream:
                shard.write(stream)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "part": [partition_id],
                    "before": [token_offset],
                    "tokens": [num_tokens],
                }
            )
            token_offset += num_tokens

    # The last sort key is a tiebreaker that lets range partitioning split large groups of identical rows.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "content", "origin"]
    keyed_df = select_id_and_text(docs).withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards_df = materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, part bigint, before bigint, tokens bigint"
        ),
        "shards",
    )

    # The running total uses a single window partition, but it holds only one row per write task.
    partition_sizes_df = shards_df.groupBy("part", F.lit(True).alias("all")).agg(
        F.sum("tokens").alias("size")
    )
    partition_offset = F.sum("size").over(
        Window.partitionBy("all").orderBy("part")
    ) - F.col("size")
    shard_offsets_df = shards_df.join(
        partition_sizes_df.select("part", partition_offset.alias("earlier")), "part"
    )
    manifest_df = shard_offsets_df.select(
        "file", (F.col("earlier") + F.col("before")).alias("start"), "tokens"
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return TokenCorpus(spark, output_dir)


def _iter_shards(
    encoded_batches: Iterable[EncodedDocuments], shard_tokens: int
) -> Iterator[Shard]:
    buffer: list[EncodedDocuments] = []
    remaining_capacity = shard_tokens
    for documents in encoded_batches:
        while len(documents.doc_ids):
            head, documents = documents.split(
                int(np.searchsorted(documents.bounds[:-1], remaining_capacity))
            )
            buffer.append(head)
            remaining_capacity -= len(head.ids)
            if remaining_capacity <= 0:
                yield _build_shard(buffer)
                buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield _build_shard(buffer)


def _build_shard(batches: Sequence[EncodedDocuments]) -> Shard:
    offsets = sizes_to_offsets(
        np.concatenate([np.diff(batch.bounds) for batch in batches])
    )
    matrix = WaveletMatrix.of(np.concatenate([batch.ids for batch in batches]))
    return Shard(
        pa.concat_arrays([batch.doc_ids for batch in batches]), offsets, matrix
    )
