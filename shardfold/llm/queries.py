"""Queries that run each operator on a full table from a source folder, with default parameters.

The folder contains `documents`, `labels` (doc_id, quality, toxic), `benchmark` and `pages` as Parquet.
When an operator's output is as large as the corpus, the query returns its sizes and checksums instead.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.llm import (
    decontamination,
    exact_dedup,
    packing,
    pseudonyms,
    quality,
    simhash,
    token_shards,
    toxicity,
    warc,
)
from shardfold.llm.tokens import default_tokenizer_path
from shardfold.llm.training import held_out
from shardfold.sources.workspace import new_scratch_folder

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.shardfold.pseudonym.secret"
TRIAL_KEY = "public key for trials"

# End-of-document token ids for packed sequences and token shards.
PACKING_END_ID = 1
SHARD_END_ID = 0


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def expected_sql(query: str) -> str:
    """Return the DuckDB reference query for `exact_copy_groups` or `archived_pages`."""
    return (files("shardfold.llm") / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labels outside the holdout set, and score every document for toxicity."""
    docs = read(spark, source, "documents")
    score = toxicity.toxicity_score(
        spark, toxicity.train_toxicity(docs, read(spark, source, "labels"))
    )
    return _scores_to_predictions(
        docs.select("doc_id", score.alias("score")), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labels outside the holdout set, and score every document for quality."""
    docs = read(spark, source, "documents")
    model = quality.train_quality(docs, read(spark, source, "labels"))
    return _scores_to_predictions(quality.score_quality(docs, model), quality.THRESHOLD)


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pseudonymised_texts(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymise the PII in every document, using the key configured in `PSEUDONYM_KEY_SETTING`."""
    if (key := spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)) == TRIAL_KEY:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    pseudonymised_df = pseudonyms.pseudonymise(
        read(spark, source, "documents"), key.encode()
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("findings").alias("replacements"), "findings"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, and the smallest id among its near-duplicates."""
    groups_df = simhash.group_near_copies(read(spark, source, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("row_key")


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """For each document, return the retained document and the size of its exact-duplicate group."""
    batches = exact_dedup.split_into_batches(read(spark, source, "documents"))
    return exact_dedup.group_exact_duplicates(batches).drop("row_key")


def archived_pages(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each page's record metadata."""
    target = target or new_scratch_folder(spark, "warc")
    warc.write_archives(read(spark, source, "pages"), target, datetime.now(UTC))
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, target).drop("payload")
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return decontamination.find_contamination(
        read(spark, source, "documents"), read(spark, source, "benchmark")
    )


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_report(read(spark, source, "documents"), tokenizer_file)


def build_packing_report(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents, and return the packed pieces with a checksum in place of their token ids."""
    pieces = packing.split_documents(
        docs, tokenizer_file or default_tokenizer_path(), end_id=PACKING_END_ID
    )
    checksums_df = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksums_df)


def build_packed_sequences(
    docs: DataFrame, tokenizer_file: str | None = None, *, pad_id: int = 0
) -> DataFrame:
    """Build the sequences described by `build_packing_report`, including their token ids."""
    pieces = packing.split_documents(
        docs, tokenizer_file or default_tokenizer_path(), end_id=PACKING_END_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces), pad_id=pad_id)


def stored_token_ids(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, then read them back and return each one's position and checksum."""
    docs = read(spark, source, "documents")
    target = target or new_scratch_folder(spark, "tokens")
    corpus = token_shards.write_token_shards(
        docs, target, tokenizer_file or default_tokenizer_path(), end_id=SHARD_END_ID
    )
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
