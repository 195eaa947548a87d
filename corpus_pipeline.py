"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the
directory containing the `documents`, `labels` and `benchmark` tables. The first four stages filter rows and
preserve all input columns, regardless of their names. The last reports the position of each document chunk.

Null and empty texts are never flagged as toxic or contaminated. They count as duplicates of each other, so
one is retained and packed as just the EOS token. Long texts are not truncated. Deduplication keeps one row
per group, breaking ties by smallest id with nulls last. Every stage accepts an empty table.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shardfold.llm.decontamination import drop_contaminated
from shardfold.llm.exact_dedup import drop_exact_duplicates
from shardfold.llm.queries import build_packed_sequences, build_packing_report, read
from shardfold.llm.simhash import drop_near_duplicates
from shardfold.llm.toxicity import drop_toxic, train_toxicity
from shardfold.session import build_session
from shardfold.sources import files
from shardfold.sources.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop documents scoring 0.7 or more."""
    return drop_toxic(
        docs,
        train_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")),
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the longest."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% or more of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the packing report."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared workspace."""
    return _apply(STAGES, spark, sf_dir)


def write_sequences(
    spark: SparkSession, sf_dir: str, target: str, tokenizer_file: str | None = None
) -> None:
    """Write the sequences reported by `run`, with their token ids, to a new Parquet table for training."""
    if files.exists(spark, target):
        raise FileExistsError(target)
    build_packed_sequences(
        _apply(STAGES[:-1], spark, sf_dir), tokenizer_file
    ).write.parquet(target)


def _apply(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--target", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--tokenizer-file", help="by default $TOKENIZER_DIR/byte_bpe_50k.json"
    )
    args = parser.parse_args(argv)
    write_sequences(build_session(), args.source, args.target, args.tokenizer_file)


if __name__ == "__main__":
    main()
