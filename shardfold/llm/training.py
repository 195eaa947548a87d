"""Holdout split and stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.llm.corpus import select_id_and_text
from shardfold.runtime import union_all

# Score assigned to every text when the training data does not contain both classes.
NEUTRAL_SCORE = 0.5


def held_out() -> Column:
    """Return a predicate selecting the third of doc ids held out for testing. Null ids are unlabelled and excluded."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample up to `per_class` documents for each of labels 0 and 1, excluding the holdout set.

    Returns doc_id, text, label and a weight that restores the original class proportions. Documents
    are sampled by the hash of their id. Labels other than 0 and 1 are ignored. If an id has multiple
    labels or texts, the maximum label and the lexicographically smallest text are used.
    """
    texts_df = select_id_and_text(docs)
    typed_labels_df = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    train_labels_df = (
        typed_labels_df.filter(F.col("label").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels_df = train_labels_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    class_counts = dict(matched_labels_df.groupBy("label").count().collect())
    sampled_labels_df = union_all(
        matched_labels_df.filter(F.col("label") == class_label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        .withColumn(
            "weight", F.lit(max(1.0, class_counts.get(class_label, 0) / per_class))
        )
        for class_label in (0, 1)
    )
    sample_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
    return sample_df.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
