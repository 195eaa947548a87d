"""Document schema conventions and shared helpers for deduplication.

A document has an integer `doc_id` and a `text`. Operators read only these two columns, so other columns
may have any name. Null text is treated as an empty string. IDs may be null or duplicated: each row is a
separate document, and null IDs sort last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import has_small_inputs, unused_column_name
from shardfold.sources.workspace import materialize

# Maximum size of a broadcast Bloom filter in 64-bit words. Saturation only sends more rows to the exact join.
FILTER_WORDS = 2**19

_KEYS_PER_WORD = 4


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Return a 16-byte hash of the ID and text, used to join deduplication results back to their rows."""
    content = F.concat(
        F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit("")),
        F.lit(":"),
        sanitize_text(),
    )
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def mark_canonical_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to a DataFrame with `doc_id` and `row_key` columns.

    Exactly one row per group is marked as kept: the first in ascending order of `order_by`, then ID. Groups
    are partially aggregated before the shuffle and the join back is salted, so any amount of skew is handled.
    """
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()), "members")
    sort_key = F.struct(*order_by, F.isnull("doc_id"), "doc_id", "row_key", "row")
    groups = df.groupBy(*group_cols).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    canonical_rows = groups.select(
        *group_cols,
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.col("first.row").alias("keep_row"),
    )
    joined = attach(
        df, Lookup(canonical_rows, {column: column for column in group_cols})
    )
    return joined.withColumn("kept", F.col("row") == F.col("keep_row")).drop(
        "row", "keep_row"
    )


def filter_canonical_rows(docs: DataFrame, marked_rows: DataFrame) -> DataFrame:
    """Return the rows kept by `mark_canonical_rows`, with all columns. Ties on ID and text are broken arbitrarily.

    `marked_rows` has one row per document. If few rows are dropped and no row key repeats, their keys are broadcast.
    Otherwise a size-bounded Bloom filter selects the potentially affected rows, and only their texts are shuffled.
    Those rows are deduplicated only if a row key repeats, which also removes hot keys from the join.
    """
    key_stats = marked_rows.groupBy("doc_id", "row_key").agg(
        F.bool_or("kept").alias("stays"), (F.count("*") > 1).alias("repeats")
    )
    affected = materialize(key_stats.filter("repeats OR NOT stays"), "affected")
    affected_count, has_duplicate_keys = affected.agg(
        F.count("*"), F.bool_or("repeats")
    ).first()
    key_col = unused_column_name("row_key", docs)
    keys_to_drop = affected.filter("NOT stays").select(F.col("row_key").alias(key_col))

    def deduplicate(df: DataFrame) -> DataFrame:
        keyed = df.withColumn(key_col, row_key())
        return (
            (keyed.dropDuplicates([key_col]) if has_duplicate_keys else keyed)
            .join(keys_to_drop, key_col, "left_anti")
            .drop(key_col)
        )

    if has_small_inputs(affected) and not has_duplicate_keys:
        return deduplicate(docs)
    candidates, unaffected = _split_by_ids(docs, affected, affected_count)
    return unaffected.union(deduplicate(candidates))


def _split_by_ids(
    docs: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    return split_by_digest(docs, keys, count, "xxhash64(CAST(doc_id AS bigint))")


def split_by_digest(
    docs: DataFrame, keys: DataFrame, count: int, digest: str
) -> tuple[DataFrame, DataFrame]:
    """Split `docs`, without shuffling it, into rows whose digest may be among the `count` keys and all other rows.

    `digest` is a SQL expression for a 64-bit row hash, valid on both DataFrames. Uses a blocked Bloom filter:
    the high 40 bits of a digest select a word, and the low 24 bits select four bits within it.
    """
    num_words = min(FILTER_WORDS, count // _KEYS_PER_WORD + 1)
    word_index = F.expr(f"shiftrightunsigned({digest}, 24) % {num_words}")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    word_col = unused_column_name("word", docs)
    bits_col = unused_column_name("bits", docs)
    bloom = materialize(
        keys.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        ),
        "filter",
    )
    probed = docs.join(F.broadcast(bloom), word_index == F.col(word_col), "left")
    may_match = F.col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
        ~may_match
    ).drop(word_col, bits_col)
