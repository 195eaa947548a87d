"""Filters that exclude rows from a merge. As with a SQL `DELETE`, key predicates never remove null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.functions.text import has_prefix, is_blank
from shardfold.merge import Merge


def keep_primary(df: DataFrame, merge: Merge) -> DataFrame:
    """Keep only the primary shard's rows. The filter is pushed down, so other shards' files are skipped."""
    return df.filter(merge.from_primary())


def reset_table(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema, without reading any data."""
    return df.limit(0)


def drop_blank_keys(
    df: DataFrame, key_col: str, collation: Collation = Collation.EXACT
) -> DataFrame:
    """Remove the rows whose key is an empty string."""
    return df.filter(~is_blank(key_col, collation))


def drop_key_prefix(
    df: DataFrame, key_col: str, prefix: str, collation: Collation = Collation.EXACT
) -> DataFrame:
    """Remove the rows whose key starts with `prefix`, such as bot accounts."""
    return df.filter(~has_prefix(key_col, prefix, collation))


def keep_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by`. Nulls sort lowest; other columns break ties."""
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_newest")
    )
    return latest_df.select(*key_cols, "_newest.*").select(*df.columns)
