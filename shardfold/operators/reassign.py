"""Reassign only the ids that collide with an earlier shard's, and update all references to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.numbers import shift_key
from shardfold.merge import SHARD, Merge
from shardfold.operators.keys import OLD_ID
from shardfold.operators.lookup import Lookup, attach
from shardfold.operators.numbering import number_rows
from shardfold.runtime import union_all

NEW_ID = "new_id"


def allocate_new_ids(
    df: DataFrame,
    key_col: str,
    merge: Merge,
    reference_dfs: Sequence[DataFrame] = (),
    reserved_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the `shard`, `old_id` and `new_id` of each row that needs a new key. Keys must be unique per shard.

    On a collision, the first shard in merge order keeps the key. Keys in `reserved_ids` are always reassigned.
    New keys count up from the largest id in use, ordered by shard and old key, and have the key column's type.
    Ids in the single-column `reference_dfs` also count as in use: a row that reused a deleted row's key
    would inherit its dangling references.
    """
    keys_df = merge.select(df).select(SHARD, F.col(key_col).alias(OLD_ID))
    numeric_id = F.col(OLD_ID).try_cast("bigint")
    id_window = Window.partitionBy(OLD_ID).orderBy(merge.resolved(df).step())
    conflicts_df = keys_df.withColumn(
        "_loses", (F.row_number().over(id_window) > 1) | numeric_id.isin(*reserved_ids)
    ).filter("_loses")
    numbered_df = number_rows(
        conflicts_df, ["_loses"], [F.col(SHARD), F.col(OLD_ID)], "_position"
    )
    used_ids_df = union_all(
        ids_df.toDF(OLD_ID).select(numeric_id.alias(OLD_ID))
        for ids_df in (keys_df.select(OLD_ID), *reference_dfs)
    )
    max_id = max([used_ids_df.agg(F.max(OLD_ID)).first()[0] or 0, *reserved_ids])
    new_id = shift_key(F.col("_position"), F.lit(max_id), df.schema[key_col].dataType)
    return numbered_df.select(SHARD, OLD_ID, new_id.alias(NEW_ID))


def remap_ids(df: DataFrame, id_mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Remap the ids in each named column per shard, using that column's mapping from `allocate_new_ids`."""

    def build_lookup(column: str) -> Lookup:
        # Grouping tells Spark that old ids are unique, so it can prune the join when only other columns are read.
        # Each old id's map has at most one entry per shard.
        new_id_by_shard = F.map_from_entries(F.collect_list(F.struct(SHARD, NEW_ID)))
        return Lookup(
            id_mappings[column]
            .groupBy(OLD_ID)
            .agg(new_id_by_shard.alias(f"_new_{column}")),
            {OLD_ID: column},
        )

    remapped_cols = {
        column: F.coalesce(F.try_element_at(f"_new_{column}", SHARD), column)
        for column in id_mappings
    }
    return (
        attach(df, *map(build_lookup, id_mappings))
        .withColumns(remapped_cols)
        .select(*df.columns)
    )


def parse_id_list(column: str) -> Column:
    """Split a comma-separated list of ids into an array."""
    return F.split(column, ",", -1)


def remap_id_list(
    df: DataFrame, key_cols: Sequence[str], column: str, id_mapping_df: DataFrame
) -> DataFrame:
    """Remap a column of comma-separated ids, like `remap_ids`. `key_cols` identifies a row within its shard."""
    ids = parse_id_list(column)
    references_df = df.select(
        SHARD, *key_cols, F.explode(F.array_distinct(ids)).alias(OLD_ID)
    )
    matched_df = attach(
        references_df, Lookup(id_mapping_df, {SHARD: SHARD, OLD_ID: OLD_ID})
    ).filter(F.isnotnull(NEW_ID))
    # The size of each row's map is bounded by the length of its id list.
    id_map = F.map_from_entries(F.collect_list(F.struct(OLD_ID, NEW_ID)))
    changes_df = matched_df.groupBy(SHARD, *key_cols).agg(id_map.alias("_changes"))
    remapped_ids = F.transform(
        ids, lambda old_id: F.coalesce(F.try_element_at("_changes", old_id), old_id)
    )
    joined_df = df.join(changes_df, [SHARD, *key_cols], "left")
    return joined_df.withColumn(column, F.array_join(remapped_ids, ",")).select(
        *df.columns
    )
