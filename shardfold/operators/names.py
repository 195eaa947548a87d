"""Disambiguate duplicate names by appending a shard suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.functions.text import append_suffix
from shardfold.merge import SHARD, Merge, shard_position
from shardfold.operators.checks import COPIES, find_duplicate_values
from shardfold.operators.lookup import Lookup, attach
from shardfold.operators.numbering import number_rows
from shardfold.runtime import require_unused_columns, unused_column_name, union_all
from shardfold.sources.workspace import new_scratch_folder, materialize

# Default name of the audit column, which is null for rows that were not renamed.
RENAME = "rename"
_RENAME_TYPE = f"struct<old_name: string, {COPIES}: bigint, suffix: int>"


def suffix_where(
    df: DataFrame, column: str, suffix: Column, condition: Column
) -> DataFrame:
    """Append `_<suffix>` to a column in the rows that meet the condition."""
    return df.withColumn(
        column,
        F.when(condition, append_suffix(column, suffix)).otherwise(F.col(column)),
    )


def rename_duplicates(
    candidates_df: DataFrame,
    all_df: DataFrame,
    name: str,
    suffix: Column,
    within: Sequence[str] = (),
    collation: Collation = Collation.EXACT,
    audit: str | None = RENAME,
) -> DataFrame:
    """Suffix the candidates whose name occurs more than once in `all_df`, which must include them.

    Names are duplicates only if the `within` columns also match. `all_df` is only used for counting, so
    full rows are shuffled only for the candidates. The audit trail is stored in the new column `audit`.
    """
    keys = [*within, name]
    count_col = unused_column_name("_copies", candidates_df)
    dupes_df = find_duplicate_values(
        collation.select_keys(all_df, *keys), keys
    ).withColumnRenamed(COPIES, count_col)
    joined_df = attach(
        candidates_df, Lookup(dupes_df, dict(zip(keys, keys)), collation)
    )
    audited_df = _with_audit_column(
        joined_df,
        audit,
        F.when(F.isnotnull(count_col), F.struct(name, count_col, suffix)),
    )
    return suffix_where(audited_df, name, suffix, F.isnotnull(count_col)).drop(
        count_col
    )


def _with_audit_column(
    df: DataFrame, audit: str | None, audit_value: Column
) -> DataFrame:
    if audit is None:
        return df
    require_unused_columns(df, audit)
    return df.withColumn(audit, audit_value.cast(_RENAME_TYPE))


def merge_players(
    df: DataFrame,
    merge: Merge,
    name: str = "name",
    home_col: str = "server_id",
    audit: str | None = RENAME,
) -> DataFrame:
    """Merge the shards in order, suffixing the duplicate names of the incoming server's players at each step.

    A player's home server comes from `home_col`, not from the shard the row was stored in. Later
    steps see the names produced by earlier ones. A row is a candidate in at most one step, so it is
    joined and written once regardless of the number of shards.
    """
    return union_all(merge_players_by_step(df, merge, name, home_col, audit))


def merge_players_by_step(
    df: DataFrame, merge: Merge, name: str, home_col: str, audit: str | None
) -> list[DataFrame]:
    """Return the non-candidate rows, then each step's candidates. All steps but the last are materialized."""
    merge = merge.resolved(df)
    players_df = merge.select(df)
    rename_step = _rename_step(merge, home_col)
    scratch_paths, processed_dfs = [], []
    for step, shard in merge.steps:
        step_df = players_df.filter(merge.arrived_by(step))
        unprocessed_df = (
            step_df.filter(~rename_step.between(1, step - 1))
            if processed_dfs
            else step_df
        )
        names_df = union_all(
            part.select(name) for part in (unprocessed_df, *processed_dfs)
        )
        candidates_df = step_df.filter(F.col(home_col) == shard)
        renamed_df = rename_duplicates(
            candidates_df,
            names_df,
            name,
            F.lit(shard),
            collation=merge.collation,
            audit=audit,
        )
        if step < len(merge.steps):
            scratch_paths.append(new_scratch_folder(df.sparkSession, "players"))
            renamed_df.write.parquet(scratch_paths[-1])
            processed_dfs = [
                df.sparkSession.read.schema(renamed_df.schema).parquet(*scratch_paths)
            ]
        else:
            processed_dfs.append(renamed_df)
    return [
        _with_audit_column(players_df.filter(rename_step == 0), audit, F.lit(None)),
        *processed_dfs,
    ]


def _rename_step(merge: Merge, home_col: str) -> Column:
    """Return the step that merges a row's home server, if the row's shard is merged by then; otherwise 0."""
    home_step = shard_position(merge.shards, home_col)
    return F.when(home_step >= merge.step(), home_step).otherwise(0)


def rename_until_unique(
    df: DataFrame, key: str = "id", name: str = "name"
) -> DataFrame:
    """Suffix names until all are unique, recording each row's rename count in `renames`.

    The row with the fewest renames keeps a name, with ties broken by lowest shard and key. The others are
    suffixed with their shard number and, after the first in each shard, their position among those renamed.
    """
    require_unused_columns(df, "renames", "_final")
    names_df = df.select(
        SHARD, F.col(key).alias("key"), F.col(name).alias("name")
    ).filter("name IS NOT NULL")
    passes = [
        materialize(
            _apply_rename_suffix(_find_initial_duplicates(names_df), 1), "renames"
        )
    ]
    while not passes[-1].isEmpty():
        used_names_df = union_all(
            previous_df.select("name") for previous_df in (names_df, *passes[:-1])
        )
        passes.append(
            materialize(
                _apply_rename_suffix(
                    _find_remaining_duplicates(passes[-1], used_names_df),
                    len(passes) + 1,
                ),
                "renames",
            )
        )
    final_df = (
        union_all(passes)
        .groupBy(SHARD, "key")
        .agg(F.max(F.struct("renames", "name")).alias("_final"))
    )
    joined_df = df.join(final_df.withColumnRenamed("key", key), [SHARD, key], "left")
    updates = {
        name: F.coalesce("_final.name", name),
        "renames": F.coalesce("_final.renames", F.lit(0)),
    }
    return joined_df.withColumns(updates).select(*df.columns, "renames")


def _find_initial_duplicates(names_df: DataFrame) -> DataFrame:
    """Return all but the first row for each name. At this stage, the number of rows per name is unbounded."""
    dupes_df = find_duplicate_values(
        names_df, ["name"], F.min(SHARD).alias("winning_shard")
    )
    conflicts_df = attach(
        names_df, Lookup(dupes_df.drop(COPIES), {"name": "name"})
    ).filter("winning_shard IS NOT NULL")
    numbered_df = number_rows(conflicts_df, ["name", SHARD], [F.col("key")], "position")
    position_offset = (F.col(SHARD) == F.col("winning_shard")).cast("int")
    return numbered_df.withColumn(
        "position", F.col("position") - position_offset
    ).filter("position > 0")


def _find_remaining_duplicates(
    renamed_df: DataFrame, used_names_df: DataFrame
) -> DataFrame:
    """Return the rows from the latest pass that must be renamed again.

    A previously used name stays with a row that has fewer renames, so only `renamed_df` needs checking. A new
    name splits into old name, shard and position in at most two ways, so the window partitions are tiny.
    """
    matches_df = (
        used_names_df.distinct()
        .join(renamed_df, "name", "left_semi")
        .withColumn("occupied", F.lit(True))
    )
    row_num = F.row_number().over(Window.partitionBy("name").orderBy(SHARD, "key"))
    dupes_df = (
        renamed_df.join(matches_df, "name", "left")
        .withColumn("in_line", row_num)
        .filter("occupied OR in_line > 1")
    )
    return dupes_df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("name", SHARD).orderBy("key")),
    )


def _apply_rename_suffix(dupes_df: DataFrame, rename_count: int) -> DataFrame:
    new_name = append_suffix(
        append_suffix("name", F.col(SHARD)),
        F.when(F.col("position") > 1, F.col("position")),
    )
    return dupes_df.select(
        SHARD, "key", new_name.alias("name"), F.lit(rename_count).alias("renames")
    )
