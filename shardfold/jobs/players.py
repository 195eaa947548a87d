"""Jobs that merge players and user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.game import FLEET_MERGE, LOOSE_PAIR_MERGE, PAIR_MERGE
from shardfold.jobs.tables import read_table, move_shard_column_first
from shardfold.merge import SHARD, TABLE, Merge, shard_position, distinct_shards
from shardfold.operators import names
from shardfold.operators.checks import require_unique
from shardfold.operators.keys import tag_shard
from shardfold.operators.names import RENAME
from shardfold.runtime import (
    has_small_inputs,
    require_unused_columns,
    unused_column_name,
    union_all,
)
from shardfold.sources.database import FolderDatabase
from shardfold.sources.workspace import new_scratch_folder, materialize


def merge_players(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge the servers' players and suffix the absorbed server's duplicate names.

    Writes and returns `player`. Also writes the `renamed_players` audit table.
    """
    players = read_table(spark, source, "player")
    audit_col = unused_column_name(RENAME, players)
    *earlier_steps, last_step = names.merge_players_by_step(
        players, merge, "name", "server_id", audit_col
    )
    # Both tables need the last step. Materializing it is cheaper than recomputing, unless it uses a broadcast join.
    merged = union_all(
        [
            *earlier_steps,
            (
                last_step
                if has_small_inputs(players)
                else materialize(last_step, "players")
            ),
        ]
    )
    tables = {
        "player": merged.drop(audit_col),
        "renamed_players": _select_renamed_rows(merged, audit_col),
    }
    return move_shard_column_first(
        FolderDatabase.at_or_fresh(spark, target, "players").write_all(tables)["player"]
    )


def renamed_players_audit(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Write an audit of the players a merge will rename, with old and new names and the old name's occurrence count."""
    players = read_table(spark, source, "player").select(
        SHARD, "id", "name", "server_id"
    )
    renames = _select_renamed_rows(names.merge_players(players, merge), RENAME)
    return FolderDatabase.at_or_fresh(spark, target, "audit").write(
        "renamed_players", renames
    )


def _select_renamed_rows(merged: DataFrame, audit_col: str) -> DataFrame:
    renamed = merged.filter(F.isnotnull(audit_col))
    return renamed.select(
        SHARD,
        "id",
        f"{audit_col}.old_name",
        F.col("name").alias("new_name"),
        f"{audit_col}.copies",
    )


def merge_players_collated(
    spark: SparkSession, source: str, *, merge: Merge = LOOSE_PAIR_MERGE
) -> DataFrame:
    """Return each player's post-merge name under a collation that ignores case, accents and trailing spaces."""
    merged = names.merge_players(
        read_table(spark, source, "player").select(SHARD, "id", "name", "server_id"),
        merge,
    )
    return merged.select(SHARD, "id", "name", F.isnotnull(RENAME).alias("renamed"))


def merge_many_players(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return each player's final name after merging all servers in sequence, and the server suffix applied, if any."""
    players = read_table(spark, source, "player").select(
        SHARD, "id", "name", "server_id"
    )
    merged = names.merge_players(players, merge)
    return merged.select(
        SHARD, "id", "name", F.col(RENAME)["suffix"].alias("renamed_for")
    )


def merge_wave_players(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Merge adjacent servers pairwise in a single job, with the first of each pair absorbing the second.

    Writes one database per surviving server, partitioned as `target_shard=<number>`. If the server count
    is odd, the last server is left unchanged.
    """
    players = read_table(spark, source, "player")
    require_unused_columns(players, "target_shard", TABLE)
    shards = distinct_shards(players)
    shard_array = F.lit(shards).cast("array<int>")
    position = shard_position(shards)
    target_shard, absorbed_shard = (
        F.get(shard_array, position - position % 2 + offset) for offset in (0, 1)
    )
    paired = players.withColumn("target_shard", target_shard)
    is_absorbed = F.coalesce(F.col("server_id") == absorbed_shard, F.lit(False))
    renamed = names.rename_duplicates(
        paired.filter(is_absorbed),
        paired,
        "name",
        absorbed_shard,
        within=["target_shard"],
        audit=None,
    )
    merged = (
        paired.filter(~is_absorbed)
        .unionByName(renamed)
        .withColumn(TABLE, F.lit("player"))
    )
    output_path = target or new_scratch_folder(spark, "wave")
    merged.write.partitionBy("target_shard", TABLE).parquet(output_path)
    return (
        spark.read.schema(merged.schema)
        .parquet(output_path)
        .select(SHARD, "id", "target_shard", "name")
    )


def rename_until_unique(spark: SparkSession, source: str) -> DataFrame:
    """Make player names unique across all servers, which a single suffixing pass does not guarantee."""
    return names.rename_until_unique(
        read_table(spark, source, "player").select(SHARD, "id", "name")
    )


def merge_accounts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Merge all accounts under the composite key (`username`, `server_id`) to keep duplicate usernames distinct."""
    accounts = tag_shard(
        read_table(spark, source, "user_account"), "server_id", after="username"
    ).drop(SHARD)
    require_unique(accounts, ["username", "server_id"])
    return FolderDatabase.at_or_fresh(spark, target, "accounts").write(
        "user_account", accounts
    )
