"""Jobs that merge guilds, which are stored in the `tong` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.game import FLEET_MERGE, PAIR_MERGE
from shardfold.jobs.tables import read_table, read_tables, move_shard_column_first
from shardfold.merge import SHARD, Merge
from shardfold.operators import guilds
from shardfold.operators.guilds import GuildRenaming
from shardfold.operators.lookup import Lookup, attach
from shardfold.operators.names import RENAME, merge_players
from shardfold.sources.database import FolderDatabase


def merge_guilds(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge guilds, suffixing conflicting names on both sides and conflicting leader names on the absorbed side."""
    merged_df = guilds.merge_guilds(read_table(spark, source, "tong"), merge)
    return move_shard_column_first(
        FolderDatabase.at_or_fresh(spark, target, "guilds").write("tong", merged_df)
    )


def merge_many_guilds(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return each guild's final name and leader name after merging all servers sequentially."""
    guilds_df = read_table(spark, source, "tong").select(
        SHARD, "id", "name", "owner_id", "owner_name"
    )
    return guilds.merge_guilds(guilds_df, merge)


def merge_many_guilds_keep_primary(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return each guild's final name, allowing only the first merge step to rename guilds on the primary shard."""
    guilds_df = read_table(spark, source, "tong").select(
        SHARD, "id", "name", "owner_id"
    )
    return guilds.merge_guilds(
        guilds_df, merge, GuildRenaming(leader=None, suffix_primary_once=True)
    ).drop("owner_id")


def rename_guilds_by_name(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Merge all servers' guilds in one pass, suffixing only those whose name also exists on another server."""
    guilds_df = merge.select(read_table(spark, source, "tong"))
    return move_shard_column_first(
        guilds.rename_both_sides(
            guilds_df, "name", owner=None, collation=merge.collation
        )
    )


def guild_name_conflicts(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """List guilds whose name also exists on another server, with their leader and number of conflicting guilds."""
    guilds_df = merge.select(read_table(spark, source, "tong")).select(
        SHARD, "id", "name", "owner_id"
    )
    return guilds.count_conflicts(
        guilds_df, "name", collation=merge.collation
    ).withColumnRenamed("rivals", "rival_guilds")


def leader_name_mismatches(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Find guilds whose denormalized leader name will differ from the player's name after a merge.

    The two columns follow different rename rules. `cause` is `stale` for a pre-existing mismatch, otherwise `merge`.
    """
    tables = read_tables(spark, source, ["tong", "player"])
    guilds_df = tables["tong"].select(
        SHARD,
        "id",
        "owner_id",
        "owner_name",
        F.col("owner_name").alias("old_owner_name"),
    )
    merged_df = guilds.merge_guilds(guilds_df, merge, GuildRenaming(name=None))
    players_df = merge_players(
        tables["player"].select(SHARD, "id", "name", "server_id"), merge
    ).select(
        SHARD,
        "id",
        F.col("name").alias("player_name"),
        F.coalesce(F.col(RENAME)["old_name"], "name").alias("old_player_name"),
        F.lit(True).alias("has_leader"),
    )
    joined_df = attach(merged_df, Lookup(players_df, {SHARD: SHARD, "id": "owner_id"}))
    cause = F.when(
        F.col("old_owner_name").eqNullSafe(F.col("old_player_name")), "merge"
    ).otherwise("stale")
    mismatched_df = joined_df.filter(
        "has_leader AND owner_name IS DISTINCT FROM player_name"
    )
    return mismatched_df.select(
        SHARD, "id", "owner_id", "owner_name", "player_name", cause.alias("cause")
    )


def align_leader_names(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Write the merged guilds with leader names synced to the final player names, and return the leaders.

    A guild whose leader no longer exists keeps the leader name assigned by `merge_guilds`.
    """
    tables = read_tables(spark, source, ["tong", "player"])
    players_df = merge_players(
        tables["player"].select(SHARD, "id", "name", "server_id"), merge
    )
    synced_df = guilds.sync_leader_names(
        guilds.merge_guilds(tables["tong"], merge), players_df
    )
    written_df = FolderDatabase.at_or_fresh(spark, target, "guilds").write(
        "tong", synced_df
    )
    return written_df.select(SHARD, "id", "owner_id", "owner_name")
