"""Dry runs of individual merge steps, for inspecting their output before running a full merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.json_text import concat_json_arrays
from shardfold.game import (
    FLEET_MERGE,
    KEY_OFFSET,
    LOOSE_FLEET_MERGE,
    PAIR_MERGE,
    POLICY,
    RENAME_NOTICE,
    ROBOT_PREFIX,
)
from shardfold.jobs.tables import read_table, read_tables
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators import (
    checks,
    combine,
    filters,
    guilds,
    keys,
    names,
    notices,
    orphans,
    pools,
)
from shardfold.plans.accounting import expected_counts
from shardfold.plans.engine import plan_merge
from shardfold.plans.rules import Reset
from shardfold.sources.database import FolderDatabase, unpack
from shardfold.sources.shards import PACKED, Fleet


def kept_counters(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the id counters that the merged server retains from the primary."""
    counters = filters.keep_primary(
        unpack(read_table(spark, source, PACKED), "sequence"), merge
    )
    return counters.select(
        F.col("payload").alias("counted_table"), F.col("id").alias("next_id")
    )


def emptied_tables(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return before and after row counts for the tables that the merge truncates."""
    fleet = Fleet({}, merge.select(read_table(spark, source, PACKED)))
    reset_tables = [
        name
        for name in fleet.names(merge.resolved(fleet.packed).shards)
        if POLICY.rule_for(name) == Reset()
    ]
    df = fleet.packed.filter(F.col(TABLE).isin(reset_tables)).select(TABLE)
    counts_before = df.withColumn("rows_before", F.lit(1))
    counts_after = filters.reset_table(df).withColumn("rows_after", F.lit(1))
    return combine.sum_by_key([TABLE], counts_before, counts_after)


def addressed_deliveries(
    spark: SparkSession, source: str, *, merge: Merge = LOOSE_FLEET_MERGE
) -> DataFrame:
    """Return deliveries with a non-blank recipient. The loose collation also treats space-only ids as blank."""
    deliveries = merge.select(read_table(spark, source, "letters_player"))
    return filters.drop_blank_keys(deliveries, "player_id", merge.collation)


def human_standings(
    spark: SparkSession, source: str, *, merge: Merge = LOOSE_FLEET_MERGE
) -> DataFrame:
    """Return the standings excluding bots. The loose collation also excludes ids starting with uppercase `R`."""
    standings = merge.select(read_table(spark, source, "title_fight"))
    return filters.drop_key_prefix(
        standings, "player_id", ROBOT_PREFIX, merge.collation
    )


def names_with_home_server(spark: SparkSession, source: str) -> DataFrame:
    """Return all players, suffixing the names of those moved by an earlier merge with their original server id."""
    players = read_table(spark, source, "player").select(
        SHARD, "id", "name", "server_id"
    )
    return names.suffix_where(
        players, "name", F.col("server_id"), F.col("server_id") != F.col(SHARD)
    )


def shifted_daily_tasks(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return all servers' daily tasks with the merge offset applied to their relation ids."""
    tasks = read_table(spark, source, "master_daily_target")
    merge = merge.resolved(tasks)
    return keys.offset_keys(merge.select(tasks), ["rid"], merge.offset(KEY_OFFSET))


def tagged_accounts(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the merging servers' accounts with `server_id` added to form their composite key."""
    return keys.tag_shard(
        merge.select(read_table(spark, source, "user_account")),
        "server_id",
        after="username",
    )


def clashing_guilds(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the guilds whose name exists on both sides of the merge."""
    return guilds.find_conflicts(
        _read_guilds(spark, source, merge), "name", collation=merge.collation
    )


def suffixed_guild_names(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the guilds with conflicting guild names suffixed and leader names unchanged."""
    return guilds.rename_both_sides(
        _read_guilds(spark, source, merge),
        "name",
        "owner_id",
        collation=merge.collation,
    )


def suffixed_leader_names(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the guilds with conflicting leader names suffixed and guild names unchanged."""
    guilds_df = _read_guilds(spark, source, merge)
    return guilds.rename_secondary_matches(
        guilds_df, "owner_name", merge.primary, collation=merge.collation
    )


def _read_guilds(spark: SparkSession, source: str, merge: Merge) -> DataFrame:
    return merge.select(read_table(spark, source, "tong")).select(
        SHARD, "id", "name", "owner_id", "owner_name"
    )


def newcomer_names(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return the names that absorbed players would get if all servers were merged into the primary in one step."""
    players = merge.select(read_table(spark, source, "player")).select(
        SHARD, "id", "name"
    )
    absorbed_players = players.filter(~merge.from_primary())
    return names.rename_duplicates(
        absorbed_players,
        players,
        "name",
        F.col(SHARD),
        collation=merge.collation,
        audit=None,
    )


def duplicate_usernames(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the usernames that are duplicated across the merging servers."""
    return checks.find_duplicate_values(
        merge.select(read_table(spark, source, "user_account")), ["username"]
    )


def owned_wealth(spark: SparkSession, source: str) -> DataFrame:
    """Return the wealth records whose player exists on the same server, dropping orphans."""
    wealth, players = read_tables(spark, source, ["wealth", "player"]).values()
    return orphans.drop_orphans(wealth, "player_id", players, "id")


def appended_wealth(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Union the merging servers' wealth records in the single-server schema, without resolving id collisions."""
    fleet = Fleet(read_tables(spark, source, ["wealth"]))
    return combine.append_rows(
        *(fleet.shard(shard).tables["wealth"] for shard in merge.shards)
    )


def renumbered_wealth_ids(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the new sequential id assigned to each wealth record of the merging servers."""
    return keys.rekey_sequential(
        merge.select(read_table(spark, source, "wealth")).select(SHARD, "id"), "id"
    )


def latest_wealth_records(spark: SparkSession, source: str) -> DataFrame:
    """Return each server's wealth record with the highest numeric id."""
    return pools.latest_row_per_shard(read_table(spark, source, "wealth"))


def reconciled_row_counts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Reconcile each packed table's merged row count against the count expected from its merge rule.

    The merged tables are written first, unless `target` already contains tables, in which case those are audited.
    """
    plan = plan_merge(
        spark, Fleet({}, read_table(spark, source, PACKED)), merge, POLICY
    )
    database = FolderDatabase.at_or_fresh(spark, target, "reconciled")
    if not database.names():
        plan.write(database)
    actual_counts = database.row_counts(set(plan.outputs) & set(database.names()))
    return checks.reconcile_counts(expected_counts(plan), actual_counts)


def fully_folded_pools(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return the primary's prize pools after merging in every other server's latest pool."""
    pools_df = read_table(spark, source, "money_tree_reward")
    return filters.keep_primary(pools.fold_latest(pools_df, merge), merge).drop(SHARD)


def spliced_winner_lists(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the concatenated winner list for each prize pool id that the primary shares with an absorbed server."""
    pools_df = merge.select(read_table(spark, source, "money_tree_reward"))
    primary_pools = filters.keep_primary(pools_df, merge).select(
        "id", F.col("info").alias("ours")
    )
    matched_pools = pools_df.filter(~merge.from_primary()).join(primary_pools, "id")
    return matched_pools.select(
        SHARD, "id", concat_json_arrays(F.col("ours"), F.col("info")).alias("info")
    )


def compensation_letters(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return the compensation letters that have at least one recipient, each with its `recipients` count."""
    deliveries = compensation_deliveries(spark, source, merge=merge)
    valid_deliveries = filters.drop_blank_keys(deliveries, "player_id", merge.collation)
    recipient_counts = valid_deliveries.groupBy(F.col("letter_id").alias("id")).agg(
        F.count("*").alias("recipients")
    )
    return notices.build_notices(recipient_counts, RENAME_NOTICE, merge.at)


def compensation_deliveries(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Return a delivery for the leader of each guild with a name conflict, before blank recipients are dropped."""
    conflicts = guilds.find_guild_conflicts(_read_guilds(spark, source, merge), merge)
    return notices.build_conflict_deliveries(
        conflicts, "owner_id", merge, RENAME_NOTICE
    )
