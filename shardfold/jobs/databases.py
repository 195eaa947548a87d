"""Jobs that merge entire databases into a new location."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.game import CHECKED_KEYS, FLEET_MERGE, KEYS, PAIR_MERGE, POLICY
from shardfold.jobs.tables import to_packed_layout, open_minor_tables, read_tables
from shardfold.merge import SHARD, STEP, TABLE, Merge
from shardfold.operators.checks import key_conflicts
from shardfold.operators.combine import align_to_schema
from shardfold.plans.accounting import write_and_report
from shardfold.plans.dry_run import count_change_types
from shardfold.plans.engine import plan_merge
from shardfold.plans.policy import Policy, read_policy
from shardfold.plans.repairs import Renumber, TagShard
from shardfold.plans.rules import Skip
from shardfold.runtime import literal_table, union_all
from shardfold.sources import files
from shardfold.sources.database import FolderDatabase
from shardfold.sources.shards import Fleet, open_fleet
from shardfold.sources.workspace import save

TRADE_AND_ARENA_POLICY = (
    f"file:{Path(__file__).parent / 'policies' / 'trade_and_arena.json'}"
)
LOGINS_AND_GOLD_POLICY = (
    f"file:{Path(__file__).parent / 'policies' / 'logins_and_gold.json'}"
)


def merge_shards(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
    policy_file: str | None = None,
) -> DataFrame:
    """Merge one server's database with another's and report each table's rule and row counts.

    `source` contains tables unioned across shards or one database per shard. Tables are discovered at runtime.
    """
    if len(merge.steps) != 1:
        raise ValueError(
            "merge_shards absorbs exactly one shard; merge_many_shards absorbs any number"
        )
    plan = plan_merge(
        spark,
        open_fleet(spark, source, merge.shards),
        merge,
        choose_policy(spark, policy_file),
    )
    report_df = write_and_report(
        plan, FolderDatabase.at_or_fresh(spark, target, "merged")
    )
    return report_df.drop(STEP, "absorbed_shard")


def merge_many_shards(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
    policy_file: str | None = None,
) -> DataFrame:
    """Merge multiple servers sequentially and report row counts per table and step.

    Equivalent to repeated pairwise merges, but each table is written only once. Remaining key
    collisions are written to `key_conflicts` under the target directory.
    """
    fleet, merge = open_servers(spark, source, merge)
    plan = plan_merge(spark, fleet, merge, choose_policy(spark, policy_file))
    database = FolderDatabase.at_or_fresh(spark, target, "merged")
    report_df = write_and_report(plan, database)
    if keys := {name: key for name, key in KEYS.items() if name in plan.outputs}:
        merged_tables = read_tables(spark, database.location, keys)
        save(
            key_conflicts(merged_tables, keys, merge),
            f"{database.location}/key_conflicts",
        )
    return report_df.filter(F.col("rule_name") != Skip.label).drop("rule_name")


def merge_dry_run(
    spark: SparkSession,
    source: str,
    *,
    merge: Merge = PAIR_MERGE,
    policy_file: str | None = None,
) -> DataFrame:
    """Count the rows a merge would leave unchanged, update, delete and insert, per table and server."""
    fleet, merge = open_servers(spark, source, merge)
    return count_change_types(
        plan_merge(spark, fleet, merge, choose_policy(spark, policy_file))
    )


def merge_minor_tables(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge all minor tables using the game's policy, write each with its own schema, and return their union.

    Packed tables share one scan. Tables missing from the primary shard are skipped and listed in the
    target's `skipped_tables.json`.
    """
    return _merge_minor_tables(spark, source, target, merge, POLICY)


def merge_by_policy_file(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
    policy_file: str = TRADE_AND_ARENA_POLICY,
) -> DataFrame:
    """Merge only the minor tables listed in a policy file, using its rules instead of the game's policy."""
    return _merge_minor_tables(
        spark, source, target, merge, read_policy(spark, policy_file)
    )


def prepare_shards_by_policy(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
    policy_file: str = LOGINS_AND_GOLD_POLICY,
) -> DataFrame:
    """Repair and merge the tables listed in a policy file, returning each written row's key and repair columns.

    The policy refers to the login table by its server-side name, `user`. `old_id` is the key's value before
    renumbering, if the policy retains it, and `server_id` is the shard tag.
    """
    fleet = open_fleet(spark, source, merge.absorbed and merge.shards).renaming(
        {"user_account": "user"}
    )
    merge = merge.resolved(union_all(df.select(SHARD) for df in fleet.stored.values()))
    plan = plan_merge(spark, fleet, merge, read_policy(spark, policy_file))
    database = FolderDatabase.at_or_fresh(spark, target, "prepared")
    plan.write(database)

    def build_table_report(name: str) -> DataFrame:
        column_map = {
            "row_key": CHECKED_KEYS.get(name, [None])[0],
            "old_id": None,
            "server_id": None,
        }
        for repair in plan.repairs.get(name, ()):
            if isinstance(repair, Renumber):
                column_map |= {"row_key": repair.key, "old_id": repair.keep_old_as}
            elif isinstance(repair, TagShard):
                column_map |= {"row_key": repair.after, "server_id": repair.column}
        select_exprs = (
            (F.col(column) if column else F.lit(None)).alias(alias)
            for alias, column in column_map.items()
        )
        report_df = database.read(name).select(
            F.lit(name).alias(TABLE), SHARD, *select_exprs
        )
        return report_df.select(align_to_schema(report_df.columns, empty_df.schema))

    empty_df = literal_table(
        spark,
        [],
        f"{TABLE} string, {SHARD} int, row_key string, old_id string, server_id int",
    )
    return union_all([empty_df, *map(build_table_report, plan.outputs)])


def open_servers(spark: SparkSession, source: str, merge: Merge) -> tuple[Fleet, Merge]:
    """Return the source tables and the resolved merge, inferring absorbed shards from `player` if unspecified."""
    if merge.absorbed is not None:
        return open_fleet(spark, source, merge.shards), merge
    fleet = open_fleet(spark, source)
    return fleet, merge.resolved(fleet.table("player"))


def choose_policy(
    spark: SparkSession, policy_file: str | None, default: Policy = POLICY
) -> Policy:
    """Load the policy from `policy_file`, or return `default` if no file is given."""
    return default if policy_file is None else read_policy(spark, policy_file)


def _merge_minor_tables(
    spark: SparkSession, source: str, target: str | None, merge: Merge, policy: Policy
) -> DataFrame:
    fleet = open_minor_tables(spark, source)
    plan = plan_merge(
        spark, fleet, merge.resolved(to_packed_layout(spark, fleet)), policy
    )
    database = FolderDatabase.at_or_fresh(spark, target, "merged")
    plan.write(database)
    if plan.skipped:
        files.create_text(
            spark, f"{database.location}/skipped_tables.json", json.dumps(plan.skipped)
        )
    separate_tables = {
        name: database.read(name)
        for name in plan.outputs
        if name in plan.separate_tables
    }
    packed_df = (
        None
        if fleet.packed is None
        else database.read_packed(
            set(plan.outputs) - separate_tables.keys(), fleet.packed
        )
    )
    merged_df = to_packed_layout(spark, Fleet(separate_tables, packed_df))
    return merged_df.select(TABLE, SHARD, *merged_df.drop(TABLE, SHARD).columns)
