"""Merge deployment jobs: publishing, rejecting conflicts, resuming, updating in place and rolling back."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.game import (
    CHECKED_KEYS,
    FLEET_MERGE,
    KEYS,
    PAIR_MERGE,
    POLICY,
    PREPARED_POLICY,
    WEALTH_KEY_REPAIRS,
    LOGIN_SHARD_TAG_REPAIRS,
)
from shardfold.jobs.databases import choose_policy, open_servers
from shardfold.jobs.repairs import (
    repair_keys,
    build_collision_free_policy,
    ensure_unique_names,
)
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.changes import AFTER, BEFORE, change_kind
from shardfold.operators.checks import count_rows
from shardfold.operators.combine import sum_by_key
from shardfold.operators.filters import keep_primary
from shardfold.plans.accounting import expected_counts, rule_effects
from shardfold.plans.change_logs import apply_logs, primary_changes, restore, undo_log
from shardfold.plans.engine import MergePlan, plan_merge
from shardfold.plans.publish import publish_merge, stage_and_publish
from shardfold.plans.resume import ResumableMerge
from shardfold.runtime import map_concurrently, run_concurrently, union_all
from shardfold.sources.database import ROW_COUNT, FolderDatabase
from shardfold.sources.releases import LiveDatabase
from shardfold.sources.shards import Fleet, Shard, open_fleet, write_shard
from shardfold.sources.workspace import new_scratch_folder, materialize


def prepare_merge_publish(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
    policy_file: str | None = None,
) -> DataFrame:
    """Run the full runbook: repair each server, merge into staging, and publish only if validation passes.

    The default repairs drop orphan wardrobes, rekey gold records and tag logins with their server.
    A policy file specifies its own repairs.
    """
    policy = choose_policy(spark, policy_file, PREPARED_POLICY)
    plan = plan_merge(spark, open_fleet(spark, source, merge.shards), merge, policy)
    keys = plan.unique_keys(CHECKED_KEYS)
    report_df = publish_merge(
        LiveDatabase.at_or_fresh(spark, target, "live"), plan, keys
    )
    return report_df.filter(F.col(TABLE).isin(list(keys)))


def repair_and_publish(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Merge any number of servers into a validated live database, and reconcile the row counts.

    Unlike `prepare_merge_publish`, which uses fixed offsets and ids, this derives them from the data, quarantines
    rows that can't be merged, and makes names unique; see `repair_keys`, `build_collision_free_policy` and
    `ensure_unique_names`. Nothing is published unless each table's source and generated rows add up to its
    quarantined, removed and staged rows. The release notes record the `id_maps` and `quarantine` locations.
    """
    fleet, merge = open_servers(spark, source, merge)
    live_db = LiveDatabase.at_or_fresh(spark, target, "live")
    mapping_db = live_db.staging()
    quarantine_db = live_db.staging()
    (repaired, quarantined), policy = run_concurrently(
        spark,
        lambda: repair_keys(fleet, merge, mapping_db, quarantine_db),
        lambda: build_collision_free_policy(fleet, merge),
    )
    plan = ensure_unique_names(
        plan_merge(
            spark,
            repaired,
            merge,
            policy.repairing(LOGIN_SHARD_TAG_REPAIRS | WEALTH_KEY_REPAIRS),
        )
    )

    def build_unit_counts(tables: Fleet, metric: str) -> list[DataFrame]:
        return [
            merge.select(df).select(TABLE, F.lit(1).alias(metric))
            for df in tables.labelled()
        ]

    count_dfs = (
        *build_unit_counts(fleet, "source_rows"),
        *build_unit_counts(quarantined, "quarantined_rows"),
        rule_effects(plan),
    )
    reconciliation_df = materialize(sum_by_key([TABLE], *count_dfs), "ledger")
    expected_row_count = F.expr(
        "source_rows + generated_rows - quarantined_rows - removed_rows"
    ).alias(ROW_COUNT)
    notes = {"id_maps": mapping_db.location, "quarantine": quarantine_db.location}
    report_df = publish_merge(
        live_db,
        plan,
        plan.unique_keys(CHECKED_KEYS),
        reconciliation_df.select(TABLE, expected_row_count),
        **notes,
    )
    return reconciliation_df.join(report_df, TABLE)


def publish_mentor_tables(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Stage the merged mentor relations and tasks, and publish them together if the count and key checks pass."""
    plan = _build_merge_plan(
        spark, source, merge, ["master_relation", "master_daily_target"]
    )
    merged_tables = {name: plan.merged(name) for name in plan.outputs}
    keys = {name: KEYS[name] for name in plan.outputs if name in KEYS}
    live_db = LiveDatabase.at_or_fresh(spark, target, "live")
    return stage_and_publish(
        live_db, merged_tables, expected_counts(plan), keys, merge.collation
    )


def refuse_conflicting_merge(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Try to publish tables without their required repairs. If keys collide, the live tables are left unchanged."""
    plan = _build_merge_plan(
        spark, source, merge, ["wealth", "user_account", "player_fashion"]
    )
    live_db = _init_live_database(spark, target, plan)
    report_df = publish_merge(
        live_db, plan, {name: KEYS[name] for name in plan.outputs}
    )
    release = live_db.current()
    live_counts_df = count_rows({name: release.read(name) for name in plan.outputs})
    return report_df.join(
        live_counts_df.withColumnRenamed(ROW_COUNT, "live_rows"), TABLE
    )


def resumable_merge(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
    policy_file: str | None = None,
) -> DataFrame:
    """Run `prepare_merge_publish` with a journal, and report on every table. Rerun it to resume after a failure.

    A later run on the same target reuses the first run's source, shards, policy and merge time.
    """
    run = ResumableMerge(spark, target or new_scratch_folder(spark, "live"))
    if not run.has_begun():
        run.begin(
            source,
            merge,
            choose_policy(spark, policy_file, PREPARED_POLICY),
            CHECKED_KEYS,
        )
    return run.report()


def merge_resume_after_stop(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
    stop_after: int = 3,
) -> DataFrame:
    """Simulate a restart: stop a merge after `stop_after` steps, resume it from its journal, and list the rows.

    By default it stops with one table finished and the next written but not yet journaled. Since this
    is only a simulation, rows with duplicate ids are all kept.
    """
    target = target or new_scratch_folder(spark, "resumed")
    interrupted_run = ResumableMerge(spark, target)
    interrupted_run.begin(
        source, merge, POLICY, keys={}, tables=["player", "letters", "master_relation"]
    )
    list(islice(interrupted_run.steps(), stop_after))

    ResumableMerge(spark, target).finish()
    if repeated_steps := ResumableMerge(spark, target).finish():
        raise RuntimeError(f"a finished merge did more work: {repeated_steps}")
    release = LiveDatabase(spark, target).current()
    return _list_rows({name: release.read(name) for name in release.tables}, "id")


def merge_in_place(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Apply a merge to the primary's live characters and standings as inserts, updates and deletes, and list them."""
    plan = _build_merge_plan(spark, source, merge, ["player", "title_fight"])
    live_db = _init_live_database(spark, target, plan)
    log_db = FolderDatabase(
        spark, f"{live_db.location}/changes/{live_db.current().number}"
    )
    change_logs = log_db.write_all(
        {name: primary_changes(plan, name) for name in plan.outputs}
    )
    apply_logs(live_db, change_logs, KEYS)

    def describe_changes(name: str) -> DataFrame:
        row = F.coalesce(AFTER, BEFORE)
        has_name_column = "name" in plan.schema(name).names
        return change_logs[name].select(
            F.lit(name).alias(TABLE),
            row[SHARD].alias(SHARD),
            row[KEYS[name][0]].cast("string").alias("row_key"),
            change_kind().alias("change_kind"),
            _column_or_null(has_name_column, f"{BEFORE}.name").alias("old_name"),
            _column_or_null(has_name_column, f"{AFTER}.name").alias("new_name"),
        )

    return union_all(map(describe_changes, change_logs))


def undo_merge(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Simulate a rollback: merge, restore the servers from only the output and its undo log, and list their rows."""
    plan = _build_merge_plan(
        spark, source, merge, ["player", "master_relation", "title_fight"]
    )
    target = target or new_scratch_folder(spark, "undone")
    merged_db = FolderDatabase(spark, f"{target}/merged")
    log_db = FolderDatabase(spark, f"{target}/undo_log")
    undo_logs = {name: undo_log(plan, name) for name in plan.outputs}
    run_concurrently(
        spark, lambda: plan.write(merged_db), lambda: log_db.write_all(undo_logs)
    )

    fleet = restore(merged_db, log_db, KEYS)

    def write_restored_shard(shard_id: int) -> Shard:
        return write_shard(
            fleet.shard(shard_id),
            FolderDatabase(spark, f"{target}/restored/{SHARD}={shard_id}"),
        )

    return _list_rows(
        Fleet.stack(
            list(map_concurrently(spark, write_restored_shard, merge.shards).values())
        ).tables,
        "row_key",
    )


def _build_merge_plan(
    spark: SparkSession, source: str, merge: Merge, tables: list[str]
) -> MergePlan:
    return plan_merge(
        spark, open_fleet(spark, source, merge.shards, tables), merge, POLICY
    )


def _init_live_database(
    spark: SparkSession, target: str | None, plan: MergePlan
) -> LiveDatabase:
    """Open the live database at `target`, initializing any missing tables from the primary."""
    live_db = LiveDatabase.at_or_fresh(spark, target, "live")
    live_db.ensure(
        {name: keep_primary(plan.source(name), plan.merge) for name in plan.outputs}
    )
    return live_db


def _list_rows(tables: dict[str, DataFrame], key_column: str) -> DataFrame:
    """Return each row's `table_name`, `shard`, key and `name` (null if its table has no such column)."""
    return union_all(
        df.select(
            F.lit(name).alias(TABLE),
            SHARD,
            F.col(KEYS[name][0]).cast("string").alias(key_column),
            _column_or_null("name" in df.columns, "name").alias("name"),
        )
        for name, df in tables.items()
    )


def _column_or_null(has_column: bool, column: str) -> Column:
    return F.col(column) if has_column else F.lit(None).cast("string")
