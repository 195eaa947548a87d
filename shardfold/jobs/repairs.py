"""Repairs for duplicate keys that no merge rule resolves and that block a merge from being published."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.text import has_prefix
from shardfold.game import (
    COUNTER_TABLES,
    FLEET_MERGE,
    KEY_OFFSET,
    ROBOT_PREFIX,
    TASK_TABLES,
    merge_policy,
)
from shardfold.jobs.tables import read_table, read_tables, move_shard_column_first
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.combine import subtract_rows
from shardfold.operators.filters import keep_latest_by_key
from shardfold.operators.guilds import sync_leader_names
from shardfold.operators.keys import OLD_ID
from shardfold.operators.lookup import Lookup, attach
from shardfold.operators.names import rename_until_unique
from shardfold.operators.notices import merge_notice_ids
from shardfold.operators.orphans import (
    ORPHAN,
    PARENT_REMOVED,
    find_cross_shard_references,
    is_orphan,
)
from shardfold.operators.reassign import (
    NEW_ID,
    remap_ids,
    remap_id_list,
    allocate_new_ids,
    parse_id_list,
)
from shardfold.plans.engine import MergePlan
from shardfold.plans.policy import PolicyEntry, Policy
from shardfold.plans.rules import CounterFloor, KeepPrimary, RaiseCounters
from shardfold.runtime import (
    map_concurrently,
    once_each,
    require_unused_columns,
    unused_column_name,
    run_concurrently,
    union_all,
)
from shardfold.sources.database import FolderDatabase
from shardfold.sources.quarantine import VERDICT
from shardfold.sources.shards import PACKED, Fleet
from shardfold.sources.workspace import materialize

# For each table, maps its id columns to the table they refer to: `player`, `letters` or `tong`.
ID_COLUMNS = {
    "player": {"id": "player"},
    "letters": {"id": "letters"},
    "letters_player": {"player_id": "player", "letter_id": "letters"},
    "tong": {"id": "tong", "owner_id": "player"},
    "master_relation": {"master_id": "player", "pupil_id": "player"},
    **dict.fromkeys(
        ["wealth", "player_fashion", "title_fight", PACKED], {"player_id": "player"}
    ),
}
ID_TABLES = ("player", "letters", "tong")

FALSE_PARENT = "false_parent"
SUPERSEDED = "superseded"


def reassign_colliding_ids(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Reassign the character, letter and guild ids that collide across servers, and return the mappings.

    These ids are meant to be globally unique, so a merge doesn't offset them. A collision, though rare,
    would give one character another's gold and mail. Every table that references these ids is
    written with the mappings applied.
    """
    tables = read_tables(spark, source, ID_COLUMNS, merge)
    database = FolderDatabase.at_or_fresh(spark, target, "reassigned")
    id_mappings = _write_id_mappings(tables, merge, database)
    map_concurrently(
        spark,
        lambda name: database.write(
            name, _apply_id_mappings(name, tables[name], id_mappings)
        ),
        tables,
    )
    return union_all(
        mapping_df.select(
            F.lit(name).alias(TABLE),
            SHARD,
            F.col(OLD_ID).cast("string"),
            F.col(NEW_ID).cast("string"),
        )
        for name, mapping_df in id_mappings.items()
    )


def keep_newest_wardrobes(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Keep the latest wardrobe per shard and player. Rows with a null `player_id` are all kept."""
    deduplicated_df = _deduplicate_wardrobes(
        read_table(spark, source, "player_fashion")
    )
    return move_shard_column_first(
        FolderDatabase.at_or_fresh(spark, target, "wardrobes").write(
            "player_fashion", deduplicated_df
        )
    )


def repair_keys(
    fleet: Fleet,
    merge: Merge,
    mapping_db: FolderDatabase,
    quarantine_db: FolderDatabase,
) -> tuple[Fleet, Fleet]:
    """Split a merge's shards into valid rows, with colliding ids reassigned, and quarantined rows.

    Id mappings are written to `mapping_db`. Letters whose ids are reserved for merge notices are also reassigned.
    Invalid rows are written in full to `quarantine_db`, with one of these `verdict` values:

    * `false_parent`: references a character or letter found only on another server, and would wrongly match it.
    * `orphan`: a wardrobe or non-robot standing that has no character, and whose key could collide.
    * `superseded`: a wardrobe whose character has a newer one.
    * `parent_removed`: a task whose mentor relation was quarantined.

    A letter with a cross-shard recipient is kept, since its other recipients must still receive it.
    That recipient's id is rewritten to `<shard>_<id>` so that it still matches no character.
    """
    spark = mapping_db.spark
    tables = fleet.transformed(merge.select).stored
    id_mappings, cross_shard_ids = run_concurrently(
        spark,
        lambda: _write_id_mappings(
            tables, merge, mapping_db, reserved_letters=merge_notice_ids(merge)
        ),
        lambda: map_concurrently(
            spark,
            lambda parent: _find_false_references(tables, parent, merge),
            ["player", "letters"],
        ),
    )
    recipient_mapping_df = id_mappings["player"].unionByName(
        _qualify_cross_shard_recipients(
            tables["letters"], cross_shard_ids["player"], merge
        )
    )

    @once_each
    def repair_table(name: str) -> tuple[DataFrame, DataFrame]:
        df = tables[name]
        require_unused_columns(df, VERDICT)
        checks = [
            (
                FALSE_PARENT,
                Lookup(
                    cross_shard_ids[parent],
                    {SHARD: SHARD, "value": column},
                    merge.collation,
                ),
                F.isnotnull,
            )
            for column, parent in _get_id_columns(name, df).items()
            if parent != name
        ]
        if name in ("player_fashion", "title_fight"):
            player_keys_df = merge.collation.select_keys(
                tables["player"], SHARD, "id"
            ).distinct()
            lookup = Lookup(
                player_keys_df, {SHARD: SHARD, "id": "player_id"}, merge.collation
            )
            checks.append((ORPHAN, lookup, partial(is_orphan, "player_id")))
        if name in (*TASK_TABLES, PACKED) and "master_relation" in tables:
            is_task = F.col(TABLE).isin(*TASK_TABLES) if name == PACKED else F.lit(True)
            lookup = Lookup(
                repair_table("master_relation")[1].select(SHARD, "id"),
                {SHARD: SHARD, "id": "rid"},
            )
            checks.append(
                (
                    PARENT_REMOVED,
                    lookup,
                    lambda match_column: is_task & F.isnotnull(match_column),
                )
            )
        # Robots have no character. Leave them unchanged for their table's merge rule, which identifies them by id.
        is_robot = (
            has_prefix("player_id", ROBOT_PREFIX, merge.collation)
            if name == "title_fight"
            else F.lit(False)
        )
        checked_df = _with_verdict(df.filter(~is_robot), checks)
        valid_df = checked_df.filter(F.isnull(VERDICT)).drop(VERDICT)
        invalid_df = checked_df.filter(F.isnotnull(VERDICT))
        if name == "player_fashion":
            latest_df = materialize(_deduplicate_wardrobes(valid_df), "wardrobes")
            superseded_df = subtract_rows(valid_df, latest_df).withColumn(
                VERDICT, F.lit(SUPERSEDED)
            )
            valid_df = latest_df
            invalid_df = invalid_df.unionByName(superseded_df)
        remapped_df = _apply_id_mappings(
            name,
            valid_df,
            (
                id_mappings | {"player": recipient_mapping_df}
                if name == "letters"
                else id_mappings
            ),
        )
        return remapped_df.unionByName(df.filter(is_robot)), quarantine_db.write(
            name, invalid_df
        )

    results = map_concurrently(spark, repair_table, tables)
    repaired, quarantined = (
        Fleet.of({name: splits[index] for name, splits in results.items()})
        for index in (0, 1)
    )
    return replace(repaired, holders=fleet.holders | fleet.packed_holders), quarantined


def ensure_unique_names(plan: MergePlan) -> MergePlan:
    """Suffix character names still duplicated after one pass until they are unique, and sync guild leader names."""
    players_df = materialize(plan.carried("player"), "players")
    unique_names_df = materialize(
        rename_until_unique(players_df.select(SHARD, "id", "name")), "names"
    )
    new_name_column = unused_column_name("_name", players_df)
    changed_df = unique_names_df.filter("renames > 0").select(
        SHARD, "id", F.col("name").alias(new_name_column)
    )
    renamed_df = players_df.join(changed_df, [SHARD, "id"], "left").withColumn(
        "name", F.coalesce(new_name_column, "name")
    )
    return plan.finishing(
        {
            "player": renamed_df.drop(new_name_column),
            "tong": sync_leader_names(plan.carried("tong"), unique_names_df),
        }
    )


def build_collision_free_policy(fleet: Fleet, merge: Merge) -> Policy:
    """Build the game's policy from the data so that neither existing nor future counter ids collide.

    The offset per step is the smallest multiple of `KEY_OFFSET` that exceeds the span of all ids in use.
    Ids referenced only by a task count as in use, so that the task can't match another server's relation.
    With no shard to merge in, no rule applies and the primary is kept as is, including its rankings.
    """
    if not merge.steps:
        return Policy((PolicyEntry(("*",), KeepPrimary()),))
    counter_columns = {name: (name, "id") for name in COUNTER_TABLES} | dict.fromkeys(
        TASK_TABLES, ("master_relation", "rid")
    )
    existing_tables = fleet.names(merge.shards)
    offset_steps = merge.offset(1).alias("steps_up")
    ids_df = union_all(
        merge.select(fleet.table(name)).select(
            F.lit(counter).alias("counter"), offset_steps, F.col(column).alias("id")
        )
        for name, (counter, column) in counter_columns.items()
        if name in existing_tables
    )
    # Only one row per counter and shard is collected.
    ranges_df = (
        ids_df.dropna()
        .groupBy("counter", "steps_up")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
    )
    id_ranges = ranges_df.collect()
    span = (
        max(row.high for row in id_ranges) - min(row.low for row in id_ranges)
        if id_ranges
        else 0
    )
    offset = (span // KEY_OFFSET + 1) * KEY_OFFSET
    floors = tuple(
        CounterFloor(
            counter,
            1
            + max(
                row.high + row.steps_up * offset
                for row in id_ranges
                if row.counter == counter
            ),
        )
        for counter in sorted({row.counter for row in id_ranges})
    )
    return merge_policy(offset=offset, counters=RaiseCounters("payload", "id", floors))


def _find_false_references(
    tables: Mapping[str, DataFrame], parent: str, merge: Merge
) -> DataFrame:
    return materialize(
        find_cross_shard_references(
            tables[parent], "id", _select_references(tables, parent), merge.collation
        ),
        "false",
    )


def _select_references(tables: Mapping[str, DataFrame], parent: str) -> list[DataFrame]:
    """Select the shard and value of every foreign key and list entry that references the `parent` table."""
    reference_dfs = [
        df.select(SHARD, column)
        for name, df in tables.items()
        for column, referenced_table in _get_id_columns(name, df).items()
        if referenced_table == parent != name
    ]
    return (
        [*reference_dfs, _explode_recipients(tables["letters"])]
        if parent == "player"
        else reference_dfs
    )


def _explode_recipients(letters_df: DataFrame) -> DataFrame:
    return letters_df.select(
        SHARD, F.explode(parse_id_list("player_ids")).alias(OLD_ID)
    ).filter(F.trim(OLD_ID) != "")


def _qualify_cross_shard_recipients(
    letters_df: DataFrame, cross_shard_ids_df: DataFrame, merge: Merge
) -> DataFrame:
    """Return `shard`, `old_id` and a shard-prefixed `new_id` for each recipient found only on other servers."""
    lookup = Lookup(
        cross_shard_ids_df.withColumn("is_false", F.lit(True)),
        {SHARD: SHARD, "value": OLD_ID},
        merge.collation,
    )
    recipients_df = attach(_explode_recipients(letters_df).distinct(), lookup).filter(
        "is_false"
    )
    return materialize(
        recipients_df.select(
            SHARD, OLD_ID, F.concat_ws("_", SHARD, OLD_ID).alias(NEW_ID)
        ),
        "addressees",
    )


def _with_verdict(
    df: DataFrame, checks: Sequence[tuple[str, Lookup, Callable[[str], Column]]]
) -> DataFrame:
    """Add the verdict of each row's first failed check, or null. Each tests a column that is null on a lookup miss."""
    match_columns = [
        unused_column_name(f"_found{index}", df) for index in range(len(checks))
    ]
    lookups, verdicts = [], []
    for column, (verdict, lookup, predicate) in zip(match_columns, checks):
        lookups.append(
            replace(lookup, table=lookup.table.withColumn(column, F.lit(True)))
        )
        verdicts.append(F.when(predicate(column), verdict))
    return (
        attach(df, *lookups)
        .withColumn(VERDICT, F.coalesce(*verdicts, F.lit(None).cast("string")))
        .drop(*match_columns)
    )


def _deduplicate_wardrobes(wardrobes_df: DataFrame) -> DataFrame:
    latest_df = keep_latest_by_key(
        wardrobes_df.filter("player_id IS NOT NULL"),
        [SHARD, "player_id"],
        ["updated_at"],
    )
    return latest_df.unionByName(wardrobes_df.filter("player_id IS NULL"))


def _get_id_columns(name: str, df: DataFrame) -> Mapping[str, str]:
    """Return a table's `ID_COLUMNS` entry. An unpacked minor table has at most `player_id`."""
    return ID_COLUMNS.get(name, ID_COLUMNS[PACKED] if "player_id" in df.columns else {})


def _write_id_mappings(
    tables: Mapping[str, DataFrame],
    merge: Merge,
    database: FolderDatabase,
    reserved_letters: range = range(0),
) -> dict[str, DataFrame]:
    """Run `allocate_new_ids` for each of the `ID_TABLES` and write the mappings."""
    references = {
        name: [df.drop(SHARD) for df in _select_references(tables, name)]
        for name in ID_TABLES
    }

    def write_mapping(name: str) -> DataFrame:
        reserved_ids = reserved_letters if name == "letters" else ()
        return database.write(
            f"new_{name}_ids",
            allocate_new_ids(tables[name], "id", merge, references[name], reserved_ids),
        )

    return map_concurrently(database.spark, write_mapping, ID_TABLES)


def _apply_id_mappings(
    name: str, df: DataFrame, id_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    df = remap_ids(
        df,
        {
            column: id_mappings[parent]
            for column, parent in _get_id_columns(name, df).items()
        },
    )
    return (
        remap_id_list(df, ["id"], "player_ids", id_mappings["player"])
        if name == "letters"
        else df
    )
