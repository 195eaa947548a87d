"""Detect name conflicts between the sides of a merge and resolve them by renaming both sides.

Throughout this module, `side` is the column that holds the shard number of a row's merge side.
That number is also the suffix appended to the side's names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.functions.text import SUFFIX_SEPARATOR, append_suffix
from shardfold.merge import SHARD, STEP, Merge
from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import has_small_inputs, unused_column_name, union_all
from shardfold.sources.workspace import materialize

SIDE = "side"
_SUFFIX_COUNT = "_times"


def find_conflicts(
    df: DataFrame, name: str, side: str = SHARD, collation: Collation = Collation.EXACT
) -> DataFrame:
    """Return the rows whose name also occurs on another side. Duplicates within one side are not conflicts."""
    flagged_df = attach(df, _conflicting_names_lookup(df, name, side, collation))
    return flagged_df.filter(F.isnotnull(_SUFFIX_COUNT)).drop(_SUFFIX_COUNT)


def count_conflicts(
    df: DataFrame, name: str, side: str = SHARD, collation: Collation = Collation.EXACT
) -> DataFrame:
    """Return the same rows as `find_conflicts`, with the number of conflicting rows on other sides in `rivals`."""
    side_counts_df = (
        collation.select_keys(df, name, side).dropna().groupBy(name, side).count()
    )
    other_sides_count = F.sum("count").over(Window.partitionBy(name)) - F.col("count")
    conflicts_df = side_counts_df.select(
        name, side, other_sides_count.alias("rivals")
    ).filter("rivals > 0")
    return attach(df, Lookup(conflicts_df, {name: name, side: side}, collation)).filter(
        "rivals IS NOT NULL"
    )


def rename_both_sides(
    df: DataFrame,
    name: str,
    owner: str | None,
    side: str = SHARD,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Suffix conflicting names on every side.

    If an `owner` has n conflicting rows, all of that owner's rows on that side get n suffixes. With
    `owner=None`, only the conflicting rows are suffixed, once each.
    """
    return _add_suffixes(
        df, name, side, _conflict_counts_lookup(df, name, owner, side, collation)
    )


def rename_secondary_matches(
    df: DataFrame,
    column: str,
    primary: int,
    side: str = SHARD,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Suffix `column` on the secondary sides wherever the primary has the same value."""
    primary_df = df.filter(F.col(side) == primary)
    secondary_df = df.filter(F.col(side) != primary)
    return primary_df.unionByName(
        _add_suffixes(
            secondary_df,
            column,
            side,
            _distinct_values_lookup(primary_df, column, collation),
        )
    )


@dataclass(frozen=True)
class GuildRenaming:
    """Guild renaming options, including the columns for the guild name, leader ID and leader name.

    Set `name` or `leader` to `None` to leave that column unchanged. If `by_owner` is false, only the
    conflicting guilds are suffixed, rather than every guild their leader owns. A guild that conflicts
    in several steps gets the primary's suffix each time, unless `suffix_primary_once` is set, which
    skips the primary side once a shard has been merged into it.
    """

    name: str | None = "name"
    owner: str = "owner_id"
    leader: str | None = "owner_name"
    by_owner: bool = True
    suffix_primary_once: bool = False


def merge_guilds(
    df: DataFrame,
    merge: Merge,
    config: GuildRenaming = GuildRenaming(),
    conflicts_df: DataFrame | None = None,
) -> DataFrame:
    """Merge the shards in order, renaming conflicting guilds on both sides and leaders on the incoming side.

    Each step processes only names and owners. Full rows are read and joined once, at the end. Pass the
    result of `find_guild_conflicts` as `conflicts_df` if it has already been computed.
    """
    merge = merge.resolved(df)
    guilds_df = merge.select(df)
    if not merge.steps:
        return guilds_df
    name_alias = unused_column_name("_name_suffixes", df)
    leader_alias = unused_column_name("_leader_suffixes", df)
    lookups, updates = [], {}
    if config.name is not None:
        conflicts_df = (
            find_guild_conflicts(df, merge, config)
            if conflicts_df is None
            else conflicts_df
        )
        lookups.append(_name_suffixes(conflicts_df, merge, config, name_alias))
        updates[config.name] = _with_suffixes(config.name, name_alias, merge)
    if config.leader is not None:
        lookups.append(_leader_suffixes(guilds_df, merge, config.leader, leader_alias))
        updates[config.leader] = _with_suffixes(config.leader, leader_alias, merge)
    return (
        attach(guilds_df, *lookups).withColumns(updates).drop(name_alias, leader_alias)
    )


def find_guild_conflicts(
    df: DataFrame,
    merge: Merge,
    config: GuildRenaming = GuildRenaming(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the guilds that conflict in each step of `merge_guilds`.

    The result has `step`, `shard`, the original `name`, `owner_id`, `side` and the `keep` columns. Each
    step's conflicts are materialized once and later steps derive the current names from them, so no
    step rewrites the guilds merged so far.
    """
    merge = merge.resolved(df)
    guilds_df = df.select(
        SHARD,
        F.col(config.name).alias("name"),
        F.col(config.owner).alias("owner_id"),
        *keep,
    )
    config = replace(config, name="name", owner="owner_id")
    step_conflicts = []
    for step, shard in merge.steps:
        step_df = guilds_df.filter(merge.arrived_by(step)).withColumns(
            {SIDE: _side(merge, shard), "_current": F.col("name")}
        )
        if step_conflicts:
            step_df = attach(
                step_df,
                _name_suffixes(union_all(step_conflicts), merge, config, "_suffixes"),
            )
            step_df = step_df.withColumn(
                "_current", _with_suffixes("name", "_suffixes", merge)
            ).drop("_suffixes")
        conflicts_df = find_conflicts(step_df, "_current", SIDE, merge.collation).drop(
            "_current"
        )
        step_conflicts.append(conflicts_df.withColumn(STEP, F.lit(step)))
        # For the last step of a broadcastable table, recomputing the conflicts is cheaper than materializing them.
        if step < len(merge.steps) or not has_small_inputs(df):
            step_conflicts[-1] = materialize(step_conflicts[-1], "clashes")
    return union_all(
        step_conflicts
        or [guilds_df.limit(0).withColumns({SIDE: F.lit(0), STEP: F.lit(0)})]
    )


def sync_leader_names(guilds_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Update `owner_name` from the player matching `shard` and `owner_id`. Unmatched guilds are unchanged."""
    leader_col = unused_column_name("_leader", guilds_df)
    lookup = Lookup(
        players_df.select(SHARD, "id", F.struct("name").alias(leader_col)),
        {SHARD: SHARD, "id": "owner_id"},
    )
    owner_name = F.when(F.isnull(leader_col), F.col("owner_name")).otherwise(
        F.col(leader_col)["name"]
    )
    return (
        attach(guilds_df, lookup).withColumn("owner_name", owner_name).drop(leader_col)
    )


def _side(merge: Merge, incoming_shard: int) -> Column:
    return F.when(F.col(SHARD) == incoming_shard, incoming_shard).otherwise(
        merge.primary
    )


def _name_suffixes(
    df: DataFrame, merge: Merge, config: GuildRenaming, alias: str
) -> Lookup:
    """Build a suffix lookup from guild conflicts, keyed by owner if `by_owner`, else by shard and original name."""
    if config.suffix_primary_once:
        df = df.filter(
            (F.col(SIDE) != merge.primary) | (F.col(STEP) + merge.absorbed_before <= 1)
        )
    if config.by_owner:
        counts_df = (
            merge.collation.select_keys(df, "owner_id", STEP, SIDE)
            .groupBy("owner_id", STEP, SIDE)
            .count()
        )
        return Lookup(
            _suffix_lists(counts_df, ["owner_id"], alias),
            {"owner_id": config.owner},
            merge.collation,
        )
    distinct_df = df.select(
        SHARD, "name", STEP, SIDE, F.lit(1).alias("count")
    ).distinct()
    return Lookup(
        _suffix_lists(distinct_df, [SHARD, "name"], alias),
        {SHARD: SHARD, "name": config.name},
    )


def _leader_suffixes(
    guilds_df: DataFrame, merge: Merge, leader_col: str, alias: str
) -> Lookup:
    """Build a suffix lookup by leader name, with an entry for each incoming shard where that name conflicts."""
    leaders_df = guilds_df.select(SHARD, F.col(leader_col).alias("leader"))
    step_conflicts = []

    def build_lookup(column: str) -> Lookup:
        return Lookup(
            _suffix_lists(union_all(step_conflicts), ["leader"], alias),
            {"leader": column},
            merge.collation,
        )

    for step, shard in merge.steps:
        step_df = leaders_df.filter(merge.arrived_by(step)).withColumn(
            SIDE, _side(merge, shard)
        )
        if step_conflicts:
            step_conflicts[-1] = materialize(step_conflicts[-1], "leaders")
            step_df = attach(step_df, build_lookup("leader")).withColumn(
                "leader", _with_suffixes("leader", alias, merge)
            )
        conflicts_df = _conflicting_names_lookup(
            step_df, "leader", SIDE, merge.collation
        ).table.withColumnRenamed(_SUFFIX_COUNT, "count")
        step_conflicts.append(
            conflicts_df.withColumns({STEP: F.lit(step), SIDE: F.lit(shard)})
        )
    return build_lookup(leader_col)


def _suffix_lists(df: DataFrame, key_cols: Sequence[str], alias: str) -> DataFrame:
    """Collect a sorted array of (`step`, `side`, `count`) per key. Each has at most two entries per step."""
    return df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct(STEP, SIDE, "count"))).alias(alias)
    )


def _with_suffixes(column: str, suffixes: str, merge: Merge) -> Column:
    """Append the suffixes for a row's side: its own shard in the step that merges it, and the primary afterwards."""

    def is_match(entry: Column) -> Column:
        return F.when(
            entry[SIDE] == merge.primary, entry[STEP] > merge.step()
        ).otherwise(entry[SIDE] == F.col(SHARD))

    def format_suffix(entry: Column) -> Column:
        return append_suffix(F.lit(None), entry[SIDE], entry["count"])

    parts = F.transform(F.filter(suffixes, is_match), format_suffix)
    return F.when(
        F.exists(suffixes, is_match), F.concat_ws(SUFFIX_SEPARATOR, column, parts)
    ).otherwise(F.col(column))


def _conflicting_names_lookup(
    df: DataFrame, name: str, side: str, collation: Collation
) -> Lookup:
    """Build a lookup with a suffix count of 1 for each name that occurs on multiple sides."""
    grouped = collation.select_keys(df, name, side).dropna().groupBy(name)
    conflicts_df = grouped.agg((F.min(side) < F.max(side)).alias("contested")).filter(
        "contested"
    )
    return Lookup(
        conflicts_df.select(name, F.lit(1).alias(_SUFFIX_COUNT)),
        {name: name},
        collation,
    )


def _conflict_counts_lookup(
    df: DataFrame, name: str, owner: str | None, side: str, collation: Collation
) -> Lookup:
    """Build a lookup of the number of suffixes to append to each row's name."""
    if owner is None:
        return _conflicting_names_lookup(df, name, side, collation)
    conflicts_df = find_conflicts(df.select(name, owner, side), name, side, collation)
    counts_df = (
        collation.select_keys(conflicts_df, owner, side)
        .groupBy(owner, side)
        .agg(F.count("*").alias(_SUFFIX_COUNT))
    )
    return Lookup(counts_df, {owner: owner, side: side}, collation)


def _distinct_values_lookup(df: DataFrame, column: str, collation: Collation) -> Lookup:
    """Build a lookup with a suffix count of 1 for each distinct value of `column`."""
    distinct_df = collation.select_keys(df, column).distinct()
    return Lookup(
        distinct_df.withColumn(_SUFFIX_COUNT, F.lit(1)), {column: column}, collation
    )


def _add_suffixes(
    df: DataFrame, column: str, side: str, suffix_counts: Lookup
) -> DataFrame:
    """Append the side's suffix to `column` the number of times given by `suffix_counts`."""
    renamed = F.when(
        F.isnotnull(_SUFFIX_COUNT),
        append_suffix(column, F.col(side), F.col(_SUFFIX_COUNT)),
    ).otherwise(F.col(column))
    return attach(df, suffix_counts).withColumn(column, renamed).drop(_SUFFIX_COUNT)
