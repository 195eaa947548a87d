"""Read-only reports on how a merge will affect names, for operators and support staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.functions.text import append_suffix, collapse_repeated_suffix
from shardfold.game import FLEET_MERGE, PAIR_MERGE
from shardfold.jobs.tables import union_column_values, read_table, read_tables
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.checks import find_duplicate_values
from shardfold.operators.combine import sum_by_key
from shardfold.operators.guilds import find_conflicts
from shardfold.operators.lookup import Lookup, attach
from shardfold.operators.names import RENAME, merge_players
from shardfold.runtime import union_all


def duplicate_player_names(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """List the player names that would be duplicated if the servers were combined."""
    players = merge.select(read_table(spark, source, "player"))
    primary_count = F.count_if(merge.from_primary()).alias("primary_copies")
    return find_duplicate_values(players, ["name"], primary_count, _shard_count())


def residual_name_duplicates(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """List the names that are still duplicated after a merge, flagging duplicates introduced by suffixing."""
    merged = merge_players(
        read_table(spark, source, "player").select(SHARD, "id", "name", "server_id"),
        merge,
    )
    duplicates = find_duplicate_values(
        merged, ["name"], F.count(RENAME).alias("renamed_copies")
    )
    return duplicates.withColumn(
        "made_by_suffix", F.expr("renamed_copies > 0 AND renamed_copies < copies")
    )


def renamed_name_overflow(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE, width: int = 20
) -> DataFrame:
    """Report new names longer than `width` characters, and propose truncated names that preserve the suffix."""
    merged = merge_players(
        read_table(spark, source, "player").select(SHARD, "id", "name", "server_id"),
        merge,
    )
    old_name = F.col(RENAME)["old_name"]
    suffix = F.col(RENAME)["suffix"]
    max_base_length = width - (F.length("name") - F.length(old_name))
    return merged.filter(F.isnotnull(RENAME) & (F.length("name") > width)).select(
        SHARD,
        "id",
        F.col("name").alias("new_name"),
        F.length("name").alias("name_length"),
        append_suffix(F.left(old_name, max_base_length), suffix).alias("fitted_name"),
    )


def collation_only_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find usernames and names that differ only in case, accents or trailing spaces, which many collations ignore."""
    values = union_column_values(
        spark, source, ["user_account.username", "player.name", "tong.name"], "string"
    )
    normalized = values.filter("value IS NOT NULL").withColumn(
        "folded", Collation.LOOSE.key("value")
    )
    spelling_counts = normalized.groupBy(TABLE, "folded").agg(
        F.min("value").alias("first_spelling"),
        F.count_distinct("value").alias("spellings"),
        F.count("*").alias("row_count"),
        _shard_count(),
    )
    return spelling_counts.filter("spellings > 1").drop("folded")


def collapse_stacked_suffixes(spark: SparkSession, source: str) -> DataFrame:
    """Propose collapsing suffixes left by repeated merges (`A_1_1_1` to `A_1`), flagging new names already in use."""
    all_names = union_all(
        df.select(
            F.lit(table).alias(TABLE),
            SHARD,
            F.col("id").cast("string"),
            F.col("name").alias("old_name"),
        )
        for table, df in read_tables(spark, source, ["tong", "player"]).items()
    )
    renames = all_names.withColumn(
        "new_name", collapse_repeated_suffix("old_name")
    ).filter("new_name <> old_name")
    # A collapsed name still ends in a suffix, so it can only conflict with other suffixed names.
    suffixed_names = (
        all_names.filter(F.col("old_name").rlike(r"_[0-9]++\z"))
        .select(TABLE, SHARD, "old_name")
        .distinct()
    )
    name_lookup = Lookup(
        suffixed_names.withColumn("taken", F.lit(True)),
        {TABLE: TABLE, SHARD: SHARD, "old_name": "new_name"},
    )
    return attach(renames, name_lookup).fillna(False, "taken")


def account_impact_report(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Count the accounts, players, renamed players and guild name conflicts per username after a merge."""
    tables = read_tables(spark, source, ["user_account", "player", "tong"], merge)
    conflicts = find_conflicts(
        tables["tong"].select(SHARD, "name", "owner_id"),
        "name",
        collation=merge.collation,
    )
    conflict_counts = conflicts.groupBy(SHARD, F.col("owner_id").alias("id")).agg(
        F.count("*").alias("clashing_guilds")
    )
    players = merge_players(
        tables["player"].select(SHARD, "id", "name", "server_id", "username"), merge
    )
    totals = sum_by_key(
        ["username"],
        tables["user_account"].select("username", F.lit(1).alias("accounts")),
        players.join(conflict_counts, [SHARD, "id"], "left").select(
            "username",
            F.lit(1).alias("characters"),
            F.isnotnull(RENAME).cast("int").alias("renamed_characters"),
            "clashing_guilds",
        ),
    )
    return totals.filter("accounts > 0")


def _shard_count() -> Column:
    return F.size(F.collect_set(SHARD)).cast("bigint").alias("shard_count")
