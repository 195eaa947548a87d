"""In-game mail jobs: compensation letters, their deliveries, and data quality checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.encoding import is_mojibake, repair_mojibake
from shardfold.functions.json_text import parse_integer_records, json_array_error
from shardfold.functions.times import wall_clock
from shardfold.game import (
    FLEET_MERGE,
    OPEN_STATUSES,
    PAIR_MERGE,
    POLICY,
    RENAME_NOTICE,
    merge_policy,
)
from shardfold.jobs.tables import read_table, read_tables, move_shard_column_first
from shardfold.merge import SHARD, STEP, TABLE, Merge, shard_position, distinct_shards
from shardfold.operators.filters import drop_blank_keys
from shardfold.operators.guilds import find_guild_conflicts
from shardfold.operators.notices import (
    build_conflict_deliveries,
    fan_out_notice,
    build_notices,
    merge_notices,
    notice_id,
)
from shardfold.plans.engine import plan_merge
from shardfold.runtime import literal_table, union_all
from shardfold.sources.database import FolderDatabase
from shardfold.sources.shards import Fleet


def merge_letters(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
    title: str = RENAME_NOTICE.title,
    content: str = RENAME_NOTICE.content,
) -> DataFrame:
    """Merge the servers' letters, adding one with a guild rename card attached for each side of the merge."""
    policy = merge_policy(replace(RENAME_NOTICE, title=title, content=content))
    plan = plan_merge(
        spark, Fleet(read_tables(spark, source, ["letters"])), merge, policy
    )
    return move_shard_column_first(
        FolderDatabase.at_or_fresh(spark, target, "letters").write(
            "letters", plan.merged("letters")
        )
    )


def merge_deliveries(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge deliveries, add one for the leader of each guild with a name conflict, and drop blank recipients."""
    plan = plan_merge(
        spark,
        Fleet(read_tables(spark, source, ["letters_player", "tong"])),
        merge,
        POLICY,
    )
    database = FolderDatabase.at_or_fresh(spark, target, "deliveries")
    return move_shard_column_first(
        database.write("letters_player", plan.merged("letters_player"))
    )


def merge_many_notices(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Write the letters and deliveries for a sequence of merges, and return each delivery with its guild."""
    guilds = read_table(spark, source, "tong").select(
        SHARD, F.col("id").alias("guild_id"), "name", "owner_id"
    )
    merge = merge.resolved(guilds)
    conflicts = find_guild_conflicts(guilds, merge, keep=["guild_id"])
    deliveries = build_conflict_deliveries(
        conflicts, "owner_id", merge, RENAME_NOTICE, keep=["guild_id"]
    )
    mail_tables = {
        "letters": merge_notices(spark, merge, RENAME_NOTICE),
        "letters_player": drop_blank_keys(deliveries, "player_id", merge.collation),
    }
    written_tables = FolderDatabase.at_or_fresh(spark, target, "notices").write_all(
        mail_tables
    )
    return written_tables["letters_player"].select(
        STEP, SHARD, "guild_id", "player_id", "letter_id"
    )


def notify_all_guild_owners(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Write one letter per server and deliver it to all of that server's guild leaders, regardless of conflicts."""
    guilds = merge.select(read_table(spark, source, "tong"))
    shards = distinct_shards(guilds)
    letter_id = notice_id(merge.at, shard_position(shards))
    shard_letter_ids = literal_table(
        spark, [(shard,) for shard in shards], f"{SHARD} int"
    ).withColumn("id", letter_id)
    recipients = drop_blank_keys(guilds, "owner_id", merge.collation)
    mail_tables = {
        "letters": build_notices(shard_letter_ids, RENAME_NOTICE, merge.at),
        "letters_player": fan_out_notice(
            recipients, "owner_id", letter_id, RENAME_NOTICE, merge.at
        ),
    }
    return FolderDatabase.at_or_fresh(spark, target, "notices").write_all(mail_tables)[
        "letters_player"
    ]


def unclaimed_attachments(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Sum the mail attachments that are still claimable at merge time, by server and item.

    Deliveries are pre-aggregated per letter before the join, so a letter sent to every player is a single row
    and each attachment list is parsed only once.
    """
    tables = read_tables(spark, source, ["letters_player", "letters"], merge)
    is_claimable = F.col("status").isin(*OPEN_STATUSES) & (
        F.col("expire") > wall_clock(merge.at)
    )
    unclaimed = tables["letters_player"].filter(
        is_claimable & (F.col("player_id") != "")
    )
    unclaimed_counts = unclaimed.groupBy(SHARD, F.col("letter_id").alias("id")).agg(
        F.count("*").alias("open")
    )
    attachments = F.inline(parse_integer_records(F.col("attach"), ["am", "spId"]))
    items = (
        tables["letters"]
        .join(unclaimed_counts, [SHARD, "id"])
        .select(SHARD, "id", "open", attachments)
    )
    letter_totals = items.groupBy(
        SHARD, "id", "open", F.col("spId").alias("item_id")
    ).agg(F.sum("am").alias("each"))
    agg_exprs = F.sum("open").alias("open_deliveries"), F.sum(
        F.col("open") * F.col("each")
    ).alias("amount")
    return letter_totals.groupBy(SHARD, "item_id").agg(*agg_exprs)


def repair_garbled_mail(spark: SparkSession, source: str) -> DataFrame:
    """Repair letters containing mojibake (UTF-8 decoded as Latin-1), and count the rounds of incorrect decoding."""
    letters = read_table(spark, source, "letters")
    title, content = F.col("title"), F.col("content")
    garbled = letters.filter(is_mojibake(title) | is_mojibake(content))
    return garbled.withColumns(
        {"title": repair_mojibake(title), "content": repair_mojibake(content)}
    ).select(
        SHARD,
        "id",
        title["text"].alias("title"),
        content["text"].alias("content"),
        title["layers"].alias("title_rounds"),
        content["layers"].alias("content_rounds"),
    )


def check_json_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Report letter attachment lists and prize pool winner lists that are not valid JSON arrays."""
    payload_cols = {"letters": "attach", "money_tree_reward": "info"}
    payloads = union_all(
        df.select(
            F.lit(table).alias(TABLE),
            SHARD,
            F.col("id").cast("string"),
            F.col(payload_cols[table]).alias("text"),
        )
        for table, df in read_tables(spark, source, payload_cols).items()
    )
    return (
        payloads.withColumn("problem", json_array_error(F.col("text")))
        .filter("problem IS NOT NULL")
        .drop("text")
    )
