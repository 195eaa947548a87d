"""Build compensation letters and their delivery records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.times import epoch_millis, wall_clock
from shardfold.merge import SHARD, STEP, Merge
from shardfold.operators.guilds import SIDE
from shardfold.runtime import literal_table

UNREAD = 0
SYSTEM_SENDER = 0


@dataclass(frozen=True)
class Notice:
    """The content, attached item and claim period of a compensation letter."""

    title: str
    content: str
    letter_type: int
    item_type: int
    item_id: int
    amount: int
    level_limit: int
    valid_days: int
    claim_months: int


def build_notices(ids_df: DataFrame, notice: Notice, sent_at: datetime) -> DataFrame:
    """Build a letter record for each row of `ids_df`."""
    item = F.struct(
        F.lit(notice.amount).alias("am"), F.lit(notice.item_id).alias("spId")
    )
    return ids_df.withColumns(
        {
            "letter_type": F.lit(notice.letter_type),
            "created_at": wall_clock(sent_at),
            "title": F.lit(notice.title),
            "content": F.lit(notice.content),
            "item_type": F.lit(notice.item_type),
            "attach": F.to_json(F.array(item)),
            "level_limit": F.lit(notice.level_limit),
            "start_time": wall_clock(sent_at),
            "end_time": wall_clock(sent_at + timedelta(days=notice.valid_days)),
            "player_ids": F.lit(""),
            "sender": F.lit(SYSTEM_SENDER),
        }
    )


def fan_out_notice(
    df: DataFrame,
    player_col: str,
    letter_id: Column,
    notice: Notice,
    sent_at: datetime,
    keep: Sequence[str] = (SHARD,),
) -> DataFrame:
    """Build an unread delivery per recipient row, including duplicates. The letter ID is computed to avoid a join."""
    return df.select(
        *keep,
        F.col(player_col).alias("player_id"),
        letter_id.alias("letter_id"),
        F.lit(UNREAD).alias("status"),
        (
            wall_clock(sent_at) + F.make_ym_interval(months=F.lit(notice.claim_months))
        ).alias("expire"),
    )


def notice_id(sent_at: datetime, index: Column) -> Column:
    """Compute a letter's ID from its send time and its zero-based index among the letters sent at that time."""
    return index.cast("bigint") + epoch_millis(sent_at)


def merge_notice_ids(merge: Merge) -> range:
    """Return the range of letter IDs used by `merge_notices`."""
    return range(epoch_millis(merge.at), epoch_millis(merge.at) + 2 * len(merge.steps))


def merge_notices(spark: SparkSession, merge: Merge, notice: Notice) -> DataFrame:
    """Build two letters for each merge `step`, one per side, even if no names conflict."""
    step_sides = [
        (step, side) for step, shard in merge.steps for side in (merge.primary, shard)
    ]
    ids_df = literal_table(spark, step_sides, f"{STEP} int, {SHARD} int").withColumn(
        "id", _side_notice_id(merge, SHARD)
    )
    return build_notices(ids_df, notice, merge.at)


def build_conflict_deliveries(
    conflicts_df: DataFrame,
    owner_col: str,
    merge: Merge,
    notice: Notice,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a delivery of each side's letter to the owner of each conflicting guild on that side."""
    return fan_out_notice(
        conflicts_df,
        owner_col,
        _side_notice_id(merge, SIDE),
        notice,
        merge.at,
        (STEP, SHARD, *keep),
    )


def _side_notice_id(merge: Merge, side_col: str) -> Column:
    return notice_id(
        merge.at, 2 * (F.col(STEP) - 1) + (F.col(side_col) != merge.primary).cast("int")
    )
