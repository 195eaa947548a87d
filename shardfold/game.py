"""Game-specific configuration: tables, keys, constants and merge policy."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from shardfold.functions.collation import Collation
from shardfold.merge import Merge
from shardfold.operators.notices import Notice
from shardfold.operators.orphans import ForeignKey
from shardfold.plans import repairs, rules
from shardfold.plans.policy import PolicyEntry, Policy

# Default merge configurations for jobs: server 1 absorbs server 3, or every other
# server found in the data, during the end-of-season maintenance window.
PAIR_MERGE = Merge(primary=1, absorbed=(3,), at=datetime(2024, 1, 31, 12))
FLEET_MERGE = replace(PAIR_MERGE, absorbed=None)
LOOSE_PAIR_MERGE = replace(PAIR_MERGE, collation=Collation.LOOSE)
LOOSE_FLEET_MERGE = replace(FLEET_MERGE, collation=Collation.LOOSE)

# Size of the id range reserved for each server, and the player id prefix that identifies bots.
KEY_OFFSET = 20_000_000
ROBOT_PREFIX = "r"

# Delivery statuses in which the attachment can still be claimed: unread and read.
OPEN_STATUSES = (0, 1)

# In-game mail that grants a guild rename card to the leaders of renamed guilds.
RENAME_NOTICE = Notice(
    title="更名补偿",
    content="帮派重名，奉上更名凭证一份。",
    letter_type=1,
    item_type=1111,
    item_id=352107,
    amount=1,
    level_limit=0,
    valid_days=7,
    claim_months=1,
)

# Tables reset by a merge, tables keyed by a per-server counter, and mentor task tables.
RESET_TABLES = ("*rank*", "*tong_battle*", "sell_item_price", "arena", "player_rename")
COUNTER_TABLES = ("auction_item", "auction_item_log", "master_relation", "yunying_time")
TASK_TABLES = ("master_daily_target", "master_graduate_target")


def merge_policy(
    notice: Notice = RENAME_NOTICE,
    offset: int = KEY_OFFSET,
    counters: rules.Rule = rules.KeepPrimary(),
) -> Policy:
    """Build the game's per-table merge policy. `tong` stores guilds and `guaji` stores idle play data."""
    return Policy(
        (
            PolicyEntry(("sequence",), counters),
            PolicyEntry(("money_tree_reward",), rules.FoldLatest("id", "pool", "info")),
            PolicyEntry(RESET_TABLES, rules.Reset()),
            PolicyEntry(COUNTER_TABLES, rules.ShiftKeys(("id",), offset)),
            PolicyEntry(TASK_TABLES, rules.ShiftKeys(("rid",), offset)),
            PolicyEntry(("player",), rules.RenamePlayers("name", "server_id")),
            PolicyEntry(
                ("tong",), rules.RenameGuilds("name", "owner_id", "owner_name")
            ),
            PolicyEntry(("title_fight",), rules.DropRobots("player_id", ROBOT_PREFIX)),
            PolicyEntry(("letters_last_check",), rules.DropBlanks("player_id")),
            PolicyEntry(
                ("player_newbie", "guaji"),
                rules.DropBlanks("player_id", spare_primary=True),
            ),
            PolicyEntry(("letters",), rules.AddLetters(notice)),
            PolicyEntry(("letters_player",), rules.AddDeliveries(notice, "tong")),
            PolicyEntry(("*",), rules.Append()),
        )
    )


POLICY = merge_policy()

# The login table is named `user` on the servers and `user_account` in the dumps.
LOGIN_TABLES = ("user_account", "user")
LOGIN_SHARD_TAG_REPAIRS = dict.fromkeys(
    LOGIN_TABLES, repairs.TagShard("server_id", after="username")
)
WARDROBE_ORPHAN_REPAIRS = {
    "player_fashion": repairs.DropOrphans("player_id", "player", "id")
}
WEALTH_KEY_REPAIRS = {"wealth": repairs.QualifyKey("id")}

# Policies with the repairs needed to prevent key collisions. Records can't be renumbered while they are still
# arriving, so a live merge qualifies their ids instead.
PREPARED_POLICY = POLICY.repairing(
    LOGIN_SHARD_TAG_REPAIRS
    | WARDROBE_ORPHAN_REPAIRS
    | {"wealth": repairs.Renumber("id")}
)
LIVE_POLICY = POLICY.repairing(
    LOGIN_SHARD_TAG_REPAIRS | WARDROBE_ORPHAN_REPAIRS | WEALTH_KEY_REPAIRS
)

# Unique keys enforced by each server's database.
KEYS = {
    "player": ("id",),
    "user_account": ("username",),
    "tong": ("id",),
    "letters": ("id",),
    "money_tree_reward": ("id",),
    "wealth": ("id",),
    "master_relation": ("id",),
    "title_fight": ("player_id",),
    "player_fashion": ("player_id",),
}

# Keys validated before a merge is published. Prize pools need no check, as only the primary's are kept.
CHECKED_KEYS = {
    name: key for name, key in KEYS.items() if name != "money_tree_reward"
} | {"user": ("username",)}

# Logical foreign keys. The servers follow them by convention but don't enforce them.
FOREIGN_KEYS = (
    ForeignKey("player", "username", "user_account", "username"),
    ForeignKey("tong", "owner_id", "player", "id"),
    ForeignKey("wealth", "player_id", "player", "id"),
    ForeignKey("player_fashion", "player_id", "player", "id"),
    ForeignKey("letters_player", "player_id", "player", "id"),
    ForeignKey("letters_player", "letter_id", "letters", "id"),
    ForeignKey("master_relation", "master_id", "player", "id"),
    ForeignKey("master_relation", "pupil_id", "player", "id"),
    ForeignKey("master_daily_target", "rid", "master_relation", "id"),
)

# Tables with a dedicated schema. Jobs read all other tables as a single packed table with PACKED_SCHEMA.
FULL_TABLES = (*KEYS, "letters_player", "master_daily_target")
PACKED_SCHEMA = "table_name string, id bigint, rid bigint, player_id string, payload string, updated_at timestamp_ntz, shard int"

# Explicit schemas for tables ingested from streams or text dumps, which have no reliable schema of their own.
SCHEMAS = {
    "player": "id string, name string, server_id int, username string, level int, created_at timestamp_ntz, shard int",
    "letters": (
        "id bigint, letter_type int, created_at timestamp_ntz, title string, content string, item_type int, "
        "attach string, level_limit int, start_time timestamp_ntz, end_time timestamp_ntz, player_ids string, "
        "sender int, shard int"
    ),
    "letters_player": "player_id string, letter_id bigint, status int, expire timestamp_ntz, shard int",
    "wealth": "id string, player_id string, wealth_id int, gold int, time_id int, create_time timestamp_ntz, shard int",
    "master_relation": "id bigint, master_id string, pupil_id string, stage int, created_at timestamp_ntz, shard int",
    "master_daily_target": "rid bigint, target_id int, progress int, updated_at timestamp_ntz, shard int",
}
