"""Naive Python reference implementations of jobs that are hard to express in SQL. They share no code with the library."""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import count

from tests.fleets import arrow_schema

Rows = list[dict]
Tables = dict[str, Rows]

NOT_MERGED = ("change_log", "game_server")
UNIQUE_KEYS = {
    **dict.fromkeys(["player", "tong", "letters", "wealth", "master_relation"], ["id"]),
    **dict.fromkeys(["title_fight", "player_fashion"], ["player_id"]),
    "user_account": ["username", "server_id"],
}
MERGE_TIME = datetime(2024, 1, 31, 12)
FIRST_LETTER_ID = 1706702400000
LETTER = {
    "letter_type": 1,
    "created_at": MERGE_TIME,
    "title": "更名补偿",
    "content": "帮派重名，奉上更名凭证一份。",
    "item_type": 1111,
    "attach": '[{"am":1,"spId":352107}]',
    "level_limit": 0,
    "start_time": MERGE_TIME,
    "end_time": datetime(2024, 2, 7, 12),
    "player_ids": "",
    "sender": 0,
}


def filter_by_shard(rows: Rows, shard: int) -> Rows:
    return [dict(row) for row in rows if row["shard"] == shard]


def other_shards(rows: Rows) -> list[int]:
    return sorted({row["shard"] for row in rows} - {1})


def database(tables: Tables, shard: int) -> Tables:
    """Return one shard's tables, with `minor_rows` unpacked into separate tables."""
    shard_tables = {
        name: filter_by_shard(rows, shard)
        for name, rows in tables.items()
        if name not in NOT_MERGED
    }
    for row in shard_tables.pop("minor_rows"):
        shard_tables.setdefault(row.pop("table_name"), []).append(row)
    return shard_tables


def absorb_players(primary: Rows, absorbed: Rows, shard: int) -> Rows:
    name_counts = Counter(
        row["name"] for row in primary + absorbed if row["name"] is not None
    )
    return [
        (
            row | {"name": f"{row['name']}_{shard}", "renamed_for": shard}
            if row["server_id"] == shard and name_counts[row["name"]] > 1
            else row
        )
        for row in primary + absorbed
    ]


def find_conflicting_guilds(guilds: Rows, other_guilds: Rows) -> Rows:
    other_names = {guild["name"] for guild in other_guilds} - {None}
    return [guild for guild in guilds if guild["name"] in other_names]


def absorb_guilds(
    primary: Rows, absorbed: Rows, shard: int, rename_primary: bool = True
) -> Rows:
    def rename_conflicts(
        guilds: Rows, other_guilds: Rows, suffix: int
    ) -> Iterator[dict]:
        conflict_counts = Counter(
            guild["owner_id"]
            for guild in find_conflicting_guilds(guilds, other_guilds)
            if guild["owner_id"] is not None
        )
        for guild in guilds:
            parts = [part for part in [guild["name"]] if part is not None] + [
                str(suffix)
            ] * conflict_counts[guild["owner_id"]]
            yield guild | {"name": "_".join(parts) if parts else None}

    owner_names = {guild["owner_name"] for guild in primary} - {None}
    return [*rename_conflicts(primary, absorbed if rename_primary else [], 1)] + [
        (
            guild | {"owner_name": f"{guild['owner_name']}_{shard}"}
            if guild["owner_name"] in owner_names
            else guild
        )
        for guild in rename_conflicts(absorbed, primary, shard)
    ]


def new_deliveries(primary: Rows, absorbed: Rows, step: int) -> Rows:
    defaults = {"step": step, "status": 0, "expire": datetime(2024, 2, 29, 12)}
    conflicts_by_side = find_conflicting_guilds(
        primary, absorbed
    ), find_conflicting_guilds(absorbed, primary)
    return [
        defaults
        | {
            "shard": guild["shard"],
            "guild_id": guild["id"],
            "player_id": guild["owner_id"],
            "letter_id": letter_id,
        }
        for letter_id, guilds in enumerate(
            conflicts_by_side, FIRST_LETTER_ID + 2 * step - 2
        )
        for guild in guilds
        if guild["owner_id"] != ""
    ]


def latest_pool(pools: Rows) -> dict:
    return max(
        pools, key=lambda row: (int(re.match("[0-9]*", row["id"])[0] or 0), row["id"])
    )


def absorb_pools(primary: Rows, absorbed: Rows) -> Rows:
    def get_amount(row: dict) -> int:
        return (
            int(row["pool"])
            if row["pool"] is not None and math.isfinite(row["pool"])
            else 0
        )

    def extract_winners(row: dict) -> str:
        info = (row["info"] or "").strip(" ")
        return (
            info[1:-1].strip(" ") if info.startswith("[") and info.endswith("]") else ""
        )

    if not primary or not absorbed or get_amount(latest_pool(absorbed)) == 0:
        return primary
    primary_pool = latest_pool(primary)
    nonzero_pools = [
        row for row in (primary_pool, latest_pool(absorbed)) if get_amount(row) != 0
    ]
    updates = {
        "pool": float(sum(map(get_amount, nonzero_pools))),
        "info": f"[{', '.join(filter(None, map(extract_winners, nonzero_pools)))}]",
    }
    return [row | updates if row is primary_pool else row for row in primary]


def absorb_database(primary: Tables, absorbed: Tables, shard: int, step: int) -> Tables:
    def drop_empty_player_ids(rows: Rows) -> Rows:
        return [row for row in rows if row["player_id"] != ""]

    def offset_ids(rows: Rows, column: str) -> Rows:
        return [
            (
                row
                if row[column] is None
                else row | {column: row[column] + step * 20_000_000}
            )
            for row in rows
        ]

    def merge_table(name: str, primary_rows: Rows, absorbed_rows: Rows) -> Rows:
        if "rank" in name or "tong_battle" in name:
            return []
        match name:
            case "sell_item_price" | "arena" | "player_rename":
                return []
            case "sequence":
                return primary_rows
            case "money_tree_reward":
                return absorb_pools(primary_rows, absorbed_rows)
            case (
                "auction_item" | "auction_item_log" | "master_relation" | "yunying_time"
            ):
                return primary_rows + offset_ids(absorbed_rows, "id")
            case "master_daily_target" | "master_graduate_target":
                return primary_rows + offset_ids(absorbed_rows, "rid")
            case "player":
                return absorb_players(primary_rows, absorbed_rows, shard)
            case "tong":
                return absorb_guilds(primary_rows, absorbed_rows, shard)
            case "title_fight":
                return [
                    row
                    for row in primary_rows + absorbed_rows
                    if not row["player_id"].startswith("r")
                ]
            case "player_newbie" | "guaji":
                return primary_rows + drop_empty_player_ids(absorbed_rows)
            case "letters_last_check":
                return drop_empty_player_ids(primary_rows + absorbed_rows)
            case "letters_player":
                return drop_empty_player_ids(
                    primary_rows + absorbed_rows
                ) + new_deliveries(primary["tong"], absorbed["tong"], step)
            case "letters":
                letter_keys = enumerate((1, shard), FIRST_LETTER_ID + 2 * step - 2)
                return (
                    primary_rows
                    + absorbed_rows
                    + [
                        LETTER | {"id": letter_id, "shard": shard_id}
                        for letter_id, shard_id in letter_keys
                    ]
                )
        return primary_rows + absorbed_rows

    return {
        name: merge_table(name, rows, absorbed.get(name, []))
        for name, rows in primary.items()
    }


def merged_database(tables: Tables, absorbed: list[int]) -> Tables:
    merged = database(tables, 1)
    for step, shard in enumerate(absorbed, 1):
        merged = absorb_database(merged, database(tables, shard), shard, step)
    return merged


def merge_many_shards(tables: Tables) -> Iterator[tuple]:
    before = database(tables, 1)
    for step, shard in enumerate(other_shards(tables["player"]), 1):
        absorbed = database(tables, shard)
        after = absorb_database(before, absorbed, shard, step)
        for name in after:
            yield step, name, shard, len(before[name]), len(
                absorbed.get(name, [])
            ), len(after[name])
        before = after


def prepared(tables: Tables, wealth_id: Callable[[dict, int], str]) -> Tables:
    """Drop orphaned `player_fashion` rows, set account server IDs and reassign `wealth` IDs in unspecified order."""
    player_keys = {(row["shard"], row["id"]) for row in tables["player"]}
    row_numbers = defaultdict(lambda: count(1))
    valid_fashion = [
        row
        for row in tables["player_fashion"]
        if (row["shard"], row["player_id"]) in player_keys
    ]
    return tables | {
        "player_fashion": valid_fashion
        + [row for row in tables["player_fashion"] if row["player_id"] is None],
        "wealth": [
            row | {"id": wealth_id(row, next(row_numbers[row["shard"]]))}
            for row in tables["wealth"]
        ],
        "user_account": [
            row | {"server_id": row["shard"]} for row in tables["user_account"]
        ],
    }


def key_checks(merged: Tables) -> Rows:
    def count_duplicate_keys(name: str) -> int:
        key_counts = Counter(
            tuple(row[column] for column in UNIQUE_KEYS[name]) for row in merged[name]
        )
        return sum(
            row_count > 1 for key, row_count in key_counts.items() if None not in key
        )

    duplicate_counts = {
        name: count_duplicate_keys(name) if name in UNIQUE_KEYS else 0
        for name in merged
    }
    is_valid = not any(duplicate_counts.values())
    return [
        {
            "table_name": name,
            "row_count": len(rows),
            "duplicate_keys": duplicate_counts[name],
            "published": is_valid,
        }
        for name, rows in merged.items()
    ]


def resumable_merge(tables: Tables) -> Rows:
    return key_checks(
        merged_database(
            prepared(tables, lambda row, row_number: f"{row['shard']}0{row_number}"),
            [3],
        )
    )


def replay_change_log(tables: Tables, until: datetime) -> tuple[Tables, Counter, dict]:
    """Return the replayed tables, change counts by shard, table and operation, and each shard's first inconsistent `seq`."""
    current = {
        name: list(rows) for name, rows in tables.items() if name not in NOT_MERGED
    }
    change_counts, stopped_at = Counter(), {}
    for (shard, seq), change in sorted(
        {(row["shard"], row["seq"]): row for row in tables["change_log"]}.items()
    ):
        physical_table = (
            change["table_name"] if change["table_name"] in current else "minor_rows"
        )
        fields = {
            f.name: "text_id" if (f.name, f.type) == ("id", "string") else f.name
            for f in arrow_schema(physical_table)
        }
        images = (
            change[side] and change[side] | change
            for side in ("before_row", "after_row")
        )
        before, after = (
            image and {column: image[field] for column, field in fields.items()}
            for image in images
        )
        if shard in stopped_at or change["committed_at"] > until:
            stopped_at.setdefault(shard, None)
        elif before and before not in current[physical_table]:
            stopped_at[shard] = seq
        else:
            current[physical_table] += [after] if after else []
            if before:
                current[physical_table].remove(before)
            change_counts[shard, change["table_name"], bool(before), bool(after)] += 1
    return current, change_counts, stopped_at


def restore_to_point_in_time(tables: Tables) -> Iterator[tuple]:
    def count_rows(snapshot: Tables) -> Counter:
        return Counter(
            (row["shard"], row.get("table_name", name))
            for name in restored
            for row in snapshot[name]
        )

    restored, change_counts, stopped_at = replay_change_log(
        tables, datetime(2024, 1, 31, 8)
    )
    counts_before = count_rows(tables)
    counts_after = count_rows(restored)
    for key in {*counts_before, *(change_key[:2] for change_key in change_counts)}:
        changes = (
            change_counts[*key, False, True],
            change_counts[*key, True, True],
            change_counts[*key, True, False],
        )
        yield *key, counts_before[key], *changes, counts_after[key], stopped_at.get(
            key[0]
        )


def live_merge_cutover(tables: Tables) -> Rows:
    final, change_counts, _ = replay_change_log(tables, datetime.max)
    final = prepared(final, lambda row, _: f"{row['shard']}_{row['id']}")
    primary_table_names = [
        *database(tables, 1),
        *(name for shard, name, *_ in change_counts if shard == 1),
    ]
    merged = absorb_database(
        dict.fromkeys(primary_table_names, []) | database(final, 1),
        database(final, 3),
        shard=3,
        step=1,
    )
    return [
        row | {"unmatched_retractions": 0, "quarantined_events": 0}
        for row in key_checks(merged)
    ]


def merge_dry_run(tables: Tables) -> list[tuple]:
    indexed = {
        name: [row | {"mark": index} for index, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    merged = merged_database(indexed, [3])
    outcome_counts = defaultdict(Counter)
    for shard in (1, 3):
        for name, rows in database(indexed, shard).items():
            merged_by_index = {row.get("mark"): row for row in merged.get(name, [])}
            for row in rows:
                merged_row = merged_by_index.get(row["mark"])
                outcome = (
                    "dropped"
                    if merged_row is None
                    else "unchanged" if row.items() <= merged_row.items() else "changed"
                )
                outcome_counts[name, shard][outcome] += 1
    for name, rows in merged.items():
        for row in rows:
            outcome_counts[name, row["shard"]]["added"] += "mark" not in row
    return [
        (*key, n["unchanged"], n["changed"], n["dropped"], n["added"])
        for key, n in outcome_counts.items()
    ]


def mergeable_rows(tables: Tables) -> Tables:
    """Return the tables without the rows that `repair_and_publish` quarantines."""
    parent_shards = {name: defaultdict(set) for name in ("player", "letters")}
    for name, shards_by_id in parent_shards.items():
        for row in tables[name]:
            shards_by_id[row["id"]].add(row["shard"])
    foreign_keys = {
        "letter_id": "letters",
        **dict.fromkeys(["player_id", "owner_id", "master_id", "pupil_id"], "player"),
    }

    def has_no_cross_shard_refs(row: dict) -> bool:
        return all(
            row["shard"] in parent_shards[parent].get(row.get(key), [row["shard"]])
            for key, parent in foreign_keys.items()
        )

    def has_matching_player(row: dict) -> bool:
        return row["shard"] in parent_shards["player"].get(row["player_id"], [])

    valid = {
        name: [*filter(has_no_cross_shard_refs, rows)]
        for name, rows in tables.items()
        if name not in NOT_MERGED
    }
    dropped_relations = {
        (row["shard"], row["id"])
        for row in tables["master_relation"]
        if not has_no_cross_shard_refs(row)
    }
    fashion_by_player = {
        (row["shard"], row["player_id"]): row
        for row in tables["player_fashion"]
        if has_matching_player(row)
    }
    return valid | {
        "player_fashion": [
            *fashion_by_player.values(),
            *(row for row in tables["player_fashion"] if row["player_id"] is None),
        ],
        "title_fight": [
            row
            for row in tables["title_fight"]
            if has_matching_player(row) or row["player_id"].startswith("r")
        ],
        "master_daily_target": [
            row
            for row in valid["master_daily_target"]
            if (row["shard"], row["rid"]) not in dropped_relations
        ],
        "minor_rows": [
            row
            for row in valid["minor_rows"]
            if row["table_name"] != "master_graduate_target"
            or (row["shard"], row["rid"]) not in dropped_relations
        ],
    }


def repair_and_publish(tables: Tables) -> Iterator[tuple]:
    merge_order = [1, *other_shards(tables["player"])]
    valid = mergeable_rows(tables)
    player_keys = {(row["shard"], row["id"]) for row in tables["player"]}

    def remap_player_ids(name: str, column: str = "player_id") -> Iterator[dict]:
        for row in valid[name]:
            player_shards = [
                shard for shard in merge_order if (shard, row[column]) in player_keys
            ]
            yield (
                row | {column: f"{row['shard']}:{row[column]}"}
                if row["shard"] in player_shards[1:]
                else row
            )

    def count_rows(snapshot: Tables) -> Counter:
        return Counter(
            name
            for shard in merge_order
            for name, rows in database(snapshot, shard).items()
            for _ in rows
        )

    repaired = valid | {
        name: list(remap_player_ids(name)) for name in ("letters_player", "minor_rows")
    }
    repaired["tong"] = list(remap_player_ids("tong", "owner_id"))
    merged = {name: [] for name in database(tables, 1)} | database(repaired, 1)
    for step, shard in enumerate(merge_order[1:], 1):
        merged = absorb_database(merged, database(repaired, shard), shard, step)
    source_counts = count_rows(tables)
    valid_counts = count_rows(valid)
    delivery_count = sum("step" in row for row in merged["letters_player"])
    generated_counts = Counter(
        letters=2 * len(merge_order[1:]), letters_player=delivery_count
    )
    for name in {*source_counts, *merged}:
        staged = len(merged.get(name, []))
        removed = valid_counts[name] + generated_counts[name] - staged
        yield name, source_counts[name], source_counts[name] - valid_counts[
            name
        ], generated_counts[name], removed, staged, 0, True


def merge_many_players(tables: Tables) -> Rows:
    players = [row | {"renamed_for": None} for row in tables["player"]]
    merged = filter_by_shard(players, 1)
    for shard in other_shards(players):
        merged = absorb_players(merged, filter_by_shard(players, shard), shard)
    return merged


def _merge_guilds(guilds: Rows, always_rename_primary: bool) -> tuple[Rows, Rows]:
    merged = filter_by_shard(guilds, 1)
    deliveries = []
    for step, shard in enumerate(other_shards(guilds), 1):
        deliveries += new_deliveries(merged, filter_by_shard(guilds, shard), step)
        merged = absorb_guilds(
            merged,
            filter_by_shard(guilds, shard),
            shard,
            always_rename_primary or step == 1,
        )
    return merged, deliveries


def merge_many_guilds(tables: Tables) -> Rows:
    return _merge_guilds(tables["tong"], always_rename_primary=True)[0]


def merge_many_guilds_keep_primary(tables: Tables) -> Rows:
    return _merge_guilds(tables["tong"], always_rename_primary=False)[0]


def merge_many_notices(tables: Tables) -> Rows:
    return _merge_guilds(tables["tong"], always_rename_primary=True)[1]


def merge_many_pools(tables: Tables) -> Iterator[tuple]:
    pools = tables["money_tree_reward"]
    merged = filter_by_shard(pools, 1)
    for shard in other_shards(pools) if merged else []:
        merged = absorb_pools(merged, filter_by_shard(pools, shard))
        yield shard, latest_pool(merged)["pool"], latest_pool(merged)["info"]


def fully_folded_pools(tables: Tables) -> Rows:
    return merged_database(tables, other_shards(tables["money_tree_reward"]))[
        "money_tree_reward"
    ]


def rename_until_unique(tables: Tables) -> Rows:
    players = [row | {"renames": 0} for row in tables["player"]]
    while True:
        players_by_name = defaultdict(list)
        for row in sorted(
            players, key=lambda row: (row["renames"], row["shard"], row["id"])
        ):
            players_by_name[row["name"]].append(row)
        duplicates = [
            row
            for name, rows in players_by_name.items()
            if name is not None
            for row in rows[1:]
        ]
        if not duplicates:
            return players
        row_numbers = Counter()
        for row in duplicates:
            row_numbers[row["name"], row["shard"]] += 1
            row_number = row_numbers[row["name"], row["shard"]]
            row["name"] += f"_{row['shard']}" + (
                f"_{row_number}" if row_number > 1 else ""
            )
            row["renames"] += 1


def _parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def classify_json_error(text: str | None) -> str | None:
    if text is None or not text.strip(" \t\r\n"):
        return "missing"
    try:
        return None if isinstance(_parse_strict_json(text), list) else "not_array"
    except ValueError:
        return "malformed"


def parse_attached_items(text: str | None) -> list[tuple[int, int]]:
    objects = (
        []
        if classify_json_error(text)
        else [item for item in _parse_strict_json(text) if isinstance(item, dict)]
    )
    pairs = ((item.get("am"), item.get("spId")) for item in objects)
    return [
        pair
        for pair in pairs
        if all(type(value) is int and -(2**31) <= value < 2**31 for value in pair)
    ]


def check_json_payloads(tables: Tables) -> Iterator[tuple]:
    for name, column in (("letters", "attach"), ("money_tree_reward", "info")):
        for row in tables[name]:
            if error := classify_json_error(row[column]):
                yield name, row["shard"], str(row["id"]), error


def unclaimed_attachments(tables: Tables) -> list[tuple]:
    items_by_letter = {
        (letter["shard"], letter["id"]): parse_attached_items(letter["attach"])
        for letter in tables["letters"]
    }
    delivery_counts, amounts = Counter(), Counter()
    for row in tables["letters_player"]:
        if (
            row["status"] in (0, 1)
            and row["player_id"]
            and row["expire"]
            and row["expire"] > MERGE_TIME
        ):
            attachments = items_by_letter.get((row["shard"], row["letter_id"]), [])
            delivery_counts.update(
                {(row["shard"], item_id) for _, item_id in attachments}
            )
            for amount, item_id in attachments:
                amounts[row["shard"], item_id] += amount
    return [(*key, count, amounts[key]) for key, count in delivery_counts.items()]


def ungarbled(text: str | None) -> tuple[str | None, int]:
    layers = 0
    while text is not None and not text.isascii():
        try:
            text = text.encode("latin-1").decode("utf-8")
        except UnicodeError:
            break
        layers += 1
    return text, layers


def repair_garbled_mail(tables: Tables) -> Iterator[tuple]:
    for row in tables["letters"]:
        (title, title_layers), (content, content_layers) = ungarbled(
            row["title"]
        ), ungarbled(row["content"])
        if title_layers or content_layers:
            yield row["shard"], row["id"], title, content, title_layers, content_layers


def wealth_fingerprints(tables: Tables) -> list[tuple]:
    checksums = defaultdict(list)
    for row in tables["wealth"]:
        text = "{player_id}|{wealth_id}|{gold}|{time_id}|".format(**row) + row[
            "create_time"
        ].isoformat(" ", "seconds")
        checksums[row["shard"], row["create_time"].date()].append(
            zlib.crc32(text.encode())
        )
    return [(*key, len(values), sum(values)) for key, values in checksums.items()]


def screen_key_conflicts(tables: Tables) -> Rows:
    primary_ids = {row["id"] for row in filter_by_shard(tables["wealth"], 1)}
    return [
        row
        for row in tables["wealth"]
        if row["shard"] != 1 and row["id"] in primary_ids
    ]
