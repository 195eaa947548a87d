"""Source datasets for tests. All edge-case data, including malformed text and mojibake, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SHARD_SETS = {
    "awkward": (1, 3, 0, 5, 101),
    "no_primary": (3, 5),
    "only_primary": (1,),
    "empty": (),
}

ARROW_TYPES = {
    "text": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "time": pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    "player": "id text, name text, server_id int, username text, level int, created_at time",
    "user_account": "username text, channel text, created_at time",
    "tong": "id long, name text, owner_id text, owner_name text, notice text, created_at time",
    "letters": (
        "id long, letter_type int, created_at time, title text, content text, item_type int, attach text, "
        "level_limit int, start_time time, end_time time, player_ids text, sender int"
    ),
    "letters_player": "player_id text, letter_id long, status int, expire time",
    "money_tree_reward": "id text, pool double, info text",
    "wealth": "id text, player_id text, wealth_id int, gold int, time_id int, create_time time",
    "master_relation": "id long, master_id text, pupil_id text, stage int, created_at time",
    "master_daily_target": "rid long, target_id int, progress int, updated_at time",
    "title_fight": "player_id text, level int, fight long, wins int, losses int",
    "player_fashion": "player_id text, outfits text, updated_at time",
    "minor_rows": "table_name text, id long, rid long, player_id text, payload text, updated_at time",
}
ALL_TABLES = [*TABLE_SCHEMAS, "change_log", "game_server"]


def make_mojibake(text: str, layers: int = 1) -> str:
    return (
        make_mojibake(text.encode().decode("latin-1"), layers - 1) if layers else text
    )


# The last two IDs sort differently by code point than by UTF-16 code unit.
PLAYER_IDS = [
    *map(str, range(1, 50)),
    "007",
    "",
    " ",
    "r-1",
    "rob",
    "R-2",
    " r3",
    "￮",
    "😀",
]
NAME_VARIANTS = ["Ann"] * 4 + [
    "ann",
    "Ánn",
    "Ánn",
    "Ann ",
    " Ann",
    "",
    "_3",
    "云",
    "云",
    "😀" * 19,
    "x" * 18,
]
SUFFIXES = ["_3", "_3_3", "_3_2", "_3_5", "_1", "_1_1_1", "_5", "_0", "_13_3", "_3_3\n"]
NAMES = [*NAME_VARIANTS, *(f"Ann{suffix}" for suffix in SUFFIXES), "1", "3"]
USERNAMES = ["amy", "Amy", "amý", "amy ", "bo", "", "cy", "di", "云"]

ESCAPED_TEXTS = [
    "",
    " padded ",
    "NULL",
    r"\N",
    "\\\\N",
    "\\n",
    "tab\tline\nreturn\r\nnul\0",
    "\"quoted\", 'too'\\",
]
UNICODE_TEXTS = ["????", "﻿云", "Café", "驿站😀", " \x85", "long " * 3000]
MOJIBAKE_TEXTS = [
    make_mojibake("Café"),
    make_mojibake("驿站", 2),
    make_mojibake("é", 6),
]
NEAR_MOJIBAKE_TEXTS = [
    make_mojibake("云")[:-1],
    "\xed\xa0\x80",
    "\xc0\x80",
    make_mojibake("é") + "云",
]
TEXTS = ESCAPED_TEXTS + UNICODE_TEXTS + MOJIBAKE_TEXTS + NEAR_MOJIBAKE_TEXTS

JSON_ARRAYS = [
    '[{"am":2,"spId":7}]',
    ' [{"spId": 7, "am": 1}, {"am": 2147483647, "spId": 7}] ',
    "[]",
    "[ ]",
    "\t[1]\r\n",
    "",
    " \n",
    '[{"am":1,"am":3,"spId":8}]',
    '[{"am":1,"am":"3","spId":8},{"am":-0,"spId":-1}]',
    '[{"\\u0061m":4,"spId":9,"s":"]:\\""}]',
    '[{"am":1.0,"spId":7},{"am":1e2,"spId":7},{"am":2147483648,"spId":7},{"AM":1,"spId":7},{"am":true,"spId":7}]',
    '[null,3,"{\\"am\\":1,\\"spId\\":7}",[{"am":1,"spId":7}],{"x":{"am":1,"spId":7}},{"am":5,"spId":6}]',
]
NON_ARRAY_JSON = ['{"am":1,"spId":7}', "null", '"[]"', "7"]
NONSTANDARD_JSON = [
    '[{"am":1,"spId":7}];',
    "[1]]",
    "[1],[2]",
    "[1,]",
    "['a']",
    "[NaN]",
    "[01]",
]
MALFORMED_JSON = ['[{"am":1', "[", "]", '["a\tb"]', "﻿[]", "[]\x0c"]
JSON_TEXTS = JSON_ARRAYS + NON_ARRAY_JSON + NONSTANDARD_JSON + MALFORMED_JSON

SHORT_IDS = ["1", "2", "9", "10", "12", "12b", "0012", "test99", "fix-3", "", "-5", "٣"]
TEXT_IDS = [*SHORT_IDS, "9" * 45, "1" + "0" * 45, "12😀", "12￮"]
COUNTER_IDS = [*range(1, 9), -30_000_000, 20_000_001, 20_000_002, 40_000_001, 2**53 + 1]
LETTER_IDS = [*range(1, 40), 1706702400000, 1706702400001]
POOL_AMOUNTS = [
    0.0,
    0.9,
    -0.5,
    5.9,
    7.9,
    12.0,
    100.5,
    -5.2,
    1e300,
    float("nan"),
    float("inf"),
]
SMALL_INTS = [-1, 0, 1, 2]
# Includes an ambiguous time (DST overlap) and a nonexistent time (DST gap) in the test session's time zone.
TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(2023, 8, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 31, 12),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
]

COUNTER_ID_TABLES = ["auction_item", "auction_item_log", "yunying_time"]
TABLES_WITH_RULES = [
    "sequence",
    "player_newbie",
    "guaji",
    "letters_last_check",
    "master_graduate_target",
]
OTHER_TABLES = [
    "money_tree",
    "prank_log",
    "Rank_archive",
    "old_tong_battle",
    "arena",
    "arena_log",
    "player_rename",
]
PACKED_TABLES = (
    COUNTER_ID_TABLES * 3
    + TABLES_WITH_RULES * 3
    + OTHER_TABLES
    + ["a b/c=%41*", "_hidden", "007"]
)


def generate_edge_case_tables(
    shards: Sequence[int], seed: int = 7
) -> dict[str, list[dict]]:
    """Generate small tables with low-cardinality values to force collisions, and nulls in nullable columns."""
    rng = random.Random(seed)
    tables = {name: [] for name in TABLE_SCHEMAS}
    for shard in shards:
        for name, rows in _generate_shard_tables(shard, rng).items():
            tables[name] += [
                dict(zip(arrow_schema(name).names, (*row, shard), strict=True))
                for row in rows
            ]
    return tables | {
        "change_log": _generate_change_log(tables, shards, rng),
        "game_server": _generate_servers(shards, rng),
    }


def _generate_change_log(
    tables: dict[str, list[dict]], shards: Sequence[int], rng: random.Random
) -> list[dict]:
    """Generate out-of-order CDC events with duplicates. Shard 5 has missing events; shard 0 has non-monotonic timestamps."""
    events = []
    for shard in shards:
        current = {
            name: [row for row in rows if row["shard"] == shard]
            for name, rows in tables.items()
        }
        candidate_rows = _generate_shard_tables(shard, rng)
        for step in range(150):
            name = rng.choice([*TABLE_SCHEMAS, "minor_rows", "minor_rows"])
            rows, new_row = current[name], dict(
                zip(arrow_schema(name).names, rng.choice(candidate_rows[name]))
            )
            before = (
                rows.pop(rng.choice([0, -1, -1]))
                if rows and rng.random() < 0.6
                else None
            )
            logical_table = (before or {}).get("table_name") or rng.choice(
                [new_row.get("table_name"), "only_3", "brand_new"]
            )
            after = rng.choice(
                [new_row, new_row, before, None] if before else [new_row]
            )
            rows += [after | {"table_name": logical_table}] if after else []
            change = {
                "seq": step * 9_000,
                "committed_at": datetime(
                    2024, 1, 31, step // 14 + (8 if (shard, step) == (0, 70) else 0)
                ),
                "table_name": logical_table if name == "minor_rows" else name,
                "before_row": to_row_image(before),
                "after_row": to_row_image(after),
                "shard": shard,
            }
            events += [change] * rng.choice([0 if shard == 5 else 1, 1, 1, 2])
    return rng.sample(events, len(events))


def to_row_image(row: dict | None) -> dict | None:
    """Convert a row to a CDC row image, adding a spurious value in a column that belongs to another table."""
    if row is None:
        return None
    return (
        {"wins": 99}
        | row
        | ({"id": None, "text_id": row["id"]} if isinstance(row.get("id"), str) else {})
    )


def _generate_servers(shards: Sequence[int], rng: random.Random) -> list[dict]:
    """Generate a merge graph with a long chain, a star, a cycle with an inbound edge, a self-loop and a dangling reference."""
    merged_into = {n: n - 1 or None for n in range(1, 38)} | dict.fromkeys(
        range(41, 48), 60
    )
    merged_into |= {
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        54: 54,
        55: 999,
        56: 55,
    } | dict.fromkeys(range(60, 75))
    servers = merged_into.items() if shards else ()
    open_times = [None, *TIMESTAMPS[1:]]
    return [
        {"server_id": n, "opened_at": rng.choice(open_times), "merged_into": target_id}
        for n, target_id in servers
    ]


def _generate_shard_tables(shard: int, rng: random.Random) -> dict[str, list[tuple]]:
    def make_row(*columns: Sequence) -> tuple:
        return tuple(
            None if rng.random() < 0.12 else rng.choice(values) for values in columns
        )

    def sample_values(values: Sequence) -> list:
        return rng.sample(values, len(values) * 3 // 4)

    def make_keyed_rows(keys: Sequence, *columns: Sequence) -> list[tuple]:
        return [(key, *make_row(*columns)) for key in sample_values(keys)]

    def make_duplicate_rows(count: int, *columns: Sequence) -> list[tuple]:
        return [make_row(*columns) for _ in range(count)] * 2

    player_ids = PLAYER_IDS + ["", "1"] * 12
    server_ids = [shard] * 6 + [1, 3, 4, 5]
    packed_names = [
        *sample_values(PACKED_TABLES * 2),
        f"only_{shard}",
        f"auction_{shard}",
    ]
    return {
        "player": make_keyed_rows(
            PLAYER_IDS, NAMES, server_ids, USERNAMES, SMALL_INTS, TIMESTAMPS
        ),
        "user_account": make_keyed_rows(USERNAMES, TEXTS, TIMESTAMPS),
        "tong": make_keyed_rows(range(24), NAMES, player_ids, NAMES, TEXTS, TIMESTAMPS),
        "letters": make_keyed_rows(
            LETTER_IDS,
            SMALL_INTS,
            TIMESTAMPS,
            TEXTS,
            TEXTS,
            SMALL_INTS,
            JSON_TEXTS,
            SMALL_INTS,
            TIMESTAMPS,
            TIMESTAMPS,
            TEXTS,
            SMALL_INTS,
        ),
        "letters_player": make_duplicate_rows(
            80, player_ids, LETTER_IDS, SMALL_INTS[1:], TIMESTAMPS[3:]
        ),
        "money_tree_reward": make_keyed_rows(TEXT_IDS, POOL_AMOUNTS, JSON_TEXTS),
        "wealth": [
            (
                key,
                *map(
                    rng.choice,
                    (
                        player_ids,
                        SMALL_INTS,
                        [-5, 0, 2**31 - 1],
                        SMALL_INTS,
                        TIMESTAMPS,
                    ),
                ),
            )
            for key in sample_values([*TEXT_IDS, *map(str, range(100, 240))])
        ],
        "master_relation": make_keyed_rows(
            COUNTER_IDS, player_ids, player_ids, SMALL_INTS, TIMESTAMPS
        ),
        "master_daily_target": make_duplicate_rows(
            50, COUNTER_IDS, [1, 2], SMALL_INTS, TIMESTAMPS
        ),
        "title_fight": make_keyed_rows(
            PLAYER_IDS, SMALL_INTS, [0, 2**63 - 1], SMALL_INTS, SMALL_INTS
        ),
        "player_fashion": make_duplicate_rows(20, player_ids, TEXTS, TIMESTAMPS),
        "minor_rows": [
            (
                name,
                *make_row(
                    COUNTER_IDS, COUNTER_IDS, player_ids, COUNTER_ID_TABLES, TIMESTAMPS
                ),
            )
            for name in packed_names
        ]
        * 2,
    }


def arrow_schema(name: str) -> pa.Schema:
    long_type = ARROW_TYPES["long"]
    timestamp_type = ARROW_TYPES["time"]
    if name == "game_server":
        return pa.schema(
            {
                "server_id": long_type,
                "opened_at": timestamp_type,
                "merged_into": long_type,
            }
        )
    if name == "change_log":
        fields = {
            field.name: field.type
            for table in TABLE_SCHEMAS
            for field in arrow_schema(table)
        }
        metadata_fields = {
            column: fields.pop(column) for column in ("table_name", "shard")
        }
        image_type = pa.struct(fields | {"id": long_type, "text_id": pa.string()})
        return pa.schema(
            {
                "seq": long_type,
                "committed_at": timestamp_type,
                "before_row": image_type,
                "after_row": image_type,
            }
            | metadata_fields
        )
    columns = (
        column.split() for column in f"{TABLE_SCHEMAS[name]}, shard int".split(", ")
    )
    return pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in columns]
    )


class Dataset:
    """A folder of Parquet source tables, exposed as Python rows and DuckDB views."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list[dict]]) -> Dataset:
        """Write the tables as Parquet. Missing columns are null and omitted tables are empty."""
        folder.mkdir(exist_ok=True)
        for name in ALL_TABLES:
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    def partitioned_copy(self, folder: Path) -> str:
        """Write a copy in reverse row order, partitioned by shard and split across files to mimic a cluster layout."""
        for name, rows in self.tables.items():
            for part in (rows[::-2], rows[-2::-2]):
                table = pa.Table.from_pylist(part, arrow_schema(name))
                partition_columns = [
                    column for column in table.schema.names if column == "shard"
                ]
                pq.write_to_dataset(
                    table, folder / f"{name}.parquet", partition_cols=partition_columns
                )
        return str(folder)

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return {
            name: pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            for name in ALL_TABLES
        }

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in ALL_TABLES:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(sql).to_arrow_table()
