"""Merge policies, which map table name patterns to rules, and their JSON serialization.

    {
      "entries": [
        {"tables": ["*rank*", "arena"], "rule": "reset"},
        {"tables": ["auction*"], "rule": "shift", "columns": ["id"], "offset": 20000000},
        {"tables": ["user"], "rule": "append", "repairs": [{"repair": "tag_shard", "column": "home", "after": "name"}]},
        {"tables": ["*"], "rule": "append"}
      ]
    }

Additional keys in an entry or repair set the fields of the corresponding rule or repair class.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import MISSING, asdict, dataclass, fields, is_dataclass, replace
from fnmatch import fnmatchcase
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from shardfold.plans import repairs, rules
from shardfold.plans.repairs import Repair
from shardfold.plans.rules import Rule
from shardfold.sources import files

RULE_KINDS: dict[str, type[Rule]] = {
    "append": rules.Append,
    "keep": rules.KeepPrimary,
    "raise_counters": rules.RaiseCounters,
    "reset": rules.Reset,
    "skip": rules.Skip,
    "shift": rules.ShiftKeys,
    "drop_blanks": rules.DropBlanks,
    "drop_robots": rules.DropRobots,
    "fold_latest": rules.FoldLatest,
    "rename_players": rules.RenamePlayers,
    "rename_guilds": rules.RenameGuilds,
    "add_letters": rules.AddLetters,
    "add_deliveries": rules.AddDeliveries,
}
REPAIR_KINDS: dict[str, type[Repair]] = {
    "drop_orphans": repairs.DropOrphans,
    "renumber": repairs.Renumber,
    "qualify_key": repairs.QualifyKey,
    "tag_shard": repairs.TagShard,
}


class PolicyError(ValueError):
    """Raised when a policy is malformed or incompatible with the tables it is applied to."""


@dataclass(frozen=True)
class PolicyEntry:
    """A rule and the repairs that run before it, for tables matching any of the case-sensitive glob patterns."""

    tables: tuple[str, ...]
    rule: Rule
    repairs: tuple[Repair, ...] = ()


@dataclass(frozen=True)
class Policy:
    """Ordered entries, of which the first to match a table's name applies. Unmatched tables are not merged.

    Tables missing from the primary are skipped and reported, unless `adopt_new_tables` is set.
    """

    entries: tuple[PolicyEntry, ...]
    adopt_new_tables: bool = False

    def entry_for(self, table: str) -> PolicyEntry | None:
        return next(
            (
                entry
                for entry in self.entries
                if any(fnmatchcase(table, pattern) for pattern in entry.tables)
            ),
            None,
        )

    def rule_for(self, table: str) -> Rule | None:
        return entry.rule if (entry := self.entry_for(table)) else None

    def repairing(self, repair_by_table: Mapping[str, Repair]) -> Policy:
        """Return a copy of this policy that sets a single repair for each given table, leaving its rule unchanged."""
        overrides = (
            PolicyEntry((table,), self.rule_for(table), (repair,))
            for table, repair in repair_by_table.items()
        )
        return replace(self, entries=(*overrides, *self.entries))

    def to_json(self) -> dict:
        entries = [
            {
                "tables": entry.tables,
                **_to_json(entry.rule, "rule", RULE_KINDS),
                "repairs": [
                    _to_json(repair, "repair", REPAIR_KINDS) for repair in entry.repairs
                ],
            }
            for entry in self.entries
        ]
        return {"entries": entries, "adopt_new_tables": self.adopt_new_tables}

    @classmethod
    def from_json(cls, data: object) -> Policy:
        return _convert(data, cls, "policy")


def read_policy(spark: SparkSession, location: str) -> Policy:
    """Read a policy file. Raises `PolicyError` for an unknown rule or option, or an option of the wrong type."""
    try:
        return Policy.from_json(json.loads(files.read_text(spark, location)))
    except json.JSONDecodeError as error:
        raise PolicyError(f"{location} is not JSON: {error}") from error


def _to_json(step: Rule | Repair, type_key: str, registry: Mapping[str, type]) -> dict:
    names_by_type = {step_type: name for name, step_type in registry.items()}
    if type(step) not in names_by_type:
        raise PolicyError(
            f"{type(step).__name__} must be added to {type_key.upper()}_KINDS before it can be stored"
        )
    return {type_key: names_by_type[type(step)], **asdict(step)}


def _from_json(
    data: dict, type_key: str, registry: Mapping[str, type], json_path: str
) -> Rule | Repair:
    options = dict(data)
    name = options.pop(type_key, None)
    if not isinstance(name, str) or name not in registry:
        raise PolicyError(
            f"{json_path} has the unknown {type_key} {name!r}; the known ones are {', '.join(registry)}"
        )
    return _convert(options, registry[name], json_path)


def _convert(value: object, target_type: type, json_path: str):
    """Validate a JSON value against a type annotation and deserialize it into tuples and dataclasses."""
    if target_type is PolicyEntry and isinstance(value, dict):
        options = dict(value)
        tables = _convert(
            options.pop("tables", None), tuple[str, ...], f"{json_path}.tables"
        )
        entry_repairs = _convert(
            options.pop("repairs", ()), tuple[Repair, ...], f"{json_path}.repairs"
        )
        return PolicyEntry(
            tables, _from_json(options, "rule", RULE_KINDS, json_path), entry_repairs
        )
    if target_type is Repair and isinstance(value, dict):
        return _from_json(value, "repair", REPAIR_KINDS, json_path)
    if is_dataclass(target_type) and isinstance(value, dict):
        known_fields = {field.name: field for field in fields(target_type)}
        if unknown := value.keys() - known_fields.keys():
            raise PolicyError(f"{json_path} has the unknown options {sorted(unknown)}")
        if missing := [
            name
            for name, field in known_fields.items()
            if field.default is MISSING and name not in value
        ]:
            raise PolicyError(f"{json_path} lacks the options {missing}")
        type_hints = get_type_hints(target_type)
        return target_type(
            **{
                name: _convert(option, type_hints[name], f"{json_path}.{name}")
                for name, option in value.items()
            }
        )
    if get_origin(target_type) is tuple and isinstance(value, list | tuple):
        return tuple(
            _convert(item, get_args(target_type)[0], f"{json_path}[{index}]")
            for index, item in enumerate(value)
        )
    if (get_origin(target_type) is Literal and value in get_args(target_type)) or type(
        value
    ) is target_type:
        return value
    raise PolicyError(f"{json_path} cannot be {value!r}")
