"""Per-table merge rules.

A rule has up to four parts. `keeps` and `changes` are row-level column expressions, so the rules
of many packed tables can share a single scan. `rewrite` may use the whole table but must not add or
remove rows, and `additions` generates new rows. Because only `keeps` and `additions` affect the
row count, a merged table's expected count can be computed without running its joins.

To add a custom rule, subclass `Rule` as a frozen dataclass. To use it in policy files, also
register it in `policy.RULE_KINDS`.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import TYPE_CHECKING, ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from shardfold.functions.numbers import shift_key
from shardfold.functions.text import has_prefix, is_blank
from shardfold.merge import SHARD, Merge
from shardfold.operators.guilds import GuildRenaming, find_guild_conflicts, merge_guilds
from shardfold.operators.names import merge_players
from shardfold.operators.notices import Notice, build_conflict_deliveries, merge_notices
from shardfold.operators.pools import PoolColumns, fold_latest

if TYPE_CHECKING:
    from shardfold.plans.engine import MergePlan

# Maps each required column name to its accepted data type class or classes.
ColumnRequirements = dict[str, type[DataType] | tuple[type[DataType], ...]]


@dataclass(frozen=True)
class Rule:
    # The rule's display name in reports.
    label: ClassVar[str]

    def needs(self) -> ColumnRequirements:
        """Return the required columns and their types."""
        return {}

    def reads(self) -> dict[str, type[Rule]]:
        """Return the other tables that `additions` reads, with the rule type required for each."""
        return {}

    def keeps(self, merge: Merge) -> Column:
        """Return a predicate on unmodified source rows that selects those to keep. It never evaluates to null."""
        return F.lit(True)

    def changes(self, merge: Merge, schema: StructType) -> dict[str, Column]:
        """Return update expressions keyed by column name."""
        return {}

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        """Apply a transformation that may depend on other rows, without adding or removing any."""
        return df

    def fitted(self, df: DataFrame, merge: Merge) -> Rule:
        """Return this rule with any state it needs precomputed from the table. A plan calls this only once."""
        return self

    def additions(self, plan: MergePlan) -> DataFrame | None:
        """Return any rows to insert, each with its `shard` and the `step` that adds it."""
        return None

    @property
    def rewrites(self) -> bool:
        return type(self).rewrite is not Rule.rewrite

    @property
    def adds_rows(self) -> bool:
        return type(self).additions is not Rule.additions


@dataclass(frozen=True)
class Append(Rule):
    """Keep the rows of all shards."""

    label = "append"


@dataclass(frozen=True)
class KeepPrimary(Rule):
    """Keep only the primary shard's rows."""

    label = "keep"

    def keeps(self, merge: Merge) -> Column:
        return merge.from_primary()


@dataclass(frozen=True)
class CounterFloor:
    """The minimum ID that a counter may issue next."""

    counter: str
    next_id: int


@dataclass(frozen=True)
class RaiseCounters(KeepPrimary):
    """Keep the primary shard's ID counters, raising each `value` to at least the floor configured for its `name`."""

    label = "counters"
    name: str
    value: str
    floors: tuple[CounterFloor, ...]

    def needs(self) -> ColumnRequirements:
        return {self.name: StringType, self.value: IntegralType}

    def changes(self, merge: Merge, schema: StructType) -> dict[str, Column]:
        new_value = F.col(self.value)
        for floor in self.floors:
            min_value = shift_key(
                F.lit(floor.next_id), F.lit(0), schema[self.value].dataType
            )
            new_value = F.when(
                F.col(self.name) == floor.counter, F.greatest(self.value, min_value)
            ).otherwise(new_value)
        return {self.value: new_value}


@dataclass(frozen=True)
class Reset(Rule):
    """Truncate the table."""

    label = "reset"

    def keeps(self, merge: Merge) -> Column:
        return F.lit(False)


@dataclass(frozen=True)
class Skip(Reset):
    """Exclude the table from the merged database, but list it in the report."""

    label = "skip"


@dataclass(frozen=True)
class ShiftKeys(Rule):
    """Increase the absorbed shards' keys by `offset` multiplied by the merge step or the shard number."""

    label = "shift"
    columns: tuple[str, ...]
    offset: int
    times: Literal["step", "shard"] = "step"

    def needs(self) -> ColumnRequirements:
        return dict.fromkeys(self.columns, (IntegralType, DecimalType))

    def changes(self, merge: Merge, schema: StructType) -> dict[str, Column]:
        if self.times == "step":
            offset = merge.offset(self.offset)
        else:
            offset = F.when(merge.from_primary(), 0).otherwise(
                F.try_multiply(SHARD, F.lit(self.offset).cast("bigint"))
            )
        return {
            name: shift_key(F.col(name), offset, schema[name].dataType)
            for name in self.columns
        }


@dataclass(frozen=True)
class DropBlanks(Rule):
    """Drop rows whose key is an empty string. If `spare_primary` is set, only absorbed shards are filtered."""

    label = "blanks"
    column: str
    spare_primary: bool = False

    def needs(self) -> ColumnRequirements:
        return {self.column: StringType}

    def keeps(self, merge: Merge) -> Column:
        is_not_blank = ~is_blank(self.column, merge.collation)
        return (
            is_not_blank | merge.from_primary() if self.spare_primary else is_not_blank
        )


@dataclass(frozen=True)
class DropRobots(Rule):
    """Drop rows whose key starts with `prefix` from all shards."""

    label = "robots"
    column: str
    prefix: str

    def needs(self) -> ColumnRequirements:
        return {self.column: StringType}

    def keeps(self, merge: Merge) -> Column:
        return ~has_prefix(self.column, self.prefix, merge.collation)


@dataclass(frozen=True)
class FoldLatest(KeepPrimary):
    """Keep the primary shard's rows, and merge each absorbed shard's latest pool into the primary's latest pool."""

    label = "fold"
    key: str
    amount: str
    payload: str

    def needs(self) -> ColumnRequirements:
        return {self.key: DataType, self.amount: NumericType, self.payload: StringType}

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        return fold_latest(df, merge, PoolColumns(self.key, self.amount, self.payload))


@dataclass(frozen=True)
class RenamePlayers(Rule):
    """Add a suffix to the duplicate names of players whose `home` server is being absorbed."""

    label = "rename"
    name: str
    home: str

    def needs(self) -> ColumnRequirements:
        return {self.name: StringType, self.home: IntegralType}

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        return merge_players(df, merge, self.name, self.home, audit=None)


@dataclass(frozen=True)
class RenameGuilds(Rule):
    """Add a suffix to conflicting guild names on both sides, and to conflicting leader names on the absorbed side."""

    label = "rename"
    name: str
    owner: str
    leader: str
    by_owner: bool = True
    suffix_primary_once: bool = False

    def needs(self) -> ColumnRequirements:
        return {self.name: StringType, self.owner: DataType, self.leader: StringType}

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        return merge_guilds(df, merge, GuildRenaming(**asdict(self)))

    def fitted(self, df: DataFrame, merge: Merge) -> RenameConflictingGuilds:
        renaming = GuildRenaming(**asdict(self))
        return RenameConflictingGuilds(
            renaming, find_guild_conflicts(df, merge, renaming)
        )


@dataclass(frozen=True)
class RenameConflictingGuilds(Rule):
    """`RenameGuilds` with a table's precomputed conflicts, reused for both renaming and compensation mail."""

    label = RenameGuilds.label
    renaming: GuildRenaming
    clashes: DataFrame

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        return merge_guilds(df, merge, self.renaming, self.clashes)


@dataclass(frozen=True)
class ColumnDefault:
    """The default value, as a string, for a generated mail column that would otherwise be null."""

    column: str
    value: str


def _with_defaults(df: DataFrame, defaults: tuple[ColumnDefault, ...]) -> DataFrame:
    return df.withColumns(
        {default.column: F.lit(default.value) for default in defaults}
    )


@dataclass(frozen=True)
class AddLetters(Rule):
    """Add a compensation letter for each side of each merge step."""

    label = "mail"
    notice: Notice
    defaults: tuple[ColumnDefault, ...] = ()

    def needs(self) -> ColumnRequirements:
        return {"id": DataType} | {
            default.column: DataType for default in self.defaults
        }

    def additions(self, plan: MergePlan) -> DataFrame:
        return _with_defaults(
            merge_notices(plan.spark, plan.merge, self.notice), self.defaults
        )


@dataclass(frozen=True)
class AddDeliveries(Rule):
    """Deliver compensation letters to the owners of conflicting guilds, and drop rows with a blank recipient."""

    label = "mail"
    notice: Notice
    guild_table: str
    defaults: tuple[ColumnDefault, ...] = ()

    def needs(self) -> ColumnRequirements:
        default_columns = {default.column: DataType for default in self.defaults}
        return {"player_id": StringType, "letter_id": DataType} | default_columns

    def reads(self) -> dict[str, type[Rule]]:
        return {self.guild_table: RenameGuilds}

    def keeps(self, merge: Merge) -> Column:
        return ~is_blank("player_id", merge.collation)

    def additions(self, plan: MergePlan) -> DataFrame:
        conflicts_df = plan.fitted_rule(self.guild_table).clashes
        return _with_defaults(
            build_conflict_deliveries(
                conflicts_df, "owner_id", plan.merge, self.notice
            ),
            self.defaults,
        )
