"""Skew-aware left join, used by every operator that joins on a potentially hot key.

One player, letter or name can account for a third of a table, and a plain join sends all of those rows
to one task. Adaptive query execution (AQE) can split a skewed partition, but not when the other side is
aggregated on the join key, as lookup tables nearly always are. `attach` therefore salts the join:

* If either side's input is within the broadcast threshold, the join is not salted.
* Otherwise one scan of the key columns finds the hot keys. Their rows are distributed by content hash,
  and only their lookup rows are replicated. The salt is deterministic, so task retries are safe.
* The salt also forces a shuffle on both sides. That lets AQE handle the remaining skew from
  moderately frequent keys and large numbers of identical rows.

Join keys are first cast to a common type, so that the salt is consistent with key equality and the result
does not depend on input size. No broadcast is forced; Spark chooses one when it measures the lookup to be small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    VariantType,
)

from shardfold.functions.collation import Collation
from shardfold.operators.sketches import heavy_hitters
from shardfold.runtime import (
    has_small_inputs,
    quoted,
    require_unused_columns,
    shuffle_partitions,
    unused_column_name,
    union_all,
)

# A key is hot if it has at least this fraction of the rows, so a join has at most 2 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.01
_SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key.

    `on` maps each lookup key column to the matching left-side column. The left-side columns are
    normalized with `collation`; the lookup's keys must already be normalized.

    A string key joined to another type is cast to that type, and matches nothing if the cast fails. If one
    column's Spark type declares a collation, it applies to both sides.
    """

    table: DataFrame
    on: Mapping[str, str]
    collation: Collation = Collation.EXACT


def attach(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup to `rows`, adding its non-key columns. They are null for unmatched rows."""
    joins = [_Join(rows, lookup) for lookup in lookups]
    for join, hot_hashes in zip(joins, _find_hot_keys(rows, joins)):
        rows = join.apply(rows, hot_hashes)
    return rows


def _find_hot_keys(rows: DataFrame, joins: Sequence[_Join]) -> list[list[int] | None]:
    """Return the hot key hashes for each join, or None for a join small enough to skip salting."""
    large_joins = (
        []
        if has_small_inputs(rows)
        else [i for i, join in enumerate(joins) if not has_small_inputs(join.table)]
    )
    hot_keys = []
    if large_joins:
        hash_dfs = (
            rows.select(
                F.lit(i).alias("join"), F.xxhash64(*joins[i].keys).alias("hash")
            )
            for i in large_joins
        )
        hot_keys = heavy_hitters(
            union_all(hash_dfs), "hash", by="join", share=HOT_KEY_FRACTION
        ).collect()
    return [
        (
            [row["hash"] for row in hot_keys if row["join"] == i]
            if i in large_joins
            else None
        )
        for i in range(len(joins))
    ]


class _Join:
    """A lookup join whose left-side `keys` and lookup-side `table_keys` are cast to identical types."""

    def __init__(self, rows: DataFrame, lookup: Lookup) -> None:
        self.keys = []
        self.table_keys = []
        self.types = []
        cast_keys = []
        needs_dedup = False
        for right_col, left_col in lookup.on.items():
            left_type, right_type = (
                rows.schema[left_col].dataType,
                lookup.table.schema[right_col].dataType,
            )
            key_type = _common_type(rows, left_type, right_type)
            key = (
                lookup.collation.key(quoted(left_col))
                if lookup.collation.affects(rows, left_col)
                else F.col(quoted(left_col))
            )
            self.keys.append(key if left_type == key_type else key.try_cast(key_type))
            self.table_keys.append(
                unused_column_name(f"_lookup_key{len(self.types)}", rows, lookup.table)
            )
            self.types.append(key_type)
            key = F.col(quoted(right_col))
            cast_keys.append(
                (key if right_type == key_type else key.try_cast(key_type)).alias(
                    self.table_keys[-1]
                )
            )
            needs_dedup |= right_type != key_type and not all(
                isinstance(t, IntegralType) for t in (right_type, key_type)
            )
        self.values = [
            column for column in lookup.table.columns if column not in lookup.on
        ]
        self.table = lookup.table.select(*cast_keys, *map(quoted, self.values))
        if needs_dedup:
            self.table = self._one_row_per_key()

    def apply(self, rows: DataFrame, hot_hashes: list[int] | None) -> DataFrame:
        require_unused_columns(rows, *self.values)
        left_on = [
            unused_column_name(f"_key{index}", rows, self.table)
            for index in range(len(self.keys))
        ]
        left, right, right_on = (
            rows.withColumns(dict(zip(left_on, self.keys))),
            self.table,
            self.table_keys,
        )
        if hot_hashes is not None:
            num_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
            left_salt, right_salt = (
                unused_column_name(name, left, right)
                for name in ("_salt", "_lookup_salt")
            )
            is_hot = F.xxhash64(*left_on).isin(hot_hashes)
            matches_hot = self._serves_hot(left.select(*left_on), hot_hashes)
            hot_salt = F.pmod(_content_hash(rows), F.lit(num_salts))
            left = left.withColumn(
                left_salt,
                F.when(is_hot, hot_salt).otherwise(
                    self._usual_salt(left_on, num_salts)
                ),
            )
            key_salt = self._usual_salt(right_on, num_salts)
            salts = F.sequence(
                F.when(matches_hot, 0).otherwise(key_salt),
                F.when(matches_hot, num_salts - 1).otherwise(key_salt),
            )
            right, left_on, right_on = (
                right.withColumn(right_salt, F.explode(salts)),
                [*left_on, left_salt],
                [*right_on, right_salt],
            )
        return left.join(
            right, [F.col(a) == F.col(b) for a, b in zip(left_on, right_on)], "left"
        ).drop(*left_on, *right_on)

    def _usual_salt(self, key_cols: Sequence[str], num_salts: int) -> Column:
        """Return the salt for non-hot keys. Collated strings are excluded because Spark hashes their raw bytes."""
        hashable_keys = (
            key
            for key, data_type in zip(key_cols, self.types)
            if not _is_collated(data_type)
        )
        return F.pmod(F.xxhash64(F.lit(0), *hashable_keys), F.lit(num_salts))

    def _serves_hot(self, keys_df: DataFrame, hot_hashes: list[int]) -> Column:
        """Return whether a lookup row matches a hot key. Under a collation, equal keys may have different bytes."""
        if not hot_hashes or not any(map(_is_collated, self.types)):
            return F.xxhash64(*self.table_keys).isin(hot_hashes)
        # Compare each collated column with its hot values independently. This may replicate a few extra rows.
        hot_keys_df = keys_df.filter(F.xxhash64(*keys_df.columns).isin(hot_hashes))
        matches_hot = F.lit(True)
        for left_col, right_col, data_type in zip(
            keys_df.columns, self.table_keys, self.types
        ):
            if _is_collated(data_type):
                hot_values = (
                    hot_keys_df.select(F.col(left_col).cast("binary"))
                    .distinct()
                    .collect()
                )
                matches_hot &= F.col(right_col).isin(
                    *(F.lit(value).cast(data_type) for [value] in hot_values)
                )
        return matches_hot

    def _one_row_per_key(self) -> DataFrame:
        """Deduplicate keys that are equal after casting, such as `07` and `7`. Fail if their other columns differ."""
        values = F.struct(*map(quoted, self.values))
        values_match = F.min(F.xxhash64(F.to_json(values))) == F.max(
            F.xxhash64(F.to_json(values))
        )
        conflict_error = F.raise_error(
            "the lookup has different rows for keys that compare as equal"
        )
        row = (
            F.when(values_match, F.first(values))
            .otherwise(conflict_error)
            .alias("_row")
        )
        deduped_df = (
            self.table.dropna(subset=self.table_keys).groupBy(*self.table_keys).agg(row)
        )
        return deduped_df.select(*self.table_keys, "_row.*")


def _common_type(rows: DataFrame, left: DataType, right: DataType) -> DataType:
    if left == right:
        return left
    if _is_collated(left) and _is_collated(right):
        raise ValueError(
            f"keys of type {left.simpleString()} and {right.simpleString()} cannot be compared"
        )
    if not isinstance(left, StringType) and not isinstance(right, StringType):
        return (
            rows.select(F.coalesce(F.lit(None).cast(left), F.lit(None).cast(right)))
            .schema[0]
            .dataType
        )
    target_type = max(
        left,
        right,
        key=lambda kind: (not isinstance(kind, StringType), _is_collated(kind)),
    )
    return LongType() if isinstance(target_type, IntegralType) else target_type


def _is_collated(kind: DataType) -> bool:
    return isinstance(kind, StringType) and not kind.isUTF8BinaryCollation()


def _content_hash(rows: DataFrame) -> Column:
    fields = (
        f
        for f in rows.schema
        if isinstance(f.dataType, AtomicType)
        and not isinstance(f.dataType, VariantType)
    )
    return F.xxhash64(F.lit(0), *(quoted(field.name) for field in fields))
