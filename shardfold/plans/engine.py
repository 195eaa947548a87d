"""Merge a fleet according to a policy, building one lazy DataFrame per table and writing them concurrently."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.merge import ORIGIN_METADATA, SHARD, STEP, TABLE, Merge
from shardfold.operators.changes import AFTER, BEFORE
from shardfold.operators.checks import Keys
from shardfold.operators.combine import (
    SchemaMismatch,
    align_to_schema,
    schema_differences,
)
from shardfold.plans.policy import Policy, PolicyError
from shardfold.plans.repairs import Repair, TagShard
from shardfold.plans.rules import ColumnRequirements, Rule, Skip
from shardfold.runtime import (
    map_concurrently,
    literal_table,
    once_each,
    quoted,
    unused_column_name,
)
from shardfold.sources.database import Database
from shardfold.sources.shards import Fleet

logger = logging.getLogger(__name__)


def plan_merge(
    spark: SparkSession, fleet: Fleet, merge: Merge, policy: Policy
) -> MergePlan:
    """Resolve and validate each table's repairs and rule. Raises `PolicyError` before any write if one is invalid."""
    plan = MergePlan.under(policy, spark, fleet, merge)
    if errors := [
        f"{name}: {error}"
        for name in plan.rules
        for error in _find_policy_errors(plan, name)
    ]:
        raise PolicyError("; ".join(errors))
    if plan.skipped:
        logger.warning(
            "These tables will not be merged into shard %s: %s",
            merge.primary,
            plan.skipped,
        )
    return plan


def _find_policy_errors(plan: MergePlan, name: str) -> list[str]:
    schema = plan.fleet.schema(name)
    for repair in plan.repairs.get(name, ()):
        errors = [*_find_schema_errors(schema, repair.needs(), type(repair).__name__)]
        if plan.merge.absorbed_before and not repair.repeatable:
            errors.append(
                f"{type(repair).__name__} would be applied again to rows that were absorbed before"
            )
        for table, requirements in repair.reads().items():
            if table in plan.fleet.names(plan.merge.shards):
                errors += _find_schema_errors(
                    plan.fleet.schema(table), requirements, type(repair).__name__
                )
            else:
                errors.append(f"there is no table {table}")
        if errors:
            return errors
        schema = repair.layout(literal_table(plan.spark, [], schema)).schema
    rule = plan.rules[name]
    return [*_find_schema_errors(schema, rule.needs(), f"the rule {rule.label}")] + [
        f"the table {table} must be merged too, under the rule {rule_type.__name__}"
        for table, rule_type in rule.reads().items()
        if not isinstance(plan.rules.get(table), rule_type)
    ]


def _find_schema_errors(
    schema: StructType, requirements: ColumnRequirements, required_by: str
) -> Iterator[str]:
    for column, expected_type in requirements.items():
        if column not in schema.names:
            yield f"there is no column {column}"
        elif not isinstance(schema[column].dataType, expected_type):
            yield f"{required_by} cannot use {column} of type {schema[column].dataType.simpleString()}"


@dataclass
class MergePlan:
    """Defines the output tables of one merge, for any number of absorbed shards. Sources are never modified.

    `packed_tables` are stored in the fleet's packed table, need no repairs, and have row-wise rules.
    They are merged together in a single scan. All others are `separate_tables`.
    `finished` holds tables that the caller has post-processed, which override the result of `carried`.
    """

    spark: SparkSession
    fleet: Fleet
    merge: Merge
    rules: Mapping[str, Rule]
    repairs: Mapping[str, Sequence[Repair]] = field(default_factory=dict)
    finished: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.skipped = [
            name for name, rule in self.rules.items() if isinstance(rule, Skip)
        ]
        self.outputs = [
            name for name, rule in self.rules.items() if not isinstance(rule, Skip)
        ]
        self.separate_tables = [
            name
            for name, rule in self.rules.items()
            if name in self.fleet.tables
            or name in self.repairs
            or rule.rewrites
            or rule.adds_rows
        ]
        self.packed_tables = [
            name for name in self.rules if name not in self.separate_tables
        ]
        # Memoize repairs and rule fitting: they can trigger Spark jobs, and both writing and row accounting need them.
        self._repaired = once_each(self._repair)
        self.fitted_rule = once_each(
            lambda name: self.rules[name].fitted(self.source(name), self.merge)
        )

    @classmethod
    def under(
        cls, policy: Policy, spark: SparkSession, fleet: Fleet, merge: Merge
    ) -> MergePlan:
        """Build a plan like `plan_merge`, skipping validation. The policy must be known to be valid for the tables."""
        primary_tables = set(fleet.names([merge.primary]))
        rules = {}
        repairs = {}
        for name in fleet.names(merge.shards):
            if (entry := policy.entry_for(name)) is not None:
                rules[name] = (
                    entry.rule
                    if name in primary_tables or policy.adopt_new_tables
                    else Skip()
                )
                if entry.repairs and not isinstance(rules[name], Skip):
                    repairs[name] = entry.repairs
        return cls(spark, fleet, merge, rules, repairs)

    def over(self, fleet: Fleet) -> MergePlan:
        """Return a plan with the same merge and rules for another fleet that has the same tables and needs no repairs."""
        return MergePlan(self.spark, fleet, self.merge, self.rules)

    def finishing(self, tables: Mapping[str, DataFrame]) -> MergePlan:
        """Return a copy with `tables` added to `finished`. It shares the memoized repaired tables and fitted rules."""
        plan = copy(self)
        plan.finished = {**self.finished, **tables}
        return plan

    def source(self, name: str) -> DataFrame:
        """Return the table's rows from the participating shards, with repairs applied."""
        return self._repaired(name)

    def schema(self, name: str) -> StructType:
        """Return the schema of the merged table."""
        if name not in self.repairs:
            return self.fleet.schema(name)
        return reduce(
            lambda df, repair: repair.layout(df),
            self.repairs[name],
            self.fleet.table(name),
        ).schema

    def unique_keys(self, source_keys: Keys) -> Keys:
        """Return the merged tables' unique keys: the server-enforced keys, extended with any `TagShard` columns."""
        return {
            name: (
                *key_cols,
                *(
                    repair.column
                    for repair in self.repairs.get(name, ())
                    if isinstance(repair, TagShard)
                ),
            )
            for name, key_cols in source_keys.items()
            if key_cols and name in self.outputs
        }

    def carried(self, name: str) -> DataFrame:
        """Return the rows of the merged table that originate from the source shards."""
        if name in self.finished:
            return self.finished[name]
        df = self.source(name)
        kept_col = unused_column_name("_kept", df)
        return (
            self._judged_and_changed(df, name, kept_col).filter(kept_col).drop(kept_col)
        )

    def generated(self, name: str) -> DataFrame:
        """Return the rows generated by the table's rule, each as a `row` struct with the `step` that adds it."""
        rule = self.rules[name]
        additions_df = rule.additions(self)
        aligned_cols = align_to_schema(
            additions_df.drop(STEP).columns, self.schema(name)
        )
        step_col = unused_column_name(STEP, self.fleet.table(name))
        df = additions_df.select(*aligned_cols, F.col(STEP).alias(step_col)).filter(
            rule.keeps(self.merge)
        )
        return df.select(
            F.col(step_col).alias(STEP), F.struct("*").dropFields(step_col).alias("row")
        )

    def merged(self, name: str) -> DataFrame:
        """Return the full merged table. Raises `SchemaMismatch` if its rule drops, adds or retypes a column."""
        df = self.carried(name)
        if differences := schema_differences(self.schema(name), df.schema):
            raise SchemaMismatch(
                f"merging would change the columns of {name}: {'; '.join(differences)}"
            )
        return (
            df.unionByName(self.generated(name).select("row.*"))
            if self.rules[name].adds_rows
            else df
        )

    def trace(self, name: str) -> DataFrame:
        """Return each row's image `before` and `after` the merge. The before image is kept in a column to avoid a join."""
        df = self.source(name)
        row_image = F.struct(*map(quoted, df.columns))
        before_col = unused_column_name("_before", df)
        kept_col = unused_column_name("_kept", df)
        transformed_df = self._judged_and_changed(
            df.withColumn(before_col, row_image), name, kept_col
        )
        images_df = transformed_df.select(
            F.col(before_col).alias(BEFORE),
            F.when(F.col(kept_col), row_image).alias(AFTER),
        )
        if self.rules[name].adds_rows:
            return images_df.unionByName(
                self.generated(name).select(F.col("row").alias(AFTER)),
                allowMissingColumns=True,
            )
        return images_df

    def packed_source(self) -> DataFrame:
        """Return the rows of all `packed_tables` from the participating shards."""
        return self.merge.select(self.fleet.packed).filter(
            F.col(TABLE).isin(self.packed_tables)
        )

    def packed_keeps(self) -> Column:
        """Return a filter condition for the rows of `packed_source` that their table's rule keeps."""
        keep_condition = F.lit(False)
        for rule, table_filter in self._packed_rules().items():
            keep_condition |= table_filter & rule.keeps(self.merge)
        return keep_condition

    def packed_changes(self) -> dict[str, Column]:
        """Return an update expression for each column of `packed_source` that a table's rule can change."""
        updates = {}
        for rule, table_filter in self._packed_rules().items():
            for column, new_value in rule.changes(
                self.merge, self.fleet.packed.schema
            ).items():
                updates[column] = F.when(table_filter, new_value).otherwise(
                    updates.get(column, F.col(column))
                )
        return updates

    def merged_packed(self) -> DataFrame:
        """Merge all `packed_tables` in a single scan, without a shuffle."""
        return (
            self.packed_source()
            .filter(self.packed_keeps())
            .withColumns(self.packed_changes())
        )

    def write(self, database: Database) -> None:
        """Write every merged table, including those that end up empty."""
        database.require_free(self.outputs)
        map_concurrently(self.spark, partial(self.write_unit, database), self.units())

    def units(self) -> list[tuple[str, ...]]:
        """Group the output tables by Spark write job: one for all packed tables and one for each other table."""
        packed_unit = tuple(name for name in self.packed_tables if name in self.outputs)
        separate_units = [
            (name,) for name in self.separate_tables if name in self.outputs
        ]
        return [packed_unit, *separate_units] if packed_unit else separate_units

    def write_unit(self, database: Database, unit: tuple[str, ...]) -> None:
        if unit[0] in self.packed_tables:
            database.write_packed(
                unit, self.merged_packed().withMetadata(SHARD, ORIGIN_METADATA)
            )
        else:
            database.write(
                unit[0], self.merged(unit[0]).withMetadata(SHARD, ORIGIN_METADATA)
            )

    def _repair(self, name: str) -> DataFrame:
        df = self.merge.select(self.fleet.table(name))
        for repair in self.repairs.get(name, ()):
            df = repair.apply(df, self.fleet, self.merge)
        return df

    def _judged_and_changed(self, df: DataFrame, name: str, kept_col: str) -> DataFrame:
        """Apply the table's rule and flag rows in `kept_col` without filtering, since rewrites need the dropped rows too."""
        rule = self.fitted_rule(name)
        flagged_df = df.withColumn(kept_col, rule.keeps(self.merge))
        return rule.rewrite(flagged_df, self.merge).withColumns(
            rule.changes(self.merge, df.schema)
        )

    def _packed_rules(self) -> dict[Rule, Column]:
        """Map each distinct rule of the packed tables to a filter for the rows it applies to."""
        tables_by_rule = defaultdict(list)
        for name in self.packed_tables:
            tables_by_rule[self.rules[name]].append(name)
        return {
            rule: F.col(TABLE).isin(names) for rule, names in tables_by_rule.items()
        }
