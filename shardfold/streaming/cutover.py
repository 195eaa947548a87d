"""Keep a merged database in sync with its running servers to minimize cutover downtime.

The servers publish change data capture (CDC) events with a `seq` number and JSON row images `before` and
`after`; inserts have no `before` and deletes have no `after`. Each event is treated as retracting one full
row and adding another. This requires no primary key, which several tables lack, and makes the result
independent of event order. Redelivered events are deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shardfold.game import CHECKED_KEYS, LIVE_POLICY, PAIR_MERGE
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.changes import AFTER, BEFORE
from shardfold.operators.checks import Keys
from shardfold.operators.combine import sum_by_key
from shardfold.plans.engine import MergePlan, plan_merge
from shardfold.plans.policy import Policy
from shardfold.plans.publish import publish_if_valid
from shardfold.runtime import map_concurrently, literal_table, quoted, run_concurrently
from shardfold.sources.change_log import SEQ, to_change_events
from shardfold.sources.database import FolderDatabase
from shardfold.sources.releases import (
    RETRACTED,
    UNMATCHED,
    LiveDatabase,
    Release,
    StoredTable,
)
from shardfold.sources.shards import CHANGE_LOG, PACKED, Fleet, open_fleet
from shardfold.sources.workspace import new_scratch_folder, materialize
from shardfold.streaming.inbox import (
    run_available_now,
    read_inbox,
    replay,
    create_replay_target,
)
from shardfold.streaming.sink import QUARANTINE, exactly_once_writer

EVENT_SCHEMA = (
    f"{TABLE} string, {SHARD} int, {SEQ} bigint, {BEFORE} string, {AFTER} string"
)

# The state stores each table under one or both prefixes, plus the sequence numbers of applied events.
_MERGED = "merged."
_UNMERGED = "unmerged."
_APPLIED = "applied"


def live_merge_cutover(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge the dumps, stream the change log into the result, and cut over if every check passes."""
    fleet = open_fleet(spark, source, merge.shards)
    live_db = create_replay_target(spark, target)
    migration = LiveMerge(
        spark, f"{live_db.location}/migration", inbox=new_scratch_folder(spark, "inbox")
    )
    migration.seed(fleet, merge, LIVE_POLICY)
    events_df = to_change_events(FolderDatabase(spark, source).read(CHANGE_LOG), fleet)
    replay(migration.follow(), {migration.inbox: events_df}, batches=2)
    return migration.cut_over(live_db, CHECKED_KEYS)


class LiveMerge:
    """An incremental merge that consumes change events from `inbox` and stores its state at `location`.

    The cost of a batch is proportional to its event count. For most tables, including the large ones, each
    changed row passes through the table's repairs and merge rule and is appended. Tables whose rules compare
    rows are kept up to date unmerged, and are merged on demand. Events that can't be applied are written to
    the state's `quarantine` table, with the reason in `problem`.
    """

    def __init__(self, spark: SparkSession, location: str, inbox: str) -> None:
        self.spark = spark
        self.state = LiveDatabase(spark, location)
        self.inbox = inbox

    def seed(self, snapshot: Fleet, merge: Merge, policy: Policy) -> None:
        """Load the initial snapshot of the servers' tables, taken at the point where the change events start."""
        plan_merge(self.spark, snapshot, merge, replace(policy, adopt_new_tables=True))
        internal_schemas = {
            QUARANTINE: f"{EVENT_SCHEMA}, problem string",
            _APPLIED: f"{SHARD} int, {SEQ} bigint",
        }
        empty = Release(
            self.spark,
            tables={
                n: StoredTable(StructType.fromDDL(ddl))
                for n, ddl in internal_schemas.items()
            },
        )
        schemas = {name: df.schema.jsonValue() for name, df in snapshot.stored.items()}
        state = empty.noting(
            merge=merge.to_json(), policy=policy.to_json(), layouts=schemas, holders={}
        )
        inserts = snapshot.transformed(
            lambda df: merge.select(df).withColumn(RETRACTED, F.lit(False))
        )
        self.state.publish(self._absorb(state, inserts))

    def follow(self) -> DataStreamWriter:
        """Build the stream writer that applies incoming events, ignoring shards outside the merge."""
        return exactly_once_writer(
            read_inbox(self.spark, self.inbox, EVENT_SCHEMA), self.state, self._apply
        )

    def merged(self) -> Release:
        """Return the current merged tables, including any created on the primary since the snapshot."""
        state = self.state.current()
        plan = _build_full_plan(state)

        def build_table(name: str) -> StoredTable:
            if _get_merge_mode_deferred(plan, name):
                return self.state.stage({name: plan.merged(name)})[name]
            parts = (
                [state.tables[_MERGED + name]] if _MERGED + name in state.tables else []
            )
            if plan.rules[name].adds_rows:
                parts.append(
                    self.state.stage({name: plan.generated(name).select("row.*")})[name]
                )
            return reduce(StoredTable.plus, parts, StoredTable(plan.schema(name)))

        return Release(
            self.spark, tables=map_concurrently(self.spark, build_table, plan.outputs)
        )

    def cut_over(
        self, target: LiveDatabase, keys: Keys, accept_quarantine: bool = False
    ) -> DataFrame:
        """Apply the remaining events, validate, and publish. Stop the servers and the stream first.

        Returns a report with each table's `row_count`. Nothing is `published` if any table has `duplicate_keys`,
        `quarantined_events`, or `unmatched_retractions` (which indicate a missing event). Pass
        `accept_quarantine` once the quarantined events have been fixed and resent, or confirmed safe to ignore.
        """
        run_available_now(self.follow())
        state = self.state.current()
        merged = self.merged()
        unmerged = {
            name: state.tables[_UNMERGED + name]
            for name in merged.tables
            if _UNMERGED + name in state.tables
        }
        counts_df = sum_by_key(
            [TABLE],
            merged.balance(),
            Release(self.spark, tables=unmerged).balance().select(TABLE, UNMATCHED),
            state.read(QUARANTINE).select(TABLE, F.lit(1).alias("quarantined_events")),
        )
        plan = _build_full_plan(state)
        draft = target.current().replacing(merged.tables)
        error_cols = (
            [UNMATCHED] if accept_quarantine else [UNMATCHED, "quarantined_events"]
        )
        return publish_if_valid(
            target,
            draft,
            counts_df,
            plan.unique_keys(keys),
            plan.merge.collation,
            error_cols,
        )

    def _apply(self, batch_df: DataFrame, state: Release) -> Release:
        batch_df = _merge(state).select(batch_df)
        schemas = _table_schemas(state)
        key = [SHARD, SEQ]
        # Pushing the range filter down to Parquet skips most previously applied sequence numbers.
        min_seq, max_seq = batch_df.agg(F.min(SEQ), F.max(SEQ)).first()
        applied_df = state.read(_APPLIED).filter(F.col(SEQ).between(min_seq, max_seq))
        new_df = (
            batch_df.filter(F.isnotnull(SEQ))
            .dropDuplicates(key)
            .join(applied_df, key, "left_anti")
        )
        checked_df = new_df.unionByName(batch_df.filter(F.isnull(SEQ))).withColumn(
            "problem", _validation_error(schemas)
        )
        events_df = materialize(checked_df, "events")
        valid_df = events_df.filter(F.isnull("problem"))

        changed_tables = {
            name for [name] in valid_df.select(TABLE).distinct().collect()
        }
        standalone_tables = changed_tables & schemas.keys() - {PACKED}
        changes = {
            name: _parse_row_images(
                valid_df.filter(F.col(TABLE) == name), schemas[name]
            )
            for name in standalone_tables
        }
        if changed_tables - standalone_tables:
            changes[PACKED] = _parse_row_images(
                valid_df.filter(~F.col(TABLE).isin(*standalone_tables)), schemas[PACKED]
            )
        internal_tables = {
            QUARANTINE: events_df.filter(F.isnotnull("problem")),
            _APPLIED: valid_df.select(*key),
        }
        apply_changes = partial(self._absorb, state, Fleet.of(changes))
        stage_internal = partial(self.state.stage, internal_tables)
        updated_state, staged_internal = run_concurrently(
            self.spark, apply_changes, stage_internal
        )
        return updated_state.appending(staged_internal)

    def _absorb(self, state: Release, changes: Fleet) -> Release:
        """Stage added and retracted rows. Tables missing from the primary are kept, as it may create them later."""
        merge = _merge(state)
        policy = replace(_policy(state), adopt_new_tables=True)
        shards_by_table = dict(state.notes["holders"])
        for shard in merge.shards:
            shards_by_table |= {
                name: sorted({shard, *shards_by_table.get(name, ())})
                for name in changes.names([shard])
            }
        state = state.noting(holders=shards_by_table)
        plan = MergePlan.under(policy, self.spark, changes, merge)
        entries = filter(None, map(policy.entry_for, shards_by_table))
        dependencies = {
            table
            for entry in entries
            for step in (entry.rule, *entry.repairs)
            for table in step.reads()
        }
        deferred = {
            name for name in plan.outputs if _get_merge_mode_deferred(plan, name)
        }

        parts = [
            changes.table(name).withColumn(TABLE, F.lit(_UNMERGED + name))
            for name in changes.names(merge.shards)
            if name in dependencies | deferred
        ]
        for unit in plan.units():
            if unit[0] in plan.packed_tables:
                parts.append(
                    plan.merged_packed().withColumn(
                        TABLE, F.concat(F.lit(_MERGED), TABLE)
                    )
                )
            elif unit[0] not in deferred:
                parts.append(
                    plan.carried(unit[0]).withColumn(TABLE, F.lit(_MERGED + unit[0]))
                )
        staged = run_concurrently(
            self.spark, *(partial(self.state.stage_changes, df) for df in parts)
        )
        return reduce(Release.appending, staged, state)


def _merge(state: Release) -> Merge:
    return Merge.from_json(state.notes["merge"])


def _policy(state: Release) -> Policy:
    return Policy.from_json(state.notes["policy"])


def _table_schemas(state: Release) -> dict[str, StructType]:
    return {
        name: StructType.fromJson(schema_json)
        for name, schema_json in state.notes["layouts"].items()
    }


def _get_merge_mode_deferred(plan: MergePlan, name: str) -> bool:
    return plan.rules[name].rewrites or not all(
        repair.row_wise for repair in plan.repairs.get(name, ())
    )


def _build_full_plan(state: Release) -> MergePlan:
    """Plan the merge of all tables seen so far. Tables without an unmerged copy contribute only their schema."""
    schemas = _table_schemas(state)
    shards_by_table = state.notes["holders"]

    def read_unmerged(name: str) -> DataFrame:
        if _UNMERGED + name in state.tables:
            return state.read(_UNMERGED + name)
        return literal_table(
            state.spark, [], schemas.get(name) or schemas[PACKED]
        ).drop(TABLE)

    fleet = Fleet(
        {name: read_unmerged(name) for name in shards_by_table}, holders=shards_by_table
    )
    return MergePlan.under(_policy(state), state.spark, fleet, _merge(state))


def _source_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name not in (SHARD, TABLE)])


def _validation_error(schemas: Mapping[str, StructType]) -> Column:
    """Return an event's validation error, or null if it is valid. New tables must match the packed schema."""

    def validate_image(schema: StructType, image_col: str) -> Column:
        source_schema = _source_schema(schema)
        json_keys = F.map_keys(F.from_json(image_col, "map<string, string>"))
        # Passing an option makes Spark parse every field even though only one is used.
        parsed = F.from_json(
            image_col,
            _source_schema(schema).add("_bad", "string"),
            {"columnNameOfCorruptRecord": "_bad"},
        )
        is_malformed = F.isnotnull(image_col) & (
            F.isnull(json_keys) | F.isnotnull(parsed["_bad"])
        )
        has_unknown_column = F.exists(
            json_keys, lambda name: ~name.isin(*source_schema.names)
        )
        return F.when(is_malformed, "unreadable image").when(
            has_unknown_column, "unknown column"
        )

    table_errors = {
        name: F.coalesce(validate_image(schema, BEFORE), validate_image(schema, AFTER))
        for name, schema in schemas.items()
    }
    fallback_error = table_errors.pop(PACKED, F.lit("unknown table"))
    error = F.when(F.isnull(SEQ) | F.isnull(TABLE), "no seq or table")
    for name, table_error in table_errors.items():
        error = error.when(F.col(TABLE) == name, table_error)
    return error.otherwise(fallback_error)


def _parse_row_images(events_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid events into the rows to add to or retract from a stored table."""
    row = F.inline(F.array(F.from_json("image", _source_schema(schema))))
    return (
        events_df.select(
            TABLE,
            SHARD,
            F.posexplode(F.array(BEFORE, AFTER)).alias("position", "image"),
        )
        .filter("image IS NOT NULL")
        .select(TABLE, SHARD, (F.col("position") == 0).alias(RETRACTED), row)
        .select(*map(quoted, schema.names), RETRACTED)
    )
