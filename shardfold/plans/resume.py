"""A merge that can be interrupted at any point and resumed by another process."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.merge import TABLE, Merge
from shardfold.operators.checks import Keys, reconcile_counts
from shardfold.plans.accounting import expected_counts
from shardfold.plans.engine import plan_merge
from shardfold.plans.policy import Policy
from shardfold.plans.publish import publish_if_valid
from shardfold.runtime import literal_table, run_concurrently
from shardfold.sources import files
from shardfold.sources.database import ROW_COUNT
from shardfold.sources.releases import LiveDatabase, Release, StoredTable
from shardfold.sources.shards import open_fleet


class ResumableMerge:
    """A merge into the live database at `target` that checkpoints its progress in a journal.

    The journal records the merge arguments, including the merge timestamp, and each completed table.
    A table is always built from the unmodified sources into a new directory, and is committed only once
    the journal records it. Resuming is therefore idempotent: no repair, append, key shift, rename or
    mail is applied twice. Tables are published atomically after their row counts and keys are validated.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = LiveDatabase(spark, target)
        self.journal = LiveDatabase(spark, f"{target}/journal")

    def has_begun(self) -> bool:
        return self.journal.current().number > 0

    def begin(
        self,
        source: str,
        merge: Merge,
        policy: Policy,
        keys: Keys,
        tables: Collection[str] | None = None,
    ) -> None:
        """Record the merge arguments. Raises `FileExistsError` if the target already has a journal."""
        plan_merge(
            self.spark,
            open_fleet(self.spark, source, merge.shards, tables),
            merge,
            policy,
        )
        arguments = {
            "source": files.qualify_path(self.spark, source),
            "merge": merge.to_json(),
            "policy": policy.to_json(),
            "keys": dict(keys),
            "tables": None if tables is None else list(tables),
        }
        self.journal.publish(Release(self.spark).noting(**arguments, expected={}))

    def steps(self) -> Iterator[str]:
        """Run the remaining work, yielding a status message after each durable step."""
        if not self.has_begun():
            raise FileNotFoundError(
                f"no merge has been begun at {self.target.location}"
            )
        if self._is_published():
            return
        checkpoint = self.journal.current()
        merge = Merge.from_json(checkpoint.notes["merge"])
        fleet = open_fleet(
            self.spark,
            checkpoint.notes["source"],
            merge.shards,
            checkpoint.notes["tables"],
        )
        plan = plan_merge(
            self.spark, fleet, merge, Policy.from_json(checkpoint.notes["policy"])
        )
        for unit in plan.units():
            if not checkpoint.tables.keys() >= set(unit):
                staging = self.journal.staging()
                collect_counts = expected_counts(plan, unit).collect
                write_unit = partial(plan.write_unit, staging, unit)
                expected = checkpoint.notes["expected"] | dict(
                    run_concurrently(self.spark, collect_counts, write_unit)[0]
                )
                yield f"wrote {', '.join(unit)}"
                staged_tables = {
                    name: StoredTable(plan.schema(name), (staging.folder(name),))
                    for name in unit
                }
                checkpoint = self.journal.publish(
                    checkpoint.replacing(staged_tables).noting(expected=expected)
                )
                yield f"finished {', '.join(unit)}"

        expected = literal_table(
            self.spark,
            checkpoint.notes["expected"].items(),
            f"{TABLE} string, {ROW_COUNT} bigint",
        )
        counts_df = reconcile_counts(expected, checkpoint.row_counts()).drop(
            "counts_match"
        )
        draft = (
            self.target.current()
            .replacing(checkpoint.tables)
            .noting(merged_by=self.journal.location)
        )
        keys = plan.unique_keys(checkpoint.notes["keys"])
        self._checks = publish_if_valid(
            self.target, draft, counts_df, keys, merge.collation
        )
        yield "published" if self._is_published() else "refused"

    def finish(self) -> list[str]:
        """Run to completion and return the steps executed, or an empty list if the merge was already published."""
        return list(self.steps())

    def report(self) -> DataFrame:
        """Finish the merge and return `row_count` and `duplicate_keys` per table, with the overall `published` flag."""
        if self.finish():
            return self._checks.select(
                TABLE,
                F.col("stored_rows").alias(ROW_COUNT),
                "duplicate_keys",
                "published",
            )
        success_columns = {
            "duplicate_keys": F.lit(0).cast("bigint"),
            "published": F.lit(True),
        }
        return self.journal.current().row_counts().withColumns(success_columns)

    def _is_published(self) -> bool:
        return self.target.current().notes.get("merged_by") == self.journal.location
