"""Write-audit-publish workflow: a live database never exposes a partial or invalid merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.functions.collation import Collation
from shardfold.merge import TABLE
from shardfold.operators.checks import (
    Keys,
    find_duplicate_values,
    key_values,
    reconcile_counts,
    require_matching_counts,
)
from shardfold.operators.combine import sum_by_key
from shardfold.plans.accounting import write_and_count
from shardfold.plans.engine import MergePlan
from shardfold.sources.database import FolderDatabase
from shardfold.sources.releases import LiveDatabase, Release, StoredTable
from shardfold.sources.workspace import save


def stage_and_publish(
    live_db: LiveDatabase,
    tables: Mapping[str, DataFrame],
    expected: DataFrame,
    keys: Keys | None = None,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Stage, validate and atomically publish the given tables, and return the validation report.

    `expected` holds the `row_count` for each `table_name`. A different staged row count indicates a
    pipeline error and raises `CountMismatch`. Duplicate `keys` are a data quality issue instead: the
    report counts them in `duplicate_keys` and sets `published` to false.
    """
    base_release = live_db.current()
    staging = live_db.staging()
    schemas = {name: df.schema for name, df in staging.write_all(tables).items()}
    return _publish_staged(
        live_db, base_release, staging, schemas, expected, keys or {}, collation
    )


def publish_merge(
    live_db: LiveDatabase,
    plan: MergePlan,
    keys: Keys,
    expected: DataFrame | None = None,
    **notes: object,
) -> DataFrame:
    """Publish all tables of a merge as in `stage_and_publish`, storing `notes` as release metadata.

    If omitted, `expected` is computed from the plan's sources and rules.
    """
    base_release = live_db.current().noting(**notes)
    staging = live_db.staging()
    if expected is None:
        expected = write_and_count(plan, staging)
    else:
        plan.write(staging)
    schemas = {name: plan.schema(name) for name in plan.outputs}
    return _publish_staged(
        live_db, base_release, staging, schemas, expected, keys, plan.merge.collation
    )


def publish_if_valid(
    live_db: LiveDatabase,
    draft: Release,
    counts_df: DataFrame,
    keys: Keys,
    collation: Collation,
    error_columns: Sequence[str] = (),
) -> DataFrame:
    """Publish a draft release unless it has duplicate keys or any of `error_columns` in `counts_df` is positive.

    Returns `counts_df` aggregated by table, with `duplicate_keys` and `published` added. Raises
    `CountMismatch` if `expected_rows` is present and differs from `stored_rows`.
    """
    check_dfs = [counts_df.withColumn("duplicate_keys", F.lit(0))]
    if keys:
        staged_keys_df = key_values(
            {name: draft.read(name) for name in keys}, keys, collation
        )
        duplicates_df = find_duplicate_values(staged_keys_df, [TABLE, "key_value"])
        check_dfs.append(duplicates_df.select(TABLE, F.lit(1).alias("duplicate_keys")))
    report_df = save(
        sum_by_key([TABLE], *check_dfs), f"{live_db.staging().location}/checks"
    )
    if "expected_rows" in report_df.columns:
        require_matching_counts(report_df)
    is_valid = report_df.filter(
        " OR ".join(f"{column} > 0" for column in ("duplicate_keys", *error_columns))
    ).isEmpty()
    if is_valid:
        live_db.publish(draft)
    return report_df.withColumn("published", F.lit(is_valid))


def _publish_staged(
    live_db: LiveDatabase,
    base_release: Release,
    staging: FolderDatabase,
    schemas: Mapping[str, StructType],
    expected: DataFrame,
    keys: Keys,
    collation: Collation,
) -> DataFrame:
    draft = base_release.replacing(
        {
            name: StoredTable(schema, (staging.folder(name),))
            for name, schema in schemas.items()
        }
    )
    counts_df = reconcile_counts(expected, staging.row_counts(schemas)).drop(
        "counts_match"
    )
    report_df = publish_if_valid(live_db, draft, counts_df, keys, collation)
    return report_df.select(
        TABLE, F.col("stored_rows").alias("staged_rows"), "duplicate_keys", "published"
    )
