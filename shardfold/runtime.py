"""Spark utilities for concurrent jobs, literal tables, unions, column names and input size estimates."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

CONCURRENT_JOBS = 12
_BYTES_PER_PARTITION = 128 * 2**20


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently, so that small tables don't leave the cluster idle, and return their results.

    Each action inherits the caller's job group, tags and scheduler pool. Exceptions propagate only after
    all actions have finished, so no writes are still in progress when the caller handles a failure.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `action` to each distinct item using `run_concurrently`, and return the results keyed by item."""
    unique_items = list(dict.fromkeys(items))
    return dict(
        zip(
            unique_items,
            run_concurrently(spark, *(partial(action, item) for item in unique_items)),
        )
    )


def once_each(work: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize `work` with a per-item lock, so concurrent calls for the same item wait for the first to finish."""
    cached_work, locks = cache(work), {}

    def wrapper(item: Item) -> Result:
        with locks.setdefault(item, Lock()):
            return cached_work(item)

    return wrapper


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. A balanced tree keeps the query plan shallow with hundreds of inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    left_df = union_all(dfs[:midpoint], fill_missing)
    right_df = union_all(dfs[midpoint:], fill_missing)
    return left_df.unionByName(right_df, allowMissingColumns=fill_missing)


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unused_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `dfs`, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def require_unused_columns(df: DataFrame, *names: str) -> None:
    """Raise `ValueError` if adding columns with these names would overwrite existing columns."""
    if conflicts := [name for name in names if unused_column_name(name, df) != name]:
        raise ValueError(f"the table already has a column {', '.join(conflicts)}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` from Spark's plan statistics. Unknown sizes are treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within Spark's broadcast join threshold."""
    return (
        input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_partitions(df: DataFrame) -> int:
    """Return a partition count that uses every core and scales with input size, for stages Spark can't resize."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes(df) // _BYTES_PER_PARTITION,
    )
