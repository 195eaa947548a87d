from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shardfold.runtime import literal_table
from shardfold.session import build_session
from shardfold.sources.shards import export_shards, open_fleet
from tests.fleets import SHARD_SETS, Dataset, generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a non-UTC zone to catch results that depend on the time zone or its DST gaps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Non-tuple values become single-column rows."""
    return lambda schema, *rows: literal_table(
        spark, (r if isinstance(r, tuple) else (r,) for r in rows), schema
    )


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> Callable[[str], Dataset]:
    """Return a factory that loads a scale factor, such as `sf0.01`, or generates edge-case data for a `SHARD_SETS` key."""

    @cache
    def get_dataset(name: str) -> Dataset:
        if name in SHARD_SETS:
            return Dataset.write(
                tmp_path_factory.mktemp(name),
                generate_edge_case_tables(SHARD_SETS[name]),
            )
        return Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_dataset


@pytest.fixture(scope="session")
def awkward(datasets) -> Dataset:
    return datasets("awkward")


@pytest.fixture(scope="session")
def awkward_databases(spark, awkward, tmp_path_factory) -> str:
    """Export the edge-case tables as one database per shard and return the output folder."""
    folder = str(tmp_path_factory.mktemp("databases"))
    export_shards(spark, open_fleet(spark, awkward.folder), folder)
    return folder


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast joins disabled, so every table is treated as large. ANSI mode is off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session
