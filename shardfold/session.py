"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A merge runs hundreds of similar stages. These settings let them share the codegen cache, even across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. All jobs also work with a user-provided session."""
    builder = SparkSession.builder.appName("shardfold").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, so that stream-specific settings don't affect the caller's session."""
    cloned_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        is_session_scoped = key.startswith("spark.sql.") or not key.startswith("spark.")
        if is_session_scoped and cloned_session.conf.get(key, None) != value:
            cloned_session.conf.set(key, value)
    return cloned_session
