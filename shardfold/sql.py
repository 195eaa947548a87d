"""DuckDB reference queries that reproduce the output of jobs run with their default arguments."""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(job_name: str) -> bool:
    return _file(job_name).is_file()


def expected_sql(job_name: str) -> str:
    """Return the job's reference query, which reads from views named after the source tables."""
    return _file(job_name).read_text(encoding="utf-8")


def _file(job_name: str) -> Traversable:
    package = (
        "shardfold.streaming" if job_name.startswith("stream_") else "shardfold.jobs"
    )
    return files(package) / "sql" / f"{job_name}.sql"
