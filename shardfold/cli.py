"""Command-line interface: `python -m shardfold JOB --source FOLDER [options]`."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shardfold.functions.collation import Collation
from shardfold.jobs.databases import choose_policy
from shardfold.jobs.sql_merges import define_like, merge_into_primary, merge_sql_schemas
from shardfold.jobs.transfer import load_release, snapshot_sql_schemas
from shardfold.merge import SHARD, Merge
from shardfold.operators.checks import DuplicateKeys
from shardfold.registry import find_jobs
from shardfold.session import build_session
from shardfold.sources import files
from shardfold.sources.catalog import SqlConnection
from shardfold.sources.releases import LiveDatabase

# Exit codes, in addition to 0 (success) and 1 (unhandled exception).
EXIT_BAD_REQUEST = 2
EXIT_NOT_PUBLISHED = 3

# argparse settings for job options whose parser can't be inferred from the default value.
_OPTIONS = {
    "target": {
        "help": "where to store the job's tables (default: a fresh folder under spark.checkpoint.dir)"
    },
    "policy_file": {"help": "a JSON file that gives the tables' rules"},
    "log": {"help": "the change log (default: the source's own)"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "the wall-clock time to restore to (default: %(default)s)",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the day of the merge (default: %(default)s)",
    },
    "tables": {"nargs": "+", "help": "only these tables"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = args.run(build_session(), args)
    except (DuplicateKeys, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"shardfold: {type(error).__name__}: {error}", file=sys.stderr)
        return (
            EXIT_NOT_PUBLISHED if isinstance(error, DuplicateKeys) else EXIT_BAD_REQUEST
        )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=60)
    has_unpublished = (
        "published" in result_df.columns
        and not result_df.filter("NOT published").isEmpty()
    )
    return EXIT_NOT_PUBLISHED if has_unpublished else 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shardfold", description="Merge and audit sharded databases."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add_command(
        name: str, description: str, run: Callable[[SparkSession, Namespace], DataFrame]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--output",
            help="store the result here as Parquet instead of showing its first rows",
        )
        command.set_defaults(run=run)
        return command

    _add_snapshot_options(
        add_command("snapshot_sql", inspect.getdoc(_snapshot_sql), _snapshot_sql)
    )
    _add_load_options(add_command("load_sql", inspect.getdoc(_load_sql), _load_sql))
    _add_sql_merge_options(
        add_command("merge_sql", inspect.getdoc(_merge_sql), _merge_sql)
    )
    for name, job in sorted(find_jobs().items()):
        _add_job_options(
            add_command(name, inspect.getdoc(job), partial(_run_job, job)), job
        )
    return parser


def _get_job_defaults(job: Callable) -> dict[str, object]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _add_job_options(command: ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only job parameter, expanding `merge` into several options."""
    command.add_argument(
        "--source", required=True, help="the folder of the source tables"
    )
    for option, default in _get_job_defaults(job).items():
        if option == "merge":
            absorbed = (
                "all others"
                if default.absorbed is None
                else " ".join(map(str, default.absorbed))
            )
            command.add_argument(
                "--primary",
                type=int,
                help=f"the surviving shard (default: {default.primary})",
            )
            command.add_argument(
                "--absorb",
                type=int,
                nargs="+",
                help=f"the shards to absorb (default: {absorbed})",
            )
            _add_merge_options(command)
            command.set_defaults(
                primary=default.primary,
                absorb=default.absorbed,
                collation=default.collation.value,
            )
        else:
            settings = _OPTIONS.get(
                option, {"type": type(default), "help": "default: %(default)s"}
            )
            command.add_argument(
                f"--{option.replace('_', '-')}", default=default, **settings
            )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, given: Namespace
) -> DataFrame:
    options = {
        option: getattr(given, option, None) for option in _get_job_defaults(job)
    }
    if "merge" in options:
        options["merge"] = _build_merge(given, given.primary, given.absorb)
    return job(spark, given.source, **options)


def _parse_shard_schema(text: str) -> tuple[int, str]:
    shard, schema = text.split("=", 1)
    return int(shard), schema


def _add_connection_options(command: ArgumentParser) -> None:
    command.add_argument("--url", required=True, help="the server's JDBC URL")
    command.add_argument(
        "--options-file",
        help="a JSON file of further JDBC options, such as user and password",
    )
    command.add_argument(
        "--parallelism",
        type=int,
        default=8,
        help="connections per table (default: %(default)s)",
    )


def _connect(spark: SparkSession, given: Namespace) -> SqlConnection:
    options = (
        json.loads(files.read_text(spark, given.options_file))
        if given.options_file
        else {}
    )
    return SqlConnection(spark, given.url, options, given.parallelism)


def _add_snapshot_options(command: ArgumentParser) -> None:
    _add_connection_options(command)
    command.add_argument(
        "--shards",
        type=_parse_shard_schema,
        required=True,
        nargs="+",
        metavar="SHARD=SCHEMA",
    )
    command.add_argument("--target", required=True, help="the folder for the copies")


def _snapshot_sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Snapshot shards from SQL schemas to a directory that any job can use as its source."""
    return snapshot_sql_schemas(
        _connect(spark, given), dict(given.shards), given.target
    )


def _add_load_options(command: ArgumentParser) -> None:
    _add_connection_options(command)
    command.add_argument("--source", required=True, help="the live database")
    command.add_argument(
        "--target-schema", required=True, help="the schema for its tables"
    )
    command.add_argument(
        "--like-schema",
        help="the schema, usually the primary's, whose table definitions to copy",
    )


def _load_sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load the published tables of a live database into a SQL schema."""
    release = LiveDatabase(spark, given.source).current()
    if not release.tables:
        raise FileNotFoundError(f"nothing has been published at {given.source}")
    target = _connect(spark, given).database(given.target_schema)
    target.create()
    if given.like_schema:
        table_schemas = {
            name: release.read(name).drop(SHARD).schema for name in release.tables
        }
        define_like(
            target.connection.database(given.like_schema), target, table_schemas
        )
    return load_release(release, target)


def _add_sql_merge_options(command: ArgumentParser) -> None:
    _add_connection_options(command)
    shard_kwargs = {
        "type": _parse_shard_schema,
        "required": True,
        "metavar": "SHARD=SCHEMA",
    }
    command.add_argument("--primary", **shard_kwargs, help="the surviving shard")
    command.add_argument(
        "--absorb", **shard_kwargs, nargs="+", help="the shards to absorb, in order"
    )
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument("--target-schema", help="the schema for the merged tables")
    group.add_argument(
        "--into-primary",
        metavar="STAGING",
        help="insert into the primary's tables, via this folder",
    )
    command.add_argument("--policy-file", **_OPTIONS["policy_file"])
    _add_merge_options(command)


def _merge_sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge shards stored as SQL schemas into a separate target schema or the primary shard's schema."""
    connection = _connect(spark, given)
    schemas = dict([given.primary, *given.absorb])
    merge = _build_merge(given, given.primary[0], [shard for shard, _ in given.absorb])
    policy = choose_policy(spark, given.policy_file)
    if given.into_primary:
        return merge_into_primary(
            connection, schemas, given.into_primary, merge, policy
        )
    return merge_sql_schemas(connection, schemas, given.target_schema, merge, policy)


def _add_merge_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the wall-clock time of the merge (default: now)",
    )
    command.add_argument(
        "--collation",
        choices=[mode.value for mode in Collation],
        default=Collation.EXACT.value,
    )
    command.add_argument(
        "--absorbed-before",
        type=int,
        default=0,
        help="how many shards the primary already holds",
    )


def _build_merge(
    given: Namespace, primary: int, absorbed: Sequence[int] | None
) -> Merge:
    return Merge(
        primary=primary,
        absorbed=None if absorbed is None else tuple(absorbed),
        at=given.at or datetime.now().replace(microsecond=0),
        collation=Collation(given.collation),
        absorbed_before=given.absorbed_before,
    )
