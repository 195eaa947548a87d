"""Helpers for the executors' Python workers: package distribution and file I/O on shared storage."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shardfold.sources import files
from shardfold.sources.workspace import new_scratch_folder

_FILES_PER_TASK = 8
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the workers, so that it only has to be installed on the submitting machine."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    location = f"{new_scratch_folder(spark, 'code')}.zip"
    files.create_file(spark, location, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, location))
    _shipped_contexts.add(spark.sparkContext)


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create the task output folder and return its fully qualified path. An existing folder must be empty."""
    if files.children(spark, location):
        raise FileExistsError(location)
    files.make_folder(spark, location)
    return files.qualify_path(spark, location)


@contextmanager
def task_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the output of its previous attempt."""
    fs, path = _locate(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def repartition_files(listing: DataFrame, column: str) -> DataFrame:
    """Repartition a file listing across tasks. Spark would otherwise size partitions by the listing, not the files.

    Range partitioning balances the file counts, whereas hash partitioning gives some tasks twice their share.
    """
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartitionByRange(
        max(2 * parallelism, listing.count() // _FILES_PER_TASK), column
    )


def open_file(location: str) -> pa.NativeFile:
    fs, path = _locate(location)
    return fs.open_input_file(path)


def arrow_uri(location: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow URI."""
    scheme, colon, rest = location.partition(":")
    return quote(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest, safe="/:@")


def _locate(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(arrow_uri(location))
