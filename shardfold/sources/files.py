"""Helpers for directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = _hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _locate(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in every process."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def children(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """List the sorted, non-hidden names in a directory that start with `prefix`. A missing directory returns `[]`."""
    fs, path = _locate(spark, location)
    if not fs.exists(path):
        return []
    statuses = fs.listStatus(path, _hadoop_class(spark, "GlobFilter")(f"{prefix}*"))
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def split_by_size(
    spark: SparkSession, folders: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split `folders` by size into `(smaller, larger)`, with just over half of them in the first group."""

    def get_size(folder: str) -> int:
        fs, path = _locate(spark, folder)
        return fs.getContentSummary(path).getLength()

    sorted_folders = sorted(folders, key=get_size)
    split_index = len(folders) // 2 + 1
    return sorted_folders[:split_index], sorted_folders[split_index:]


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _locate(spark, location)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Raises `FileExistsError` if the destination exists."""
    fs, source_path = _locate(spark, source)
    _, destination_path = _locate(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def read_text(spark: SparkSession, location: str) -> str:
    return read_file(spark, location).decode("utf-8")


def read_file(spark: SparkSession, location: str) -> bytes:
    fs, path = _locate(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    create_file(spark, location, text.encode("utf-8"))


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raises `FileExistsError` if the file exists."""
    temp_location = f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, path = _locate(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_location, location)
