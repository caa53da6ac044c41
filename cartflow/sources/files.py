"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cartflow.runtime import new_shared_path


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def has_content(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file or a non-empty directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path) and len(file_system.listStatus(path)) > 0


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
    file_system, path = resolve_path(spark, directory)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into memory."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file to a temporary path and rename it once complete. The target must not exist."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    file_system, path = resolve_path(spark, temp_location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, path = resolve_path(spark, location)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    temp_dir = new_shared_path(spark, purpose)
    file_system, path = resolve_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)
