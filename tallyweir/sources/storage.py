"""File system operations that the DataFrame API does not provide.

Driver code uses the session's Hadoop file systems. Python tasks have no JVM access and use Arrow file systems.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Hadoop's suffix for files that are still being written. Spark readers ignore these files.
IN_PROGRESS_SUFFIX = "._COPYING_"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path that resolves identically on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_bytes(
    spark: SparkSession, location: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file. Unless `overwrite` is set, it must not exist yet."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{location}.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
    write_bytes(spark, temp_path, content)
    rename(spark, temp_path, location)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if it does not exist, and return its path."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return folder


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    return make_folder(
        spark, qualify_path(spark, f"{parent}/tallyweir-{uuid.uuid4().hex}")
    )


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent)
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` that is deleted when the block exits."""
    folder = _make_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def resolve_arrow_path(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and path, for use inside Python tasks."""
    match = re.fullmatch(r"([a-z][a-z0-9]*):(?://([^/]*))?(.*)", location, re.DOTALL)
    if match is None:
        return arrow_fs.LocalFileSystem(), os.path.abspath(location)
    scheme, authority, path = match.groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    fs, root = _get_arrow_file_system(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return fs, root.rstrip("/") + path


@contextmanager
def task_output(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is moved to `location` on success. Safe across Python task attempts."""
    fs, target = resolve_arrow_path(location)
    fs.create_dir(posixpath.dirname(target))
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
    stream = fs.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, target)


@cache
def _get_arrow_file_system(root_uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return a cached file system connection. Only the root is parsed as a URI, since Hadoop paths are not escaped."""
    return arrow_fs.FileSystem.from_uri(root_uri)
