"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Append ``name`` to a folder path or URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in a folder that match a glob pattern, in reverse sort order."""
    fs, path = _resolve(spark, join_path(folder, pattern))
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    # Fetch the paths from the JVM as one string to avoid the overhead of a Py4J call per path.
    hadoop_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    object_array = spark.sparkContext._gateway.new_array(
        spark._jvm.Object, len(hadoop_paths)
    )
    spark._jvm.System.arraycopy(hadoop_paths, 0, object_array, 0, len(hadoop_paths))
    joined = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").join(
        object_array, "\0"
    )
    return [uri.rpartition("/")[2] for uri in reversed(joined.split("\0"))]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder, in bytes."""
    fs, path = _resolve(spark, folder)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file, overwriting the target."""
    source_fs, source_path = _resolve(spark, source)
    target_fs, target_path = _resolve(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path, True), 65536, True
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, path = _resolve(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
