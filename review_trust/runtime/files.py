"""Helpers for marker files and listings on any Hadoop file system available to the session."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert `path` to a Hadoop `Path` object."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def uri_to_path(uri: str) -> str:
    """Percent-decode a URI from a Spark file listing into a path for Hadoop and this module."""
    return unquote(uri)


def literal_path(uri: str) -> str:
    """Convert a URI to a path, escaping glob characters so Spark readers treat it literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", uri_to_path(uri))


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop `FileSystem` for `path`."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    return get_file_system(spark, path).exists(hadoop_path(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    return get_file_system(spark, path).isDirectory(hadoop_path(spark, path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    return (
        get_file_system(spark, path)
        .getContentSummary(hadoop_path(spark, path))
        .getLength()
    )


def is_nonempty_file(spark: SparkSession, path: str) -> bool:
    """Return whether a non-empty file exists at `path`."""
    fs = get_file_system(spark, path)
    fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path) and fs.getFileStatus(fs_path).getLen() > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    statuses = get_file_system(spark, pattern).globStatus(hadoop_path(spark, pattern))
    return sorted(status.getPath().toString() for status in statuses or [])


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, creating its parent folder if needed."""
    stream = get_file_system(spark, path).create(hadoop_path(spark, path), True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    stream = get_file_system(spark, path).open(hadoop_path(spark, path))
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if needed and return its fully qualified URI, for use on any node."""
    fs = get_file_system(spark, path)
    fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    return fs.makeQualified(fs_path).toString()
