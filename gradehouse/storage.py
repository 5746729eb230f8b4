"""File utilities for any Hadoop-compatible file system: HDFS, object storage or local disk."""

from __future__ import annotations

import re
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, including its scheme."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the absolute path of ``location``."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).depth()


def escape_glob(location: str) -> str:
    """Escape the characters that Spark's readers interpret as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the direct children of ``folder`` that match a glob pattern.

    Intended for small directories. Returns an empty list if ``folder`` does not exist.
    """
    fs, path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    if not statuses:
        return []
    # Fetch all names at once: one Py4J call per name would dominate for tables with many commits.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    as_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray
    names = (
        path.rpartition("/")[2] for path in as_seq(paths).mkString("\0").split("\0")
    )
    return sorted(name for name in names if fnmatchcase(name, pattern))


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
