"""Path utilities for any Hadoop file system that Spark is configured to use."""

import re

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern, sorted lexicographically."""
    file_system, path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a Hadoop glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, path = resolve_path(spark, location)
    file_system.create(path).close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with a URI scheme and no relative components."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def contains(spark: SparkSession, folder: str, location: str) -> bool:
    """Return whether ``location`` is ``folder`` itself or a path under it."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )
