"""Path utilities for Hadoop-compatible file systems."""

from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_existing_paths(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> list[str]:
    """Return the full paths of the ``names`` that exist under ``base_dir``."""
    fs, path = _get_filesystem_and_path(spark, base_dir)
    return [
        f"{base_dir}/{name}" for name in names if fs.exists(path.suffix(f"/{name}"))
    ]


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(path) or [])


def holds(spark: SparkSession, base_dir: str, *patterns: str) -> bool:
    """Return whether any path under ``base_dir`` matches the glob ``patterns``, one per level.

    Stops at the first match.
    """
    pattern, *remaining = patterns
    matches = glob_paths(spark, f"{base_dir}/{pattern}")
    return any(not remaining or holds(spark, path, *remaining) for path in matches)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.createNewFile(path)


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def delete_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller has just created."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, since the catalog resolves relative paths differently."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
