"""Path utilities backed by the same Hadoop file systems that Spark reads and writes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    return _resolve_path(spark, path)[1].toString()


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of every file under `folder`, including hidden ones."""
    fs, hadoop_path = _resolve_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        yield from (
            list_files_recursive(spark, path)
            if status.isDirectory()
            else [(path, status.getLen())]
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return _resolve_path(spark, first_path)[1].equals(
        _resolve_path(spark, second_path)[1]
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory. Use only on paths that this run created."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
