"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if the path exists, so a job fails before computing or writing anything."""
    if exists(spark, path):
        raise FileExistsError(f"Output {path} already exists.")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()
