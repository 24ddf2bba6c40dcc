"""Hadoop FileSystem helpers that work with any path scheme the cluster supports."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Matches the entries Spark writes to a table folder: data files, partitions, metadata and staging folders.
TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=|_|\.spark-staging-")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_file_versions(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Return the path, modification time and size of every file at or below ``path``, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    versions = set()
    while file_iterator.hasNext():
        status = file_iterator.next()
        versions.add(
            (status.getPath().toString(), status.getModificationTime(), status.getLen())
        )
    return versions


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits. Fail if the path already exists."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but a table written by Spark, so a typo cannot overwrite unrelated data."""
    if is_complete(spark, path):
        return
    for name in list_child_names(spark, path):
        if not TABLE_ENTRY_PATTERN.match(name):
            raise FileExistsError(
                f"will not replace {path}: {name} is no part of a table written by Spark"
            )


def write_with_success_marker(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet folder and write a ``_SUCCESS`` marker, even if the cluster has markers disabled."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path)


@contextmanager
def published_at_once(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``name`` if the block succeeds. The target must not exist."""
    staging_path = f"{parent}/_unpublished-{uuid.uuid4().hex}"
    yield staging_path
    fs, target_path = _get_filesystem_and_path(spark, f"{parent}/{name}")
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {name}")


def write_atomically(df: DataFrame, parent: str, name: str) -> None:
    """Write a new table atomically, so readers never see partial output."""
    with published_at_once(df.sparkSession, parent, name) as staging_path:
        df.write.parquet(staging_path)


def write_with_cleanup(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> Callable[[], object]:
    """Write a new table and return a callback that deletes it. Fail if the path already exists."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
    return lambda: fs.delete(hadoop_path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker written by :func:`write_with_success_marker`."""
    return exists(spark, f"{path}/_SUCCESS")
