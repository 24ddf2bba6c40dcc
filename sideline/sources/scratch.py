"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate tables written here outlive any executor. Each application works in a folder of its own, which is
removed when the application ends. Loops and streams release their tables sooner.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sideline.sources.files import make_temporary_folder, write_with_cleanup

_application_folders: dict[tuple[str, str], str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sideline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder."""
    parent = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, parent
    if cache_key not in _application_folders:
        _application_folders[cache_key] = make_temporary_folder(
            spark, parent, f"sideline-{uuid.uuid4().hex}"
        )
    return f"{_application_folders[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and allows column and partition pruning on later reads.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    cleanup = write_with_cleanup(rows, path, partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    _tables_in_scope.get([]).append(materialized_df)
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`, which must no longer be in use. No-op for other DataFrames."""
    if cleanup := _cleanup_callbacks.pop(materialized_df, None):
        cleanup()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread materialized inside the block."""
    token = _tables_in_scope.set([])
    try:
        yield
    finally:
        for materialized_df in _tables_in_scope.get():
            release(materialized_df)
        _tables_in_scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
