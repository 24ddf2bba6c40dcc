"""Batch and streaming I/O for Parquet tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sideline.schemas import Schema, to_ddl
from sideline.sources.files import check_replaceable, exists, is_file

# A small table's input splits are a few megabytes at most, too small to benefit from more tasks than this.
TASKS_PER_SPLIT = 8


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory. The table may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table at ``path`` and read it back."""
    return _overwrite(df, path, partition_by, "static")


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and read the whole table back."""
    return _overwrite(df, path, partition_by, "dynamic")


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few records, such as run settings. Uses Arrow so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row operations.

    Scans of large tables already have enough partitions and are returned unchanged.
    """
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_splits * TASKS_PER_SPLIT))
        if 0 < num_splits <= num_cores / 2
        else df
    )


def read_table_recursive(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table including its subdirectories. Return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(to_ddl(schema)).parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream a table from the beginning, reading at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    parent_dir, separator, name = path.rpartition("/")
    return reader.parquet(
        f"{parent_dir}{separator}{{{name}}}" if is_file(spark, path) else path
    )
