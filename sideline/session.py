"""Spark session setup, task sizing and concurrent job submission."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 3


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on this configuration, so any other session works too."""
    builder = SparkSession.builder.appName("sideline").config(
        map={**SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def choose_task_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return a task count of one per core, adjusted for the minimum and maximum rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(row_count / max_rows_per_task))


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` as independent, concurrent Spark jobs, so short stages do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of Spark's local properties, which hold the running query's execution ID.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
