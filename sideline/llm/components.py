"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.sources.scratch import materialize, release


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between nodes ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no output row of their own. In each iteration, a node takes its smallest neighbour as its parent, the edge
    to the parent is redirected to the grandparent, and every other edge is redirected to the parents of its endpoints
    (Liu and Tarjan, 2019). The edge count never grows, and a chain converges in a logarithmic number of iterations. Both
    sides of every join are materialized, which truncates the lineage and lets adaptive query execution split the skewed
    partitions of a very large component. Only the final edge table is kept.
    """
    edges = _materialize_edges(pairs.withColumn("moved", F.lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        redirected = joined.select(
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("low_parent", "low").alias("b"),
            (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
        )
        prev_edges = edges
        edges = _materialize_edges(redirected)
        release(prev_edges)
        release(parents)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _materialize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return materialize(
        pairs.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved")),
        "edges",
    )
