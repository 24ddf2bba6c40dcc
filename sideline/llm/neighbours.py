"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vector and query tables must have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is
null, or if its vector is null, empty, all zeros or contains a null or non-finite component. Rows are deduplicated by
id, keeping the vector that sorts first. Only vectors of the same dimension are compared. Identical vectors share one
node, so heavy duplication cannot skew a shard or trap a search among duplicates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sideline.llm.hnsw import NO_NODE, TARGET_RECALL, Graph
from sideline.llm.joins import shuffle_partitions
from sideline.llm.text import to_list_array
from sideline.sources.scratch import materialize
from sideline.sources.tables import create_small_dataframe

# Every shard is replicated once per query block, so blocks are as large as fits in a task along with their hits.
BLOCK_BYTES = 64 << 20
HIT_BYTES = 48
QUERY_BATCH_SIZE = 1024

ShardSearchFn = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A persisted vector index.

    ``nodes`` holds each distinct vector with its flat neighbour array, and ``members`` maps each vector to its ids.
    """

    nodes: DataFrame
    members: DataFrame
    shards: int
    links: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by :func:`build_index`."""
        nodes, members, settings = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("nodes", "members", "settings")
        )
        return cls(nodes, members, *settings.first())

    def shard_report(self) -> DataFrame:
        """Return each graph's ``nodes`` count, ``search_beam`` and measured ``recall`` (null if under four nodes)."""
        return self.nodes.groupBy("shard", "dimension", "search_beam", "recall").agg(
            F.count("*").alias("nodes")
        )


def build_index(
    vectors: DataFrame,
    path: str,
    rows_per_shard: int = 16_384,
    min_shards: int = 4,
    links: int = 16,
    beam: int = 64,
    target_recall: float = TARGET_RECALL,
) -> VectorIndex:
    """Index all valid rows in shards of up to roughly ``rows_per_shard`` and write them to an unused ``path``.

    The required beam width depends on the data, so each shard measures its recall against brute force and stores the
    beam it needs to reach ``target_recall``. :meth:`VectorIndex.shard_report` shows any shards that missed the target.
    """
    spark = vectors.sparkSession
    hashed = _prepare_vectors(vectors).withColumn(
        "digest", F.unhex(F.md5(F.to_json("embedding")))
    )
    hashed.select("digest", "vec_id").distinct().write.parquet(f"{path}/members")
    n_shards = max(
        min_shards,
        math.ceil(spark.read.parquet(f"{path}/members").count() / rows_per_shard),
    )

    deduped = hashed.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding")
    )
    shard_id = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    sharded = deduped.select(
        shard_id.alias("shard"),
        F.size("embedding").alias("dimension"),
        *deduped.columns,
    )

    def build_shard(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("digest")
        graph = Graph.build(_to_embedding_matrix(nodes), links, beam, target_recall)
        nodes = nodes.append_column("neighbours", to_list_array(*graph.to_flat()))
        nodes = nodes.append_column(
            "search_beam",
            pa.repeat(pa.scalar(graph.search_beam, pa.int32()), len(nodes)),
        )
        return nodes.append_column(
            "recall", pa.repeat(pa.scalar(graph.recall, pa.float64()), len(nodes))
        )

    schema = (
        sharded.schema.toNullable().toDDL()
        + ", neighbours array<int>, search_beam int, recall double"
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard", "dimension")
    by_shard.applyInArrow(build_shard, schema).write.parquet(f"{path}/nodes")
    settings = create_small_dataframe(
        spark, [{"shards": n_shards, "links": links}], {"shards": "int", "links": "int"}
    )
    settings.write.parquet(f"{path}/settings")
    return VectorIndex.load(spark, path)


def find_nearest(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam: int | None = None,
    exclude_own: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are sent to every shard in blocks, and the per-shard results are merged. Each shard uses its tuned beam
    width unless ``beam`` is given; a wider beam improves recall. Scores are exact, in double precision, and ties go to
    the smaller id. An empty index returns no rows. ``block_bytes`` limits the size of a block's queries and hits,
    regardless of vector dimension, and never affects the result.
    """
    links = index.links

    def search_graph(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        graph = Graph.from_flat(
            vectors, links, nodes["neighbours"].combine_chunks().flatten().to_numpy()
        )
        beam_width = max(beam or nodes["search_beam"][0].as_py(), k + 1)
        for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
            yield from graph.search(
                query_vectors[start : start + QUERY_BATCH_SIZE], beam_width
            )

    return _search_shards(index, queries, k, exclude_own, search_graph, block_bytes)


def find_exact_nearest(
    index: VectorIndex, queries: DataFrame, k: int, exclude_own: bool = True
) -> DataFrame:
    """Return the exact, brute-force equivalent of :func:`find_nearest`. Intended for measuring recall."""

    def scan_all_nodes(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        return repeat(np.arange(len(vectors)), len(query_vectors))

    return _search_shards(index, queries, k, exclude_own, scan_all_nodes, BLOCK_BYTES)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits, total = (
        exact.select(join_keys)
        .join(retrieved, join_keys, "left")
        .agg(F.count("rank"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return materialize(by_id.agg(F.min("embedding").alias("embedding")), "vectors")


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_shards(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    exclude_own: bool,
    search_fn: ShardSearchFn,
    block_bytes: int,
) -> DataFrame:
    """Search all shards and merge the top hits. Intermediate steps keep ``k + 1``, as one may be the query itself."""
    queries = _prepare_vectors(queries)
    query_bytes = (
        queries.agg(F.sum(8 * F.size("embedding") + HIT_BYTES * (k + 1))).first()[0]
        or 1
    )
    n_blocks = math.ceil(query_bytes / block_bytes)
    shard_nodes = index.nodes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    shard_queries = queries.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.size("embedding").alias("dimension"),
    )
    n_tasks = min(index.shards * n_blocks, shuffle_partitions(queries))
    task_id = (
        (F.col("shard").cast("bigint") * n_blocks + F.col("block")) % n_tasks
    ).cast("int")
    shard_nodes, shard_queries = (
        df.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "block", "dimension")
        for df in (shard_nodes, shard_queries)
    )

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("digest")
        shape = len(block), min(k + 1, len(nodes))
        top_nodes = np.full(shape, NO_NODE)
        scores = np.zeros(shape)
        if len(nodes) and len(block):
            vectors = _to_embedding_matrix(nodes)
            query_vectors = _to_embedding_matrix(block)
            first_ids = nodes["first_id"].to_numpy()
            for row, candidates in enumerate(search_fn(nodes, vectors, query_vectors)):
                candidates = candidates[candidates != NO_NODE]
                exact_scores = (vectors[candidates] * query_vectors[row]).sum(axis=1)
                top_k = np.lexsort((first_ids[candidates], -exact_scores))[: k + 1]
                top_nodes[row, : len(top_k)], scores[row, : len(top_k)] = (
                    candidates[top_k],
                    exact_scores[top_k],
                )
        rows, cols = np.nonzero(top_nodes != NO_NODE)
        hits = nodes.select(["digest", "first_id"]).take(top_nodes[rows, cols])
        hits = hits.append_column("query_id", block["vec_id"].take(rows))
        return hits.append_column("score", pa.array(scores[rows, cols]))

    schema = "digest binary, first_id bigint, query_id bigint, score double"
    hits = shard_nodes.cogroup(shard_queries).applyInArrow(search_shard, schema)
    top_hits = _top_k_per_key(
        hits, k + 1, "query_id", F.desc("score"), "first_id"
    ).drop("rank")
    # Identical vectors tie and ties go to the smaller id, so only a vector's k + 1 smallest ids can be in a result.
    pairs = top_hits.join(
        _top_k_per_key(index.members, k + 1, "digest", "vec_id").drop("rank"), "digest"
    )
    if exclude_own:
        pairs = pairs.filter("vec_id != query_id")
    return _top_k_per_key(pairs, k, "query_id", F.desc("score"), "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k_per_key(
    df: DataFrame, k: int, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)
