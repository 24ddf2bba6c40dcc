"""Store token ids in Parquet with a layout optimized for document lookups, token range scans and metadata-only reads.

A token table is a directory with two Parquet tables:

- ``documents``: one row per document, sorted by ``doc_id``, with ``shard`` (its file), ``offset`` (its token offset
  within that file), ``n_tokens``, the array column ``tokens`` and an optional ``metadata`` struct.
- ``shards``: one row per file, with its token count and global start offset. Written last, it marks the table complete.

Files are sorted by ``doc_id`` and ``offset``, so row-group statistics and page indexes prune a read to a few pages.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sideline.llm.joins import broadcast_if_small
from sideline.llm.text import (
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    sanitized_text,
)
from sideline.llm.tokenizing import Encoder, read_tokenizer


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group and page settings for token files. Smaller pages make selective reads cheaper."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout.

        Version 2 pages delta-encode integers when dictionary encoding is disabled. Page indexes are always written.
        """
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary#tokens.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text in full, append ``eos_id`` and write a token table to ``path``. Fails if one already exists.

    A null or empty text yields only the EOS token. Duplicate rows are kept, ties on ``doc_id`` are broken by a hash of
    the text, and null ids sort last. Extra columns not in ``metadata`` are ignored. Empty input writes an empty table.
    """
    spark = docs.sparkSession
    worker_state = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )
    metadata_cols = [F.struct(*metadata).alias("metadata")] if metadata else []
    texts_df = docs.select(
        "doc_id",
        sanitized_text().alias("text"),
        *metadata_cols,
        F.spark_partition_id().alias("split"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    # Sort before tokenizing, as text is smaller than token ids. The split key lets identical rows span several files.
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys, "split")
        .sortWithinPartitions(*sort_keys)
        .drop("split")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(worker_state.value["definition"])
        encoder = worker_state.value["encoder"]
        shard_offset = 0
        for chunk in iter_text_chunks(batches):
            ids = encoder(chunk["text"])
            lengths = ids.value_lengths().to_numpy()
            offsets = lengths_to_offsets(lengths + 1)
            tokens = to_list_array(
                offsets, np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
            )
            passthrough_cols = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            token_cols = {
                "offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": tokens,
            }
            yield pa.record_batch(passthrough_cols | token_cols)
            shard_offset += offsets[-1]

    schema = (
        sorted_df.drop("text").schema.toNullable().toDDL()
        + ", offset bigint, n_tokens bigint, tokens array<int>"
    )
    encoded_df = sorted_df.mapInArrow(encode_partition, schema).withColumn(
        "shard", F.spark_partition_id()
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    shards = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents, adding each one's global token offset as ``start``.

    Filtering on ``doc_id`` skips files, row groups and pages. No token ids are read unless ``tokens`` is selected.
    """
    return _with_start_offset(
        spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)`` as ``doc_id``, ``start`` and ``tokens`` per document slice."""
    shard_start = F.col("shard_start")
    shards = spark.read.parquet(f"{path}/shards")
    shards = shards.filter(
        (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
    )
    first, last, last_start = (
        v or 0
        for v in shards.agg(F.min("shard"), F.max("shard"), F.max(shard_start)).first()
    )
    predicate = F.col("shard").between(first, last) & (
        (F.col("shard") < last) | (F.col("offset") < stop - last_start)
    )
    docs = _with_start_offset(
        spark.read.parquet(f"{path}/documents").filter(predicate), shards
    )

    begin = F.greatest("start", F.lit(start))
    end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    token_slice = F.slice(
        "tokens", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")
    )
    return docs.filter(begin < end).select(
        "doc_id", begin.alias("start"), token_slice.alias("tokens")
    )


def tokens_checksum() -> Column:
    """Return the CRC-32 of ``tokens`` as little-endian uint32 values, for comparing copies of a table."""

    def crc32(tokens: pa.Array) -> pa.Array:
        ids = tokens.flatten().to_numpy()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return pa.array(
            [
                zlib.crc32(ids[begin:end].astype("<u4"))
                for begin, end in pairwise(offsets)
            ],
            pa.int64(),
        )

    return F.arrow_udf(crc32, "bigint")("tokens")


def _with_start_offset(docs: DataFrame, shards: DataFrame) -> DataFrame:
    joined_df = docs.join(broadcast_if_small(shards, F.lit(32)), "shard")
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return joined_df.select(
        "doc_id", start, *docs.drop("doc_id", "shard", "offset").columns
    )
