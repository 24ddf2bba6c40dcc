"""A merge-on-read Parquet table for streaming upserts, whose update cost scales with the batch size.

Batch N writes only its changed rows to the folder ``batch=N``, and readers take the latest row per key. To limit the
number of folders scanned, every 8th batch also compacts the previous 7 into its folder, every 64th the previous 63,
and so on. A batch reads only the output of earlier batches and overwrites only its own folder. Replaying it after a
failure is therefore idempotent, and readers never see a partial batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators.picking import last_per_key
from sideline.schemas import Schema, to_ddl
from sideline.sources.files import (
    list_child_names,
    is_complete,
    write_with_success_marker,
)
from sideline.sources.scratch import cached
from sideline.sources.tables import create_small_dataframe

COMPACTION_FACTOR = 8
MAX_LISTED_VALUES = 200
FOLDER_PREFIX = "batch="
METADATA_COLUMNS = {"_batch": "bigint", "_deleted": "boolean"}


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. It is owned by a single stream, which must commit every batch to it."""

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.before(self.next_batch())

    def before(self, batch_id: int) -> DataFrame:
        """Return the snapshot of the table just before the given batch."""
        return self._newest(batch_id, lambda changes: changes)

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        committed_ids = (
            batch_id
            for batch_id in reversed(self._written())
            if is_complete(self.spark, self._folder(batch_id))
        )
        return next(committed_ids, -1) + 1

    def changed_since(self, batch_id: int) -> DataFrame:
        """Return the current rows written by the given batch or a later one."""
        return self._newest(
            self.next_batch(),
            lambda changes: changes.filter(F.col("_batch") >= batch_id),
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return (
            self._scan([batch_id])
            .filter((F.col("_batch") == batch_id) & ~F.col("_deleted"))
            .select(*self.schema)
        )

    def matching(
        self, lookup_df: DataFrame, join_keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Return the rows before the batch that match ``lookup_df`` on ``join_keys``, a prefix of the table key."""
        return self._newest(
            batch_id,
            lambda changes: (
                filter_by_keys(changes, lookup_df, join_keys) if batch_id else changes
            ),
        )

    def commit(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both."""
        if is_complete(self.spark, self._folder(batch_id + 1)):
            raise RuntimeError(
                f"{self.path} is ahead of batch {batch_id}; it was written under another checkpoint"
            )
        changes = upserts.select(*self.schema, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        ids_to_compact = _get_covering_folders(
            batch_id + 1 - _count_batches_in_folder(batch_id), batch_id
        )
        if ids_to_compact:
            changes = last_per_key(
                self._scan(ids_to_compact).unionByName(changes), self.keys, ["_batch"]
            ).orderBy(*self.keys)
        write_with_success_marker(changes, self._folder(batch_id))

    def merge(
        self, batch_id: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a batch into the table. ``combine`` reduces rows with the table's schema to one per key."""
        if batch_id == 0:
            self.commit(batch_id, combine(rows))
            return
        with cached(combine(rows)) as changes:
            self.commit(
                batch_id,
                combine(
                    changes.unionByName(self.matching(changes, self.keys, batch_id))
                ),
            )

    def replace_groups(self, batch_id: int, groups: DataFrame, rows: DataFrame) -> None:
        """Replace all rows in ``groups`` with ``rows``. The columns of ``groups`` must be a prefix of the table key."""
        stale_rows = self.matching(groups, groups.columns, batch_id).join(
            rows, list(self.keys), "left_anti"
        )
        self.commit(batch_id, rows, stale_rows)

    def superseded_folders(self) -> list[str]:
        """List folders a retention job can delete, as neither new readers nor a replay of the last batch need them."""
        end = self.next_batch()
        retained_ids = {
            *_get_covering_folders(0, end),
            *_get_covering_folders(0, end - 1),
        }
        return [
            self._folder(batch_id)
            for batch_id in self._written()
            if batch_id < end and batch_id not in retained_ids
        ]

    def _newest(
        self, batch_id: int, filter_changes: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        folder_ids = _get_covering_folders(0, batch_id)
        changes = filter_changes(self._scan(folder_ids))
        latest_rows = (
            last_per_key(changes, self.keys, ["_batch"])
            if len(folder_ids) > 1
            else changes
        )
        return latest_rows.filter(~F.col("_deleted")).select(*self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{FOLDER_PREFIX}{batch_id}"

    def _written(self) -> list[int]:
        names = list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(FOLDER_PREFIX))
            for name in names
            if name.startswith(FOLDER_PREFIX)
        )

    def _scan(self, folder_ids: Sequence[int]) -> DataFrame:
        storage_schema = {**self.schema, **METADATA_COLUMNS}
        if not folder_ids:
            return create_small_dataframe(self.spark, [], storage_schema)
        return self.spark.read.schema(to_ddl(storage_schema)).parquet(
            *map(self._folder, folder_ids)
        )


def filter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` with ``lookup_df``, pushing an IN or range predicate on the first key down to the scan."""
    first_key = F.col(join_keys[0])
    key_values = [
        value
        for (value,) in lookup_df.select(first_key)
        .distinct()
        .take(MAX_LISTED_VALUES + 1)
    ]
    if len(key_values) <= MAX_LISTED_VALUES:
        candidates = rows.filter(first_key.isin(key_values))
    else:
        candidates = rows.filter(
            first_key.between(
                *lookup_df.agg(F.min(first_key), F.max(first_key)).first()
            )
        )
    # Join on a computed key so no partitioning is shared with adjacent steps and Spark can split skewed partitions.
    distinct_keys = (
        lookup_df.select(*join_keys)
        .distinct()
        .select(F.struct(*join_keys).alias("wanted"))
    )
    return candidates.join(
        distinct_keys, F.struct(*join_keys) == F.col("wanted"), "left_semi"
    )


def _count_batches_in_folder(batch_id: int) -> int:
    """Return how many consecutive batches, ending with this one, are compacted into its folder."""
    count = 1
    while (batch_id + 1) % (count * COMPACTION_FACTOR) == 0:
        count *= COMPACTION_FACTOR
    return count


def _get_covering_folders(start: int, end: int) -> list[int]:
    """Return the IDs of the folders that cover the batches from ``start`` (inclusive) to ``end`` (exclusive)."""
    folder_ids = []
    while end > start:
        folder_ids.append(end - 1)
        end -= _count_batches_in_folder(end - 1)
    return folder_ids
