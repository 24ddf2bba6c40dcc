"""Skew-aware window functions that stay parallel when one group dominates a table.

A standard window sends each group to one task. :class:`Ordering` first measures the group sizes and uses standard
windows if none exceeds the average rows per task. Otherwise it range-partitions the large groups into slices at sampled
boundaries, evaluates the window per slice, and passes each slice the state it needs from the preceding ones: their
totals or their last few rows. The boundaries only affect load balancing; results are exact wherever they fall.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sideline.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.sideline.minSliceRows"
MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16
CLUSTERED_ROWS_PER_TASK = 250_000

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class Ordering:
    """A skew-aware window specification, partitioned by ``keys`` and sorted ascending by ``order``.

    The order must be unique within a group, except for :meth:`rank`. A row with a null key belongs to no group and is
    windowed on its own. ``cuts`` holds the slice boundaries, and ``size`` is the row count, if it was measured.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[Row, ...] = ()
    size: int = 0

    @classmethod
    def balanced_on(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_slice_rows: int | None = None,
    ) -> "Ordering":
        """Build an ordering, sampling slice boundaries from the key and order columns of ``rows`` if it is skewed.

        ``rows`` may be a cheap proxy for the table that will be windowed, such as the scan that it derives from.
        There are at most a few boundaries per shuffle partition, regardless of table size, unless a caller that holds
        a slice in memory caps the slice size at about ``max_slice_rows``.
        """
        spark = rows.sparkSession
        max_group_rows, total_rows = (
            rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        if total_rows and max_slice_rows:
            num_tasks = max(num_tasks, total_rows // max_slice_rows + 1)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
        )
        if not total_rows or max_group_rows <= max(
            min_slice_rows, total_rows // num_tasks
        ):
            return cls(tuple(keys), tuple(order), size=total_rows or 0)
        slice_rows = max(min_slice_rows, total_rows // (num_tasks * SLICES_PER_TASK))
        samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        sample_df = rows.select(*keys, *order).sample(
            samples_per_slice / slice_rows, seed=0
        )
        boundaries = (
            sample_df.withColumn(
                "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(F.col("place") % samples_per_slice == 0)
            .agg(F.sort_array(F.collect_set(F.struct(*keys, *order))).alias("points"))
            .select(F.inline("points"))
            .select(*keys, F.to_json(F.struct(*keys, *order)).alias("point"))
        )
        return cls(tuple(keys), tuple(order), tuple(boundaries.collect()), total_rows)

    def reordered(self, rows: DataFrame, order: Sequence[str]) -> "Ordering":
        """Return an ordering with the same keys and a new sort order. ``rows`` is scanned only if skew was detected."""
        return (
            self.balanced_on(rows, self.keys, order)
            if self.cuts
            else replace(self, order=tuple(order))
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if there is no skew, so that all later per-group operations share one shuffle.

        Each of those operations may sort the partition. Spark would size partitions by compressed bytes, a poor
        estimate of sort memory, so a large table's partition count is derived from its row count.
        """
        if self.cuts:
            return rows
        num_partitions = math.ceil(self.size / CLUSTERED_ROWS_PER_TASK)
        is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        return (
            rows.repartition(num_partitions, *self.keys)
            if is_large
            else rows.repartition(*self.keys)
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before the row, found by binary search."""
        rows = rows.withColumn(SLICE_COLUMN, F.lit(0))
        if not self.cuts:
            return rows
        boundaries_schema = ArrayType(
            rows.select(*self.keys, *self.order).schema.toNullable()
        )
        sort_key = F.struct(*self.keys, *self.order)
        node_index = F.col(SLICE_COLUMN)
        # Each iteration resolves one bit of the index, using the boundaries on one level of the search tree.
        for stride in (
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        ):
            boundaries_json = ",".join(
                boundary.point for boundary in self.cuts[stride - 1 :: 2 * stride]
            )
            midpoint = F.get(
                F.from_json(F.lit(f"[{boundaries_json}]"), boundaries_schema),
                node_index,
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                2 * node_index + F.when(midpoint <= sort_key, 1).otherwise(0),
            )
        return rows

    def previous(self, rows: DataFrame, /, **values: Column | str) -> DataFrame:
        """Add a lag column for each named value, holding the previous row's value or null in a group's first row."""
        return self._look_back(
            rows,
            1,
            lambda window: {
                name: F.lag(value).over(window) for name, value in values.items()
            },
        )

    def trailing(
        self, rows: DataFrame, size: int, /, **aggregates: Column
    ) -> DataFrame:
        """Add each named aggregate over up to ``size`` preceding rows, excluding the current row."""
        return self._look_back(
            rows,
            size,
            lambda window: {
                name: agg.over(window.rowsBetween(-size, -1))
                for name, agg in aggregates.items()
            },
        )

    def trailing_counts(
        self, rows: DataFrame, size: int, /, **conditions: Column
    ) -> DataFrame:
        """Add a count of the rows matching each condition among up to ``size`` preceding rows.

        Spark recomputes a sliding frame for every row. Subtracting two running counts costs the same for any size.
        """

        def build_count_exprs(window: WindowSpec) -> dict[str, Column]:
            preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
            running_counts = {
                name: F.count(F.when(condition, 1)).over(preceding_frame)
                for name, condition in conditions.items()
            }
            return {
                name: (count - F.lag(count, size, 0).over(window)).cast("int")
                for name, count in running_counts.items()
            }

        return self._look_back(rows, size, build_count_exprs)

    def running(
        self,
        rows: DataFrame,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add cumulative aggregates over all preceding rows in the group, excluding the current row.

        Each entry in ``totals`` becomes a running sum from 0. Each entry in ``latest`` becomes the last non-null value.
        """
        totals, latest = dict(totals or {}), dict(latest or {})
        rows = rows.withColumns(totals | latest)
        preceding_frame = self._window().rowsBetween(Window.unboundedPreceding, -1)
        slice_aggs = _running_aggregates(preceding_frame, totals, latest)
        if not self.cuts:
            return rows.withColumns(slice_aggs)

        sliced_df = materialize(self.with_slice(rows), "sliced")
        sort_key = F.struct(*self.order)
        slice_summaries = (
            sliced_df.filter(self._in_cut_group())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *[F.sum(name).alias(name) for name in totals],
                *[
                    F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(
                        name
                    )
                    for name in latest
                ],
            )
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = slice_summaries.withColumns(
            _running_aggregates(preceding_slices, totals, latest)
        ).select(*self.keys, SLICE_COLUMN, F.struct(*totals, *latest).alias("carried"))
        merged_aggs = {
            name: slice_aggs[name] + F.coalesce(F.col("carried")[name], F.lit(0))
            for name in totals
        }
        merged_aggs |= {
            name: F.coalesce(slice_aggs[name], F.col("carried")[name])
            for name in latest
        }
        return (
            sliced_df.join(carryover_df, [*self.keys, SLICE_COLUMN], "left")
            .withColumns(merged_aggs)
            .select(*rows.columns)
        )

    def row_number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group as a bigint."""
        return self.running(rows, totals={name: F.lit(1)}).withColumn(
            name, F.col(name) + 1
        )

    def rank(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the 1-based rank within each group, with gaps after ties. The order columns may have ties, but no nulls."""
        if not self.cuts:
            return rows.withColumn(name, F.rank().over(self._window()).cast("bigint"))
        # Tied rows cannot be split across slices, so aggregate them into counts first.
        rank_keys = [*self.keys, *self.order]
        ranks = self.running(
            rows.groupBy(*rank_keys).count(), totals={name: F.col("count")}
        )
        return rows.join(
            ranks.select(*rank_keys, (F.col(name) + 1).alias(name)), rank_keys
        ).select(*rows.columns, name)

    def _window(self) -> WindowSpec:
        has_null_key = reduce(
            operator.or_, [F.col(key).isNull() for key in self.keys], F.lit(False)
        )
        null_key_salts = [F.when(has_null_key, F.col(name)) for name in self.order]
        return Window.partitionBy(
            *self.keys, *null_key_salts, *([SLICE_COLUMN] if self.cuts else [])
        ).orderBy(*self.order)

    def _in_cut_group(self) -> Column:
        predicates = [
            F.col(key).isin(list({boundary[key] for boundary in self.cuts}))
            for key in self.keys
        ]
        return reduce(operator.and_, predicates, F.lit(True))

    def _look_back(
        self,
        rows: DataFrame,
        max_lag: int,
        build_exprs: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Evaluate window expressions that read at most ``max_lag`` preceding rows, using overlapping slices."""
        if not self.cuts:
            return rows.withColumns(build_exprs(self._window()))

        sliced_df = materialize(self.with_slice(rows), "sliced")
        desc_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *[F.desc(name) for name in self.order]
        )
        slice_tails = (
            sliced_df.filter(self._in_cut_group())
            .withColumn("from_end", F.row_number().over(desc_window))
            .filter(F.col("from_end") <= max_lag)
        )
        # Replicate each tail row to every later slice, up to the one holding the last row whose frame includes it.
        group_window = Window.partitionBy(*self.keys)
        last_target_slice = F.coalesce(
            F.lead(SLICE_COLUMN, max_lag).over(group_window.orderBy(*self.order)),
            F.max(SLICE_COLUMN).over(group_window),
        )
        overlap_df = (
            slice_tails.withColumn("last_reader", last_target_slice)
            .filter(F.col("last_reader") > F.col(SLICE_COLUMN))
            .withColumn(
                SLICE_COLUMN,
                F.explode(F.sequence(F.col(SLICE_COLUMN) + 1, "last_reader")),
            )
            .select(*sliced_df.columns, F.lit(True).alias(OVERLAP_COLUMN))
        )
        combined_df = sliced_df.withColumn(OVERLAP_COLUMN, F.lit(False)).unionByName(
            overlap_df
        )
        return (
            combined_df.withColumns(build_exprs(self._window()))
            .filter(~F.col(OVERLAP_COLUMN))
            .drop(SLICE_COLUMN, OVERLAP_COLUMN)
        )


def _running_aggregates(
    frame: WindowSpec, totals: Mapping[str, Column], latest: Mapping[str, Column]
) -> dict[str, Column]:
    sums = {name: F.coalesce(F.sum(name).over(frame), F.lit(0)) for name in totals}
    return sums | {name: F.last(name, ignorenulls=True).over(frame) for name in latest}


def play_order(plays: DataFrame) -> Ordering:
    """Return the chronological ordering of plays within each game."""
    return Ordering.balanced_on(plays, ["game_id"], ["play_id"])
