"""Trigger settings and lifecycle management for streaming queries."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sideline.sources.files import write_with_success_marker
from sideline.sources.scratch import scratch_scope

ProgressCallback = Callable[[StreamingQueryProgress], None]

REPORT_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class Pace:
    """Trigger interval, cycle limit and rate limits for a streaming query.

    Without ``max_cycles`` the query runs until stopped. With it, the query processes all available input that many
    times, counting cycles with no input, and then terminates. A batch reads at most ``files_per_batch`` files from a
    directory or ``messages_per_batch`` messages from Kafka; any remaining backlog is left for later batches.
    """

    interval_seconds: float = 10
    max_cycles: int | None = None
    files_per_batch: int = 1_000
    messages_per_batch: int = 10_000_000

    def cycles(self) -> Iterator[int]:
        """Yield cycle numbers, sleeping for the trigger interval between them."""
        for cycle in islice(count(), self.max_cycles):
            if cycle:
                time.sleep(self.interval_seconds)
            yield cycle


CATCH_UP = Pace(max_cycles=1)


def resolve_checkpoint_path(output: str, checkpoint: str | None) -> str:
    """Return the checkpoint path, defaulting to a subdirectory of ``output`` so the two stay together."""
    return checkpoint or f"{output}/_checkpoint"


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    pace: Pace,
    on_progress: ProgressCallback | None = None,
) -> None:
    """Run a streaming query from its checkpoint, calling ``on_progress`` for each completed batch."""
    writer = writer.option("checkpointLocation", checkpoint)
    if pace.max_cycles is None:
        _monitor_query(
            writer.trigger(
                processingTime=f"{int(pace.interval_seconds * 1000)} milliseconds"
            ).start(),
            on_progress,
        )
        return
    for _ in pace.cycles():
        _monitor_query(writer.trigger(availableNow=True).start(), on_progress)


def run_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
) -> None:
    """Call ``handler`` with each micro-batch, or an aggregation's updated rows. A batch may be replayed after a failure."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_with_cleanup
        ),
        checkpoint,
        pace,
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to an append-only table. Each batch has its own directory, so replays are idempotent."""
    write_with_success_marker(df, f"{path}/batch={batch_id}")


def _monitor_query(query: StreamingQuery, on_progress: ProgressCallback | None) -> None:
    last_reported_batch_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress if on_progress else []:
                if (
                    progress.batchId > last_reported_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    on_progress(progress)
                    last_reported_batch_id = progress.batchId
    finally:
        query.stop()
