"""Measure end-to-end latency from message arrival to visibility in a table."""

import time
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freshet.operators.cleaning import ACCEPTED
from freshet.operators.grouping import summarize
from freshet.runtime import materialize, create_small_df
from freshet.schemas import DOUBLE, LONG, build_schema
from freshet.sinks.spec import Batch
from freshet.sinks.table import Table
from freshet.sources.replay import ChunkedReplay
from freshet.streaming.job import StreamJob

_POLL_SECONDS = 0.05

_REPORT_SCHEMA = build_schema(
    batch_no=LONG,
    messages=LONG,
    orders=LONG,
    orders_readable=LONG,
    max_wait_seconds=DOUBLE,
    batch_seconds=DOUBLE,
)


class FreshnessProbe:
    """Feeds `replay` to an ingest job and looks up each batch's keys through a separate `reader`.

    Pass `note` as the ingest job's `after_write` callback, then call `measure`. Lookups run
    concurrently with the stream, so they don't add to the measured batch durations.
    """

    def __init__(self, reader: Table, replay: ChunkedReplay):
        self._reader = reader
        self._deliveries = replay
        self._sizes = replay.sizes()
        self._offered_at: dict[int, float] = {}
        self._unchecked: deque[tuple[int, list[int], DataFrame]] = deque()
        self._batches: dict[int, tuple] = {}
        self._durations: dict[int, float] = {}

    def note(self, records: DataFrame, batch: Batch) -> None:
        """Queue a batch's chunk IDs and the version it wrote for each key for verification."""
        chunk_ids = [
            row[0]
            for row in records.selectExpr(self._deliveries.by).distinct().collect()
        ]
        written = records.where(ACCEPTED).selectExpr(
            *self._reader.spec.keys, self._rank("written")
        )
        self._unchecked.append((batch.number, chunk_ids, materialize(written)))

    def measure(
        self, job: StreamJob, trigger_seconds: float, feed_rate: float
    ) -> DataFrame:
        """Run `job` on its trigger at `feed_rate` messages per second until all are readable.

        Returns one row per micro-batch: `messages`, `orders` written, `orders_readable`, the
        maximum latency from arrival to the verifying read, and the batch's duration and throughput.

        Once every published chunk is verified, the feed skips ahead to avoid waiting for empty
        triggers. It skips whole intervals, preserving each chunk's timing relative to the trigger.
        """
        pending_chunks, arrivals = deque(self._deliveries.remaining()), iter(
            self._deliveries
        )
        next_publish_at = time.monotonic()

        def publish_due_chunks() -> None:
            nonlocal next_publish_at
            if (
                not self._offered_at
                and (delay := next_publish_at - time.monotonic()) > 0
            ):
                next_publish_at -= (
                    delay - delay % trigger_seconds if trigger_seconds else delay
                )
            while pending_chunks and next_publish_at <= time.monotonic():
                self._offered_at[pending_chunks[0]] = time.monotonic()
                next(arrivals)
                next_publish_at += self._sizes[pending_chunks.popleft()] / feed_rate

        publish_due_chunks()
        with job.running(trigger_seconds) as query:
            while (
                pending_chunks
                or self._offered_at
                or self._batches.keys() - self._durations
            ):
                if query.awaitTermination(_POLL_SECONDS):
                    break
                publish_due_chunks()
                if self._unchecked:
                    self._check(*self._unchecked.popleft())
                self._note_durations(query)

        rows = [
            (n, *metrics, self._durations.get(n))
            for n, metrics in self._batches.items()
        ]
        return create_small_df(job.spark, rows, _REPORT_SCHEMA).selectExpr(
            "*", "try_divide(messages, batch_seconds) AS messages_per_second"
        )

    def _rank(self, alias: str) -> str:
        return f"struct({', '.join(self._reader.spec.precedence)}) AS {alias}"

    def _check(self, batch_no: int, chunk_ids: list[int], written: DataFrame) -> None:
        """Count the batch's keys that are readable at the written version or a newer one."""
        keys = list(self._reader.spec.keys)
        visible = self._reader.lookup(written).selectExpr(*keys, self._rank("found"))
        joined = summarize(written, keys, "max(written) AS written").join(
            visible, keys, "left"
        )
        counts = joined.selectExpr("count(*)", "count_if(found >= written)").first()
        latency = time.monotonic() - min(
            self._offered_at.pop(chunk) for chunk in chunk_ids
        )
        self._batches[batch_no] = (
            sum(self._sizes[chunk] for chunk in chunk_ids),
            *counts,
            latency,
        )

    def _note_durations(self, query: StreamingQuery) -> None:
        if self._batches.keys() - self._durations:
            for progress in query.recentProgress:
                if "addBatch" in progress.durationMs:
                    self._durations[progress.batchId] = progress.batchDuration / 1000
