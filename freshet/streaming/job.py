"""Manage the lifecycle of a streaming query: start, await and stop."""

from __future__ import annotations

import logging
import math
import signal
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freshet.paths import HadoopPath
from freshet.runtime import scoped_settings
from freshet.sinks.spec import Batch

log = logging.getLogger(__name__)

DEFAULT_TRIGGER_SECONDS = 10.0

BatchHandler = Callable[[DataFrame, Batch], None]

# Each callable writes one batch.
BatchSteps = Iterator[Callable[[], None]]

# Default query settings, applied unless the session overrides them.
_QUERY_DEFAULTS = {
    "spark.sql.streaming.minBatchesToRetain": "100",
    # Late data is never dropped, so state outgrows the heap and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_WRITER_METADATA_FILE = "writer.json"
_POLL_SECONDS = 0.5
_ONE_TRIGGER_SECONDS = 365 * 86400


class _TriggerThrottle:
    """Throttles a trigger's backlog to one batch per trigger interval until a stop is requested."""

    def __init__(self):
        self.seconds = 0.0
        self.stopping = threading.Event()

    def __call__(self, parts: BatchSteps) -> BatchSteps:
        next_run = None
        for part in parts:
            if next_run is not None and self.stopping.wait(
                max(next_run - time.monotonic(), 0)
            ):
                raise InterruptedError(
                    "stopped with a backlog left, which a restart picks up"
                )
            next_run = time.monotonic() + self.seconds
            yield part


def whole(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a trigger's entire input as a single batch."""
    yield rows


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that can be started repeatedly from the same checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: HadoopPath
    pace: _TriggerThrottle = field(default_factory=_TriggerThrottle)

    @classmethod
    def for_each_batch(
        cls,
        stream: DataFrame,
        handler: BatchHandler,
        checkpoint: HadoopPath,
        mode: str = "append",
        split_batch: Callable[[DataFrame], Iterator[DataFrame]] = whole,
    ) -> StreamJob:
        """Pass each micro-batch to `handler`, with the ID that tables use for idempotent writes.

        `split_batch` may split a trigger's input into several batches and must be deterministic.
        One batch is processed per trigger interval.
        """

        def build_steps(batch_df: DataFrame, first_batch: Batch) -> BatchSteps:
            with closing(split_batch(batch_df)) as parts:
                for part, rows in enumerate(parts):
                    yield partial(handler, rows, replace(first_batch, part=part))

        return cls.in_turns(stream, build_steps, checkpoint, mode)

    @classmethod
    def in_turns(
        cls,
        stream: DataFrame,
        build_steps: Callable[[DataFrame, Batch], BatchSteps],
        checkpoint: HadoopPath,
        mode: str = "append",
    ) -> StreamJob:
        """Call `build_steps` with each trigger's input and first batch; run one step per interval.

        The writer ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0, so it
        needs a new writer ID to distinguish its batches from those of the old one.
        """
        writer_id = checkpoint.read_note(_WRITER_METADATA_FILE)
        if writer_id is None:
            writer_id = uuid.uuid4().hex
            checkpoint.write_note(_WRITER_METADATA_FILE, writer_id)
        throttle = _TriggerThrottle()

        def handle_trigger(batch_df: DataFrame, batch_id: int) -> None:
            with closing(build_steps(batch_df, Batch(writer_id, batch_id))) as steps:
                for step in throttle(steps):
                    step()

        writer = stream.writeStream.outputMode(mode).foreachBatch(handle_trigger)
        return cls(stream.sparkSession, writer, checkpoint, throttle)

    @classmethod
    def to_folder(
        cls,
        stream: DataFrame,
        folder: HadoopPath,
        checkpoint: HadoopPath,
        partition_by: Sequence[str] = (),
    ) -> StreamJob:
        """Append the stream to a Parquet directory using Spark's exactly-once file sink."""
        if partition_by:
            stream = stream.hint("rebalance", *partition_by)
        writer = stream.writeStream.format("parquet").options(
            path=str(folder), compression="zstd"
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return cls(stream.sparkSession, writer, checkpoint)

    @contextmanager
    def running(
        self, trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    ) -> Iterator[StreamingQuery]:
        """Run the query for the duration of the `with` block. Failures are logged and re-raised."""
        trigger = (
            {"availableNow": True}
            if trigger_seconds is None
            else {"processingTime": f"{int(trigger_seconds * 1000)} milliseconds"}
        )
        self.pace.seconds = trigger_seconds or 0.0
        self.pace.stopping.clear()
        # A query copies the session's settings when it starts.
        with scoped_settings(self.spark, self._unset_defaults()):
            query = self.writer.trigger(**trigger).start(
                checkpointLocation=str(self.checkpoint)
            )
        log.info("stream %s started from %s", query.id, self.checkpoint)
        try:
            yield query
            if error := query.exception():
                raise error
        except Exception:
            log.exception("stream %s failed", query.id)
            raise
        finally:
            self.pace.stopping.set()
            query.stop()
        log.info("stream %s stopped", query.id)

    def run(
        self,
        trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS,
        timeout_seconds: float | None = None,
    ) -> bool:
        """Run until a timeout or shutdown signal, or until drained if `trigger_seconds` is None.

        Returns whether the query terminated on its own. A shutdown during a drain is an error.
        """
        with _shutdown_signal() as shutdown, self.running(trigger_seconds) as query:
            deadline = (
                math.inf
                if timeout_seconds is None
                else time.monotonic() + timeout_seconds
            )
            while not query.awaitTermination(_POLL_SECONDS):
                if shutdown.is_set() and trigger_seconds is None:
                    raise InterruptedError("shut down before the stream was drained")
                if shutdown.is_set() or time.monotonic() >= deadline:
                    return False
        return True

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.run(trigger_seconds=None)

    def drain_each(self, arrivals: Iterable) -> None:
        """Drain after each step of `arrivals`, so that no two steps share a micro-batch."""
        with _shutdown_signal() as shutdown, self.running(trigger_seconds=0) as query:
            query.processAllAvailable()
            for _ in arrivals:
                query.processAllAvailable()
                if shutdown.is_set():
                    raise InterruptedError("shut down before the stream was drained")

    def step(self) -> None:
        """Run a single trigger and stop cleanly, even if input remains."""
        with self.running(_ONE_TRIGGER_SECONDS) as query:
            while not query.awaitTermination(_POLL_SECONDS / 10):
                if (
                    query.lastProgress
                    or query.status["message"] == "Waiting for next trigger"
                ):
                    return

    def _unset_defaults(self) -> dict[str, str]:
        # State partitions are never coalesced, so size the partition count to the cluster.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        defaults = {**_QUERY_DEFAULTS, "spark.sql.shuffle.partitions": parallelism}
        conf = self.spark.conf
        return {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }


@contextmanager
def _shutdown_signal() -> Iterator[threading.Event]:
    """Defer SIGTERM until the block exits, yielding an event that is set when it is received."""
    shutdown_requested = threading.Event()
    if threading.current_thread() is not threading.main_thread():
        yield shutdown_requested
        return
    previous_handler = signal.signal(
        signal.SIGTERM, lambda *_: shutdown_requested.set()
    )
    try:
        yield shutdown_requested
    finally:
        signal.signal(
            signal.SIGTERM,
            signal.SIG_DFL if previous_handler is None else previous_handler,
        )
        if shutdown_requested.is_set():
            signal.raise_signal(signal.SIGTERM)
