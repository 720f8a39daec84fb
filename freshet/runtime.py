"""Spark session utilities for shared scratch space, configuration and concurrent jobs."""

import json
import tempfile
import threading
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from freshet.paths import HadoopPath

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_JOBS = 4

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let AQE coalesce small shuffle partitions in cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Compression costs more than it saves for cached data that is read twice and unpersisted.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep small batches parallel: file-open overhead dominates when they span many partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing up to this many directories on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}

_scope_lock = threading.Lock()
_scopes: defaultdict[tuple, dict] = defaultdict(dict)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also accept external sessions."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("freshet").config(map=options).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> HadoopPath:
    """Return the base path for a job's tables: `work_dir` or an application scratch directory."""
    if work_dir is not None:
        return HadoopPath(spark, work_dir)
    return HadoopPath(spark, get_checkpoint_dir(spark)).make_scratch_folder("freshet")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, truncating its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Persist `rows` for the duration of the context and yield the row count.

    The cache is populated eagerly so that concurrent jobs don't each recompute the data.
    """
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Scopes may nest or overlap across threads; the newest active scope takes precedence.
    """
    scope_id = object()

    def apply_latest(key: str) -> None:
        value = next(reversed(_scopes[spark, key].values()))
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    with _scope_lock:
        for key, value in settings.items():
            _scopes[spark, key].setdefault("caller", spark.conf.get(key, None))
            _scopes[spark, key][scope_id] = value
            apply_latest(key)
    try:
        yield
    finally:
        with _scope_lock:
            for key in settings:
                del _scopes[spark, key][scope_id]
                apply_latest(key)
                if len(_scopes[spark, key]) == 1:
                    del _scopes[spark, key]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of metadata, such as offsets, without using a Python worker.

    Datetimes must be timezone-aware.
    """
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=lambda dt: dt.isoformat())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> Iterator[Result]:
    """Run a Spark action per item with bounded concurrency and yield results in input order.

    Overlapping independent jobs keeps executors busy while each job's last tasks finish.
    """
    if len(items) <= 1:
        yield from map(action, items)
        return
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures: deque = deque()
        try:
            for item in items:
                # Wrap per item so that each job gets its own copy of the thread-local properties.
                futures.append(
                    pool.submit(inheritable_thread_target(spark)(action), item)
                )
                if len(futures) > CONCURRENT_JOBS:
                    yield futures.popleft().result()
            while futures:
                yield futures.popleft().result()
        finally:
            for future in futures:
                future.cancel()
