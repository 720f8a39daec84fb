"""Jobs that replay the stored feed through the stateful streaming jobs and return their tables."""

from pyspark.sql import DataFrame, SparkSession

from freshet.paths import HadoopPath
from freshet.runtime import resolve_work_dir
from freshet.schemas import CHANGE, ORDER_TOPIC, RETRY_TOPIC, select_fields
from freshet.sources.replay import (
    REPLAY_BATCH_CAP,
    ChunkedReplay,
    batch_chunk_expr,
    stream_table,
)
from freshet.sources.tables import build_topic_filter, read_changes
from freshet.streaming.activity import WindowActivity
from freshet.streaming.dedup import deduplicate_payloads
from freshet.streaming.fulfilment import FulfilmentMatches
from freshet.streaming.job import DEFAULT_TRIGGER_SECONDS, StreamJob
from freshet.streaming.lateness import LateChangeRouter
from freshet.streaming.notices import StatusNotifications
from freshet.streaming.sessions import UserSessions
from freshet.streaming.summary import CategorySummary


def _read_change_stream(
    spark: SparkSession,
    data_dir: str,
    folder: HadoopPath,
    batch_cap: int,
    *extra_fields: str
) -> DataFrame:
    """Stream order changes with their IDs, update time and `extra_fields`."""
    schema = select_fields(
        CHANGE, "change_id", "order_id", "updated_time", *extra_fields
    )
    return stream_table(
        spark, data_dir, "order_changes", folder / "feed", schema, batch_cap
    )


def category_summary_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
    drain: bool = True,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Incrementally update orders, units and revenue per category as new order versions arrive.

    With `drain`, the job stops once all changes are processed. Otherwise it runs a micro-batch
    every `trigger_seconds` until the timeout or a shutdown.
    """
    work_path = resolve_work_dir(spark, work_dir)
    changes = _read_change_stream(
        spark, data_dir, work_path, batch_cap, "category", "price", "quantity"
    )
    summary = CategorySummary(changes, work_path)
    summary.job.run(None if drain else trigger_seconds, timeout_seconds)
    return summary.read()


def stream_window_activity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Track changes and completions per category in one-hour windows sliding every 15 minutes."""
    work_path = resolve_work_dir(spark, work_dir)
    fields = ["category", "order_status", "price", "quantity"]
    activity = WindowActivity(
        _read_change_stream(spark, data_dir, work_path, batch_cap, *fields), work_path
    )
    activity.job.drain()
    return activity.read()


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Group each buyer's order placements into sessions with a 30-minute inactivity gap."""
    work_path = resolve_work_dir(spark, work_dir)
    changes = _read_change_stream(
        spark, data_dir, work_path, batch_cap, "user_id", "order_status"
    )
    sessions = UserSessions(changes, work_path)
    sessions.job.drain()
    return sessions.read()


def stream_fulfilment_match(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Match payments with shipments to find orders not shipped within 72 hours of payment."""
    work_path = resolve_work_dir(spark, work_dir)
    changes = _read_change_stream(spark, data_dir, work_path, batch_cap, "order_status")
    matches = FulfilmentMatches(changes, work_path)
    matches.job.drain()
    return matches.read()


def stream_status_notices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit a notification for each order status transition, in arrival order."""
    work_path = resolve_work_dir(spark, work_dir)
    changes = read_changes(spark, data_dir).selectExpr(
        "batch_id", "change_id", "order_id", "updated_time", "order_status"
    )
    replay = ChunkedReplay(changes, batch_chunk_expr(changes), work_path / "feed")
    notifications = StatusNotifications(replay.stream(), work_path)
    notifications.job.drain_each(replay)
    return notifications.read()


def stream_late_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route late changes to a separate table and return them.

    A change is late if it is over an hour older than the maximum event time of earlier batches.
    """
    work_path = resolve_work_dir(spark, work_dir)
    replay = ChunkedReplay(
        read_changes(spark, data_dir), "batch_id", work_path / "feed"
    )
    router = LateChangeRouter(replay.stream(), work_path)
    router.job.drain_each(replay)
    return router.late.read().selectExpr(
        "change_id", "batch_id", "order_id", "updated_time", "mark_time", "seconds_late"
    )


def stream_dedup_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Merge the order topic and its retry topic into one directory, deduplicated by payload."""
    work_path = resolve_work_dir(spark, work_dir)
    messages = stream_table(
        spark, data_dir, "order_messages", work_path / "topics", None, batch_cap
    )
    deduplicated = deduplicate_payloads(
        messages.where(build_topic_filter(ORDER_TOPIC, RETRY_TOPIC))
    )
    StreamJob.to_folder(
        deduplicated, work_path / "passed", work_path / "checkpoint"
    ).drain()
    return (
        spark.read.schema(deduplicated.schema)
        .parquet(str(work_path / "passed"))
        .selectExpr(
            "value_sha256",
            "CAST(length(msg_value) AS BIGINT) AS value_bytes",
            "topic",
            "msg_partition",
            "msg_offset",
        )
    )
