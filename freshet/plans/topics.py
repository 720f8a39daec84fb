"""Jobs that publish to topics, consume them and report on their partitions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.text import decode_utf8
from freshet.functions.time import utc_date
from freshet.operators import offsets
from freshet.operators.changes import split_batches
from freshet.operators.codec import decode, encode
from freshet.paths import HadoopPath
from freshet.runtime import resolve_work_dir
from freshet.schemas import ORDER, ORDER_TOPIC, RETRY_TOPIC, select_fields
from freshet.sources.kafka import KafkaBroker
from freshet.sources.subscription import (
    DEFAULT_BATCH_CAP,
    Broker,
    Offsets,
    Subscription,
)
from freshet.sources.tables import (
    build_topic_filter,
    read_changes,
    read_table,
    table_path,
)
from freshet.sources.topic_folder import TopicFolder
from freshet.streaming.job import StreamJob

SUBSCRIBED_AT = datetime(2025, 6, 23, tzinfo=timezone.utc)

# Maximum files per micro-batch for pass-through streams, to limit the work lost on failure.
FILES_PER_TRIGGER = 1000


def get_broker(
    spark: SparkSession,
    kafka: str | None,
    folder: str | HadoopPath,
    partitions: int = 8,
) -> Broker:
    """Return a broker for the `kafka` bootstrap servers if set, or a file-based one in `folder`."""
    return (
        KafkaBroker(spark, kafka)
        if kafka
        else TopicFolder(spark, folder, partitions=partitions)
    )


def build_message_batches(changes_df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split changes into batches and encode each change as a message keyed by `order_id`."""
    return [
        (batch_id, encode(batch_df, ORDER, key="order_id", serial="change_id"))
        for batch_id, batch_df in split_batches(changes_df)
    ]


def order_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    partitions: int = 8,
    kafka: str | None = None,
) -> DataFrame:
    """Publish the changes to a topic, preserving per-key ordering, and read them back.

    The default file-based topic is exactly-once. If `kafka` is set, delivery is at-least-once.
    """
    broker = get_broker(
        spark, kafka, resolve_work_dir(spark, work_dir) / "topics", partitions
    )
    broker.publish(ORDER_TOPIC, build_message_batches(read_changes(spark, data_dir)))
    payload_schema = select_fields(ORDER, "order_status", "updated_time")
    envelope_columns = ["msg_serial", "msg_key", "msg_partition", "msg_offset"]
    return decode(
        broker.read_topic(ORDER_TOPIC), payload_schema, keep=envelope_columns
    ).selectExpr(
        "msg_serial AS change_id",
        "CAST(msg_key AS STRING) AS msg_key",
        "msg_partition",
        "msg_offset",
        *payload_schema.fieldNames(),
    )


def topic_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Archive all raw records from the order and retry topics and return their metadata."""
    work_path = resolve_work_dir(spark, work_dir)
    broker = TopicFolder(
        spark, table_path(data_dir, "order_messages"), files_per_trigger
    )
    subscription = Subscription(
        (ORDER_TOPIC, RETRY_TOPIC), start="earliest", batch_cap=None
    )
    messages_df = broker.subscribe(subscription, work_path / "checkpoint").selectExpr(
        "*", f"{utc_date('msg_time')} AS msg_date"
    )
    archive_path = work_path / "archive"
    StreamJob.to_folder(
        messages_df, archive_path, work_path / "checkpoint", ["topic", "msg_date"]
    ).drain()
    return (
        spark.read.schema(messages_df.schema)
        .parquet(str(archive_path))
        .selectExpr(
            "topic",
            "msg_partition",
            "msg_offset",
            "msg_time",
            "msg_date",
            "CAST(length(msg_key) AS BIGINT) AS key_bytes",
            "CAST(length(msg_value) AS BIGINT) AS value_bytes",
            "sha2(msg_value, 256) AS value_sha256",
        )
    )


def subscribe_from_latest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: str | Offsets = "latest",
    subscribed_at: datetime = SUBSCRIBED_AT,
) -> DataFrame:
    """Return the order messages delivered to a consumer that first subscribed at `subscribed_at`.

    The existing backlog is skipped by default. `start` also accepts "earliest" or explicit offsets.
    """
    work_path = resolve_work_dir(spark, work_dir)
    broker = TopicFolder(spark, table_path(data_dir, "order_messages"))
    subscription = Subscription(
        start=subscribed_at if start == "latest" else start, batch_cap=None
    )
    messages_df = broker.subscribe(subscription, work_path / "checkpoint").selectExpr(
        "msg_partition",
        "msg_offset",
        "msg_time",
        f"{decode_utf8('msg_key')} AS msg_key",
    )
    StreamJob.to_folder(
        messages_df, work_path / "delivered", work_path / "checkpoint"
    ).drain()
    return (
        spark.read.schema(messages_df.schema)
        .parquet(str(work_path / "delivered"))
        .distinct()
    )


def rate_limited_ingest(
    spark: SparkSession, data_dir: str, batch_cap: int = DEFAULT_BATCH_CAP
) -> DataFrame:
    """Plan the offset ranges for consuming the order topic's backlog in rate-limited batches."""
    messages_df = read_table(spark, data_dir, "order_messages").where(
        build_topic_filter(ORDER_TOPIC)
    )
    return offsets.plan_backlog_batches(messages_df, batch_cap)


def offset_gap_report(
    spark: SparkSession, data_dir: str, fail_on_data_loss: bool = False
) -> DataFrame:
    """Report offset gaps per topic partition, or fail on any gap if `fail_on_data_loss` is set."""
    return offsets.find_offset_gaps(
        read_table(spark, data_dir, "order_messages"), fail_on_data_loss
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and whether it can resume from its committed offsets."""
    commits_df = read_table(spark, data_dir, "offset_commits")
    return offsets.compute_consumer_lag(
        commits_df, read_table(spark, data_dir, "order_messages")
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew in messages, bytes and keys across each topic's partitions."""
    return offsets.compute_partition_load(read_table(spark, data_dir, "order_messages"))


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose messages span multiple partitions and so cannot be ordered by offset."""
    return offsets.find_multi_partition_keys(
        read_table(spark, data_dir, "order_messages")
    ).selectExpr(
        "topic",
        "lower(hex(msg_key)) AS key_hex",
        f"{decode_utf8('msg_key')} AS msg_key",
        "partition_count",
        "array_join(CAST(partitions AS ARRAY<STRING>), ',') AS partition_list",
        "messages",
        "first_seen",
        "last_seen",
    )
