"""End-to-end acceptance jobs that verify the ingest pipeline's user-facing guarantees."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import truncate_to_seconds
from freshet.operators.changes import get_current_orders
from freshet.operators.lookups import run_lookups, run_lookups_sql
from freshet.plans.ingest import MESSAGE_WEEK, WHOLE_TOPIC, order_destination
from freshet.plans.tables import MERGED_ORDER_TABLE
from freshet.plans.topics import build_message_batches
from freshet.runtime import run_concurrently, create_small_df, resolve_work_dir
from freshet.schemas import LONG, ORDER, ORDER_FIELDS, ORDER_TOPIC, STRING, build_schema
from freshet.sinks.commits import Commit
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table
from freshet.sources.replay import (
    REPLAY_BATCH_CAP,
    ChunkedReplay,
    batch_chunk_expr,
    stream_table,
)
from freshet.sources.tables import (
    build_topic_filter,
    read_changes,
    read_stored_orders,
    read_table,
    get_table_size_bytes,
)
from freshet.sources.topic_folder import Publisher, TopicFolder
from freshet.streaming.freshness import FreshnessProbe
from freshet.streaming.ingest import CLEAN_ORDERS, Feed, Ingest
from freshet.streaming.job import DEFAULT_TRIGGER_SECONDS, StreamJob

_NUMBERED_ORDERS = Feed(
    ORDER, "order_id", "updated_time", "category", tiebreak=("msg_serial",)
)

# Default catalog properties for the order table.
ORDER_TABLE_PROPERTIES = {"format-version": "2", "write.upsert.enabled": "true"}

_ROUND_TRIP_SCHEMA = build_schema(
    batch_id=LONG,
    orders_sent=LONG,
    rows_found=LONG,
    status_matches=LONG,
    name_matches=LONG,
    newest_order=STRING,
    second_order=STRING,
)

_LOOKUP_RESULTS_SPEC = TableSpec(
    build_schema(
        lookup_id=LONG,
        lookup_kind=STRING,
        version_no=LONG,
        through_batch_id=LONG,
        order_count=LONG,
        order_status=STRING,
    )
)


def order_round_trip_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish and ingest each batch, then verify presence, status, product name and ordering.

    Each run uses its own topic, table and checkpoint. A batch's table version is pinned before the
    next batch is published, and is validated while that next batch is ingested.
    """
    run_dir = resolve_work_dir(spark, work_dir).unique_child("run")
    changes_df = read_changes(spark, data_dir)
    topic = TopicFolder(spark, run_dir / "topics")
    publisher = Publisher(topic, ORDER_TOPIC)
    destination = order_destination(run_dir, spark, data_dir, "order_changes")
    ingest = Ingest.from_topics(
        spark, topic, WHOLE_TOPIC, _NUMBERED_ORDERS, destination
    )
    report_table = Table.ensure(
        spark, run_dir / "report", TableSpec(_ROUND_TRIP_SCHEMA)
    )

    def validate_batch(batch_id: int, table: Table, version: Commit) -> None:
        metrics = _compare_with_sent(
            table, version, changes_df.where(f"batch_id = {batch_id}")
        )
        report_table.append(
            create_small_df(spark, [(batch_id, *metrics)], _ROUND_TRIP_SCHEMA)
        )

    def publish_and_validate() -> Iterator[int]:
        pending_batch = None
        for batch_id in publisher.send_each(build_message_batches(changes_df)):
            if pending_batch:
                validate_batch(*pending_batch)
            yield batch_id
            table = Table(spark, destination.table)
            pending_batch = batch_id, table, table.refresh()
        if pending_batch:
            validate_batch(*pending_batch)

    ingest.job.drain_each(publish_and_validate())
    return report_table.read().where("orders_sent > 0")


def _compare_with_sent(table: Table, version: Commit, changes_df: DataFrame) -> tuple:
    """Return a batch's match counts against a table version, and that version's two latest IDs."""
    truncated_df = changes_df.selectExpr(
        "* EXCEPT (updated_time)",
        f"{truncate_to_seconds('updated_time')} AS updated_time",
    )
    expected_df = get_current_orders(truncated_df).selectExpr(
        "order_id", "order_status AS sent_status", "product_name AS sent_name"
    )
    actual_df = table.read_buckets(changes_df, version).selectExpr("*", "true AS found")
    match_counts_df = expected_df.join(actual_df, "order_id", "left").selectExpr(
        "count(DISTINCT order_id)",
        "count(found)",
        "count_if(found AND order_status <=> sent_status)",
        "count_if(found AND product_name <=> sent_name)",
    )
    latest_df = (
        table.read(version)
        .orderBy(F.desc_nulls_last("updated_time"), "order_id")
        .limit(2)
    )
    queries = [match_counts_df, latest_df.select("order_id")]
    [counts], latest_rows = run_concurrently(
        table.spark, lambda df: df.collect(), queries
    )
    return *counts, *[*(row.order_id for row in latest_rows), None, None][:2]


def order_table_sql(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table_name: str | None = None,
    properties: Mapping[str, str] = ORDER_TABLE_PROPERTIES,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Ingest the orders into a named table and run the lookup requests against it in plain SQL.

    The stored orders are loaded first, then the changes are streamed in. `table_name` defaults to
    a name derived from the work directory.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    table_name = (
        table_name or f"orders_{sha256(str(output_dir).encode()).hexdigest()[:12]}"
    )
    changes_df = stream_table(
        spark, data_dir, "order_changes", output_dir / "feed", batch_cap=batch_cap
    )
    destination = order_destination(output_dir, spark, data_dir, "order_changes")
    ingest = Ingest(
        changes_df.selectExpr(*ORDER_FIELDS, "change_id AS msg_serial"),
        replace(_NUMBERED_ORDERS, tiebreak=("msg_serial", "category")),
        replace(destination, name=table_name, properties=properties),
    )
    stored_df = read_stored_orders(spark, data_dir).selectExpr(
        "*", "bigint(NULL) AS msg_serial"
    )
    ingest.take(stored_df, Batch("initial load", 0))
    ingest.job.drain()
    return run_lookups_sql(read_table(spark, data_dir, "order_lookups"), table_name)


def read_during_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run lookup requests against consistent snapshots while a stream writes to the table.

    The changes arrive in a few chunks, and the requests are split by `asked_time` into as many
    groups. Each group reads the latest version as of its start while the next chunk is written.
    Each result records that version and the last batch of changes it includes.
    """
    run_dir = resolve_work_dir(spark, work_dir).unique_child("run")
    changes_df = read_changes(spark, data_dir)
    requests_df = read_table(spark, data_dir, "order_lookups")
    replay = ChunkedReplay(changes_df, batch_chunk_expr(changes_df), run_dir / "feed")
    chunk_ids = replay.remaining() or [None]
    size_bytes = get_table_size_bytes(spark, data_dir, "order_changes")
    writer = Table.ensure(
        spark, run_dir / "orders", MERGED_ORDER_TABLE, expected_bytes=size_bytes
    )
    reader = Table(spark, writer.path)
    results_table = Table.ensure(spark, run_dir / "answers", _LOOKUP_RESULTS_SPEC)

    request_time = "unix_seconds(asked_time)"
    min_time, max_time = (
        requests_df.selectExpr(f"min({request_time})", f"max({request_time})")
        .fillna(0)
        .first()
    )
    chunk_index_expr = f"({request_time} - {min_time}L) * {len(chunk_ids)} DIV {max_time - min_time + 1}"

    def process_requests(chunk_index: int, version: Commit) -> None:
        chunk_requests_df = requests_df.where(f"{chunk_index_expr} = {chunk_index}")
        version_cols = {
            "version_no": F.lit(version.number),
            "through_batch_id": F.lit(chunk_ids[chunk_index]),
        }
        results_table.append(
            run_lookups(chunk_requests_df, reader.read(version)).withColumns(
                version_cols
            )
        )

    job = StreamJob.for_each_batch(
        replay.stream(), writer.upsert, run_dir / "checkpoint"
    )
    replay_iter = iter(replay)
    next(replay_iter, None)
    job.drain()
    for chunk_index in range(len(chunk_ids)):
        version = reader.refresh()
        next(replay_iter, None)
        with job.running(trigger_seconds=None) as query:
            process_requests(chunk_index, version)
            query.awaitTermination()
    return results_table.read()


def stream_freshness_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
    deadline_seconds: float = 20.0,
    feed_rate: float = 10_000.0,
) -> DataFrame:
    """Run the triggered ingest on a live feed and measure the latency until orders are readable.

    The order topic is replayed week by week at `feed_rate` messages per second while the ingest
    runs; idle trigger intervals are skipped. The result has one row per micro-batch. Its timings
    are measured, so they vary between runs.
    """
    run_dir = resolve_work_dir(spark, work_dir).unique_child("run")
    messages_df = read_table(spark, data_dir, "order_messages").where(
        build_topic_filter(ORDER_TOPIC)
    )
    weekly_replay = ChunkedReplay(messages_df, MESSAGE_WEEK, run_dir / "topic")
    destination = order_destination(run_dir, spark, data_dir)
    probe = FreshnessProbe(Table(spark, destination.table), weekly_replay)
    topic = TopicFolder(spark, weekly_replay.inbox)
    ingest = Ingest.from_topics(
        spark, topic, WHOLE_TOPIC, CLEAN_ORDERS, destination, probe.note
    )
    return probe.measure(ingest.job, trigger_seconds, feed_rate).selectExpr(
        "*",
        f"orders_readable = orders AND max_wait_seconds <= {deadline_seconds} AS within_deadline",
    )
