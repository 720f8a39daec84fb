"""Recovery jobs for restarts, crashes, outages and malformed producer messages."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from freshet.functions.json import to_json_object
from freshet.functions.text import literal, decode_utf8
from freshet.operators.cleaning import ACCEPTED, REJECTED, clean_orders
from freshet.operators.codec import decode
from freshet.operators.grouping import latest, summarize
from freshet.operators.offsets import CONSUMER_KEY, PARTITION, get_latest_commits
from freshet.operators.payloads import find_dead_letters, recover_dead_letters
from freshet.plans.ingest import WHOLE_TOPIC, order_destination
from freshet.plans.tables import build_initial_load
from freshet.plans.topics import get_broker
from freshet.runtime import cached, materialize, resolve_work_dir
from freshet.schemas import (
    INT,
    LONG,
    MESSAGE,
    ORDER,
    ORDER_FIELDS,
    ORDER_TOPIC,
    POSITION,
    STRING,
    build_schema,
    select_fields,
)
from freshet.sinks.maintenance import IntegrityError
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes, save
from freshet.sources.json_files import decode_json_files, split_json_files
from freshet.sources.replay import REPLAY_BATCH_CAP, prepare_replay_files
from freshet.sources.subscription import Offsets
from freshet.sources.tables import (
    build_topic_filter,
    read_order_files,
    read_order_topic,
    read_stored_orders,
    read_table,
    repartition_for_parsing,
    get_table_size_bytes,
    table_path,
)
from freshet.sources.topic_folder import TopicFolder, compared_to, to_offsets
from freshet.streaming.ingest import RAW_ORDERS, Ingest

INGEST_GROUP = "order-ingest"
RELAY_GROUP = "order-legacy"
RELAY_TOPIC = "ODS_ORDER_BY_ID"

# A relayed message's serial number is its source partition followed by this many bits of offset.
_OFFSET_BITS = 47

_POSITION_COLUMNS = POSITION.fieldNames()

# Count deliveries per order to detect a batch that was applied twice.
_COUNTED_ORDERS_SPEC = replace(
    RAW_ORDERS,
    steps=(lambda orders: orders.selectExpr("*", "1L AS deliveries"),),
    counters=("deliveries",),
)

# Stored rows have no partition or offset, so messages take precedence on timestamp ties.
_REPLAYED_ORDERS_SPEC = TableSpec(
    build_schema(ORDER, POSITION),
    partition_by="category",
    keys=("order_id",),
    precedence=("updated_time", *_POSITION_COLUMNS, "category"),
)

# Stored rows take precedence on timestamp ties, since an export is only an earlier snapshot.
_BACKFILLED_ORDERS_SPEC = TableSpec(
    build_schema(ORDER, file_id=LONG, element_no=INT),
    partition_by="category",
    keys=("order_id",),
    precedence=("updated_time", "file_id IS NULL", "file_id", "element_no", "category"),
)

_CONSUMER_OFFSETS_SPEC = TableSpec(
    build_schema(group_name=STRING, topic=STRING, msg_partition=LONG, next_offset=LONG),
    keys=tuple(CONSUMER_KEY),
    precedence=("next_offset",),
)


class InjectedFailure(RuntimeError):
    """Raised by `order_stream_restart` to simulate a crash."""


def order_stream_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Simulate a graceful stop and a crash of the ingest to demonstrate exactly-once processing.

    The first run stops after one batch. The second fails after writing its batch but before
    checkpointing it, and is logged like any other failure. The third drains the topic.
    """
    work_path = resolve_work_dir(spark, work_dir)
    files = prepare_replay_files(
        spark, data_dir, "order_messages", work_path / "topic", batch_cap=batch_cap
    )
    topic = TopicFolder(spark, files.path, files.files_per_batch)
    destination = order_destination(work_path, spark, data_dir)
    ingest_args = (spark, topic, WHOLE_TOPIC, _COUNTED_ORDERS_SPEC, destination)
    ingest = Ingest.from_topics(*ingest_args)
    failed_batches = []

    def inject_failure(_: DataFrame, batch: Batch) -> None:
        failed_batches.append(batch)
        raise InjectedFailure(f"planned failure after writing batch {batch.number}")

    ingest.job.step()
    try:
        Ingest.from_topics(*ingest_args, after_write=inject_failure).job.drain()
    except StreamingQueryException:
        if not failed_batches:
            raise
    ingest.job.drain()

    snapshot_before_restart = ingest.table.refresh()
    orders = ingest.run(trigger_seconds=None)
    if ingest.table.refresh() != snapshot_before_restart:
        raise IntegrityError("a start without new input changed the table")
    return orders.selectExpr(
        "order_id", "category", "order_status", "updated_time", "deliveries"
    )


def _read_unconsumed_messages(
    spark: SparkSession, data_dir: str, start: str | Offsets, kafka: str | None
) -> DataFrame:
    """Read the order topic from explicit offsets or a consumer group's latest commits.

    `start` is either the offsets or the group name. Partitions without an offset are skipped.
    """
    if isinstance(start, str):
        commits = read_table(spark, data_dir, "offset_commits").where(
            f"group_name = {literal(start)} AND {build_topic_filter(ORDER_TOPIC)}"
        )
        start = to_offsets(
            get_latest_commits(commits).selectExpr(*PARTITION, "next_offset")
        )
    messages = get_broker(
        spark, kafka, table_path(data_dir, "order_messages")
    ).read_from(start)
    # A live topic grows between reads; materialize so the end offsets match the rows processed.
    return materialize(messages) if kafka else messages


def _get_next_offsets(messages: DataFrame, group: str) -> DataFrame:
    return summarize(
        messages,
        PARTITION,
        f"{literal(group)} AS group_name",
        "max(msg_offset) + 1 AS next_offset",
    )


def offset_replay(
    spark: SparkSession,
    data_dir: str,
    group: str = INGEST_GROUP,
    kafka: str | None = None,
) -> DataFrame:
    """Preview a replay by decoding the messages that a consumer group has not yet consumed.

    Messages are read from the stored topic unless `kafka` specifies a cluster.
    """
    unconsumed = _read_unconsumed_messages(spark, data_dir, group, kafka)
    return decode(unconsumed.distinct(), ORDER, keep=_POSITION_COLUMNS)


def order_replay_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = INGEST_GROUP,
    kafka: str | None = None,
) -> DataFrame:
    """Upsert a consumer group's unconsumed messages into the stored orders after an outage.

    Messages are read from the stored topic unless `kafka` specifies a cluster. The new offsets are
    committed to the `offsets` table only after the orders are committed.
    """
    work_path = resolve_work_dir(spark, work_dir)
    size_bytes = get_table_size_bytes(spark, data_dir, "stored_orders")
    orders_table = Table.ensure(
        spark, work_path / "orders", _REPLAYED_ORDERS_SPEC, expected_bytes=size_bytes
    )
    offsets_table = Table.ensure(spark, work_path / "offsets", _CONSUMER_OFFSETS_SPEC)
    unconsumed = _read_unconsumed_messages(spark, data_dir, group, kafka)
    topic_path = table_path(data_dir, "order_messages")
    messages = (
        unconsumed
        if kafka
        else repartition_for_parsing(unconsumed, topic_path, uneven=True)
    )
    apply_writes(
        [
            build_initial_load(orders_table, data_dir),
            WriteRequest(
                orders_table, "upsert", decode(messages, ORDER, keep=_POSITION_COLUMNS)
            ),
            WriteRequest(
                offsets_table,
                "upsert",
                _get_next_offsets(unconsumed, group),
                unique=True,
            ),
        ]
    )
    return orders_table.read().selectExpr(*ORDER_FIELDS)


def order_topic_relay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = RELAY_GROUP,
    offsets: Offsets | None = None,
    source_kafka: str | None = None,
    target_kafka: str | None = None,
    target_topic: str = RELAY_TOPIC,
) -> DataFrame:
    """Relay a group's unconsumed messages to a topic keyed by order ID, and read that topic back.

    `offsets` overrides the group's commits. Messages without an order ID keep their original key,
    and each serial number encodes the source partition and offset. Source and target are
    directories unless Kafka clusters are specified. A rerun with the same `work_dir` resumes from
    its `offsets` table.
    """
    work_path = resolve_work_dir(spark, work_dir)
    target_broker = get_broker(
        spark, target_kafka, (work_path / "topics").make_folder()
    )
    committed_offsets = Table.ensure(
        spark, work_path / "offsets", _CONSUMER_OFFSETS_SPEC
    )
    planned_offsets = Table.ensure(
        spark, work_path / "planned", TableSpec(_CONSUMER_OFFSETS_SPEC.schema)
    )

    def build_end_offset_filter(end_offsets: Table) -> str:
        group_offsets = end_offsets.read().where(f"group_name = {literal(group)}")
        return compared_to(
            to_offsets(group_offsets.select(*PARTITION, "next_offset")), "<"
        )

    # Persist the end offsets before publishing so that a retry commits exactly what was sent.
    batch = Batch(group, committed_offsets.refresh().number)
    unconsumed = _read_unconsumed_messages(
        spark, data_dir, offsets or group, source_kafka
    )
    unsent = unconsumed.where(f"NOT ({build_end_offset_filter(committed_offsets)})")
    planned_offsets.overwrite_partitions(_get_next_offsets(unsent, group), batch)
    if planned_offsets.has_applied(batch):
        batch_messages = _rekey_by_order_id(
            unsent.where(build_end_offset_filter(planned_offsets))
        )
        target_broker.publish(
            target_topic, [(batch.number, materialize(batch_messages))]
        )
        committed_offsets.upsert(planned_offsets.read())

    return target_broker.read_topic(target_topic).selectExpr(
        f"shiftright(msg_serial, {_OFFSET_BITS}) AS source_partition",
        f"msg_serial & {2**_OFFSET_BITS - 1} AS source_offset",
        f"{decode_utf8('msg_key')} AS msg_key",
        "sha2(msg_value, 256) AS value_sha256",
        *_POSITION_COLUMNS,
    )


def _rekey_by_order_id(messages: DataFrame) -> DataFrame:
    in_range = f"msg_offset BETWEEN 0 AND {2**_OFFSET_BITS - 1}"
    offset_expr = f"IF({in_range}, msg_offset, raise_error('an offset is too large for a serial number'))"
    decoded = decode(
        messages, select_fields(ORDER, "order_id"), keep=MESSAGE.fieldNames()
    )
    return decoded.selectExpr(
        "coalesce(CAST(order_id AS BINARY), msg_key) AS msg_key",
        "msg_value",
        f"msg_partition * {2**_OFFSET_BITS} + {offset_expr} AS msg_serial",
    )


def order_file_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing and stale orders from exported files, writing rejects to `quarantine`."""
    work_path = resolve_work_dir(spark, work_dir)
    size_bytes = get_table_size_bytes(spark, data_dir, "stored_orders")
    orders_table = Table.ensure(
        spark, work_path / "orders", _BACKFILLED_ORDERS_SPEC, expected_bytes=size_bytes
    )
    files = split_json_files(read_order_files(spark, data_dir))
    with cached(files):
        decoded = decode_json_files(files, ORDER)
        orders = clean_orders(decoded.records)
        rejected = orders.where(REJECTED).unionByName(
            decoded.unreadable.selectExpr("file_id", "reason AS reject_reason"),
            allowMissingColumns=True,
        )
        quarantine_table = Table.ensure(
            spark, work_path / "quarantine", TableSpec(rejected.schema)
        )
        apply_writes(
            [
                build_initial_load(orders_table, data_dir),
                WriteRequest(quarantine_table, "replace", rejected.hint("rebalance")),
                WriteRequest(orders_table, "upsert", orders.where(ACCEPTED)),
            ]
        )
    return orders_table.read().selectExpr(*ORDER_FIELDS)


def order_export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that are missing or mismatched between the stored table and the exported files.

    Compares the latest record per order on each side, without cleaning the data first.
    """

    def get_latest_orders(df: DataFrame, alias: str, *tiebreakers: str) -> DataFrame:
        df = latest(
            df.where("order_id IS NOT NULL"),
            ["order_id"],
            ["updated_time", *tiebreakers],
        )
        return df.selectExpr(
            "order_id", f"struct({', '.join(ORDER_FIELDS)}) AS {alias}"
        )

    file_records = decode_json_files(
        split_json_files(read_order_files(spark, data_dir)), ORDER
    ).records
    exported = get_latest_orders(file_records, "exported", "file_id", "element_no")
    stored = get_latest_orders(
        read_stored_orders(spark, data_dir), "stored", "category"
    )
    mismatch_exprs = (
        f"IF(stored.{c} <=> exported.{c}, NULL, '{c}')" for c in sorted(ORDER_FIELDS)
    )
    mismatched_fields = f"concat_ws(',', {', '.join(mismatch_exprs)})"
    findings = stored.join(exported, "order_id", "full").selectExpr(
        "order_id",
        """CASE
            WHEN stored IS NULL THEN 'not_stored'
            WHEN exported IS NULL THEN 'not_exported'
            WHEN stored.updated_time <=> exported.updated_time THEN 'conflict'
            WHEN struct(stored.updated_time) < struct(exported.updated_time) THEN 'stored_older'
            ELSE 'stored_newer'
        END AS finding""",
        "stored.updated_time AS stored_time",
        "exported.updated_time AS exported_time",
        f"IF(stored IS NULL OR exported IS NULL, NULL, {mismatched_fields}) AS differing_fields",
    )
    return findings.where("differing_fields IS DISTINCT FROM ''")


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover orders from messages that decode without an order ID, and write them as new messages.

    Recovered orders go to the `redriven` table; unrecoverable dead letters go to `unrecovered`.
    """
    work_path = resolve_work_dir(spark, work_dir)
    dead_letters = find_dead_letters(read_order_topic(spark, data_dir), "order_id")
    with cached(dead_letters):
        recovered = recover_dead_letters(
            dead_letters, ORDER, "order_id", keep=_POSITION_COLUMNS
        ).selectExpr(
            "*",
            "CAST(order_id AS BINARY) AS msg_key",
            f"CAST({to_json_object(ORDER)} AS BINARY) AS msg_value",
        )
        redriven = save(recovered, work_path / "redriven")
        save(
            dead_letters.join(redriven, _POSITION_COLUMNS, "left_anti"),
            work_path / "unrecovered",
        )
    return redriven.selectExpr(
        *_POSITION_COLUMNS,
        "element_no",
        "order_id",
        "category",
        "order_status",
        "price",
        "quantity",
    )
