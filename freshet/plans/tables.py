"""Jobs that create, update, audit and maintain the category-partitioned order table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.time import from_micros
from freshet.operators.changes import (
    CHANGE_PRECEDENCE,
    MERGE_PRECEDENCE,
    get_current_orders,
    get_latest_per_batch,
    split_batches,
)
from freshet.operators.grouping import latest, summarize
from freshet.paths import HadoopPath
from freshet.runtime import resolve_work_dir
from freshet.schemas import LONG, ORDER, ORDER_FIELDS, STRING, build_schema
from freshet.sinks import layout, maintenance
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes, save
from freshet.sources.tables import (
    read_changes,
    read_stored_orders,
    read_table,
    get_table_size_bytes,
)

ORDER_TABLE = TableSpec(ORDER, partition_by="category")

# Stores each row's change ID to break ties with later changes that have the same timestamp.
MERGED_ORDER_TABLE = TableSpec(
    build_schema(build_schema(batch_id=LONG, change_id=LONG), ORDER),
    partition_by="category",
    keys=("order_id",),
    precedence=MERGE_PRECEDENCE,
)

DEFAULT_AS_OF = datetime(2025, 4, 15, tzinfo=timezone.utc)

_CHANGES_TABLE = "order_changes"

_WRITTEN_COUNTS_SPEC = TableSpec(
    build_schema(batch_id=LONG, category=STRING, row_count=LONG)
)


def build_initial_load(table: Table, data_dir: str) -> WriteRequest:
    """Build an idempotent write request that loads the stored orders into a new table."""
    return WriteRequest(
        table,
        "append",
        read_stored_orders(table.spark, data_dir),
        Batch("initial load", 0),
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each micro-batch to the latest row per order, as a sink does before writing."""
    latest_df = get_latest_per_batch(read_changes(spark, data_dir))
    return latest_df.selectExpr("batch_id", "change_id", *ORDER_FIELDS)


def ensure_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and load the order table, then reopen it and return per-partition statistics."""
    path = resolve_work_dir(spark, work_dir) / "orders"
    apply_writes([build_initial_load(Table.ensure(spark, path, ORDER_TABLE), data_dir)])
    return summarize(
        Table.ensure(spark, path, ORDER_TABLE).read(),
        ["category"],
        "count(*) AS row_count",
        "min(updated_time) AS first_update",
        "max(updated_time) AS last_update",
    )


def overwrite_partitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply each batch to the stored orders as a dynamic partition overwrite by category."""
    table = Table.ensure(
        spark, resolve_work_dir(spark, work_dir) / "orders", ORDER_TABLE
    )
    apply_writes(_build_overwrites(table, data_dir))
    return table.read()


def _build_overwrites(table: Table, data_dir: str) -> list[WriteRequest]:
    writes = [build_initial_load(table, data_dir)]
    for batch_id, batch_df in split_batches(read_changes(table.spark, data_dir)):
        latest_df = latest(batch_df, ["order_id"], CHANGE_PRECEDENCE)
        writes.append(
            WriteRequest(
                table,
                "overwrite_partitions",
                latest_df,
                Batch(_CHANGES_TABLE, batch_id),
            )
        )
    return writes


def batch_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite partitions per batch and log added, removed and total row counts to `audit`.

    Each commit's row counts per category are appended to `written`, and the overwrite metrics
    are derived from those counts alone. An empty batch does not create a table version.
    """
    work_path = resolve_work_dir(spark, work_dir)
    table = Table.ensure(spark, work_path / "orders", ORDER_TABLE)
    counts_table = Table.ensure(spark, work_path / "written", _WRITTEN_COUNTS_SPEC)
    for write in _build_overwrites(table, data_dir):
        apply_writes([write])
        if not table.has_applied(write.batch):
            continue
        batch_id = (
            write.batch.number if write.batch.writer == _CHANGES_TABLE else "NULL"
        )
        counts_df = summarize(
            table.last_written(), ["category"], "count(*) AS row_count"
        )
        counts_table.append(
            counts_df.selectExpr("*", f"bigint({batch_id}) AS batch_id"), write.batch
        )

    input_counts_df = summarize(
        read_changes(spark, data_dir), ["batch_id"], "count(*) AS input_rows"
    )
    metric_columns = ["input_rows", "added_rows", "removed_rows", "changed_partitions"]
    running_window = "OVER (ORDER BY batch_id)"
    audit_df = (
        input_counts_df.join(
            read_table(spark, data_dir, "batch_triggers"), "batch_id", "full"
        )
        .join(
            maintenance.compute_overwrite_metrics(counts_table.read(), "category"),
            "batch_id",
            "full",
        )
        .fillna(0, metric_columns)
        .selectExpr(
            "batch_id",
            "trigger_time",
            f"IF(input_rows > 0, count_if(input_rows > 0) {running_window}, NULL) AS version_no",
            *metric_columns,
            f"sum(added_rows - removed_rows) {running_window} AS total_rows",
        )
    )
    return save(audit_df.where("batch_id IS NOT NULL"), work_path / "audit")


def keyed_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each batch into the stored orders, routing changes with a null key to `quarantine`."""
    work_path = resolve_work_dir(spark, work_dir)
    changes_df = read_changes(spark, data_dir)
    size_bytes = get_table_size_bytes(spark, data_dir, "stored_orders", _CHANGES_TABLE)
    table = Table.ensure(
        spark, work_path / "orders", MERGED_ORDER_TABLE, expected_bytes=size_bytes
    )
    null_key_df = changes_df.where("order_id IS NULL").selectExpr(
        "*", "'no_order_id' AS reject_reason"
    )
    quarantine = Table.ensure(
        spark, work_path / "quarantine", TableSpec(null_key_df.schema)
    )
    apply_writes(
        [
            build_initial_load(table, data_dir),
            WriteRequest(quarantine, "replace", null_key_df),
            *(
                WriteRequest(table, "upsert", batch_df, Batch(_CHANGES_TABLE, batch_id))
                for batch_id, batch_df in split_batches(changes_df)
            ),
        ]
    )
    return table.read().selectExpr(*ORDER_FIELDS)


def table_scan_fresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Scan the table before and after a separate writer overwrites most of its partitions."""
    path = resolve_work_dir(spark, work_dir) / "orders"
    writer = Table.ensure(spark, path, ORDER_TABLE)
    reader = Table(spark, path)

    writer.replace(read_stored_orders(spark, data_dir))
    before_df = reader.read().selectExpr("'before' AS moment", "*")
    writer.overwrite_partitions(get_current_orders(read_changes(spark, data_dir)))
    after_df = reader.read(reader.refresh()).selectExpr("'after' AS moment", "*")

    return summarize(
        before_df.unionByName(after_df),
        ["moment", "category"],
        "count(*) AS row_count",
        "coalesce(sum(quantity), 0) AS units",
        "max(updated_time) AS last_update",
    )


def stored_table_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Move rows with missing keys and stale duplicate orders from the table to `quarantine`."""
    work_path = resolve_work_dir(spark, work_dir)
    table = Table.ensure(spark, work_path / "orders", ORDER_TABLE)
    apply_writes([build_initial_load(table, data_dir)])
    quarantine_spec = TableSpec(
        build_schema(ORDER, reason=STRING, kept_category=STRING)
    )
    quarantine = Table.ensure(spark, work_path / "quarantine", quarantine_spec)
    maintenance.repair(table, quarantine, key="order_id", version="updated_time")
    return quarantine.read().selectExpr(
        "order_id", "category", "updated_time", "reason", "kept_category"
    )


def upsert_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a change data feed of each batch's inserts and updates, with old and new values.

    The `change_feed` table is partitioned by `batch_id`, so a reader can start at any batch.
    """
    latest_df = get_latest_per_batch(
        read_changes(spark, data_dir).where("order_id IS NOT NULL")
    )
    # Deduplication leaves at most one row per order per batch, even for hot keys.
    prior_batches_window = "PARTITION BY order_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    change_expr = "struct(updated_time, change_id, order_status, category)"
    feed_df = (
        latest_df.selectExpr(
            "*",
            f"{change_expr} AS new",
            f"max({change_expr}) OVER ({prior_batches_window}) AS old",
        )
        .where("old IS NULL OR new > old")
        .selectExpr(
            "batch_id",
            "order_id",
            "IF(old IS NULL, 'insert', 'update') AS change_type",
            "old.change_id AS old_change_id",
            "new.change_id AS new_change_id",
            "old.order_status AS old_status",
            "new.order_status AS new_status",
            "old.category AS old_category",
            "new.category AS new_category",
        )
    )
    return save(
        feed_df,
        resolve_work_dir(spark, work_dir) / "change_feed",
        partition_by="batch_id",
    )


def table_time_travel(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert each batch at its trigger time, then read the table snapshot at `as_of`."""
    table = _upsert_at_trigger_times(spark, data_dir, resolve_work_dir(spark, work_dir))
    return table.read(table.version_as_of(as_of))


def table_version_diff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the net change per order needed to update a replica last synced at `since`."""
    table = _upsert_at_trigger_times(spark, data_dir, resolve_work_dir(spark, work_dir))
    diff_df = maintenance.diff_versions(
        table, table.version_as_of(since), table.refresh()
    )
    return diff_df.selectExpr(
        "order_id",
        "change_type",
        "before.change_id AS old_change_id",
        "after.change_id AS new_change_id",
        "before.order_status AS old_status",
        "after.order_status AS new_status",
    )


def _upsert_at_trigger_times(
    spark: SparkSession, data_dir: str, folder: HadoopPath
) -> Table:
    size_bytes = get_table_size_bytes(spark, data_dir, _CHANGES_TABLE)
    table = Table.ensure(
        spark, folder / "orders", MERGED_ORDER_TABLE, expected_bytes=size_bytes
    )
    changes_df = read_changes(spark, data_dir)
    triggers_df = read_table(spark, data_dir, "batch_triggers")
    schedule = sorted(
        triggers_df.selectExpr("unix_micros(trigger_time)", "batch_id").collect()
    )
    apply_writes(
        WriteRequest(
            table,
            "upsert",
            changes_df.where(f"batch_id = {batch_id}"),
            Batch("triggers", trigger_index, from_micros(trigger_micros)),
        )
        for trigger_index, (trigger_micros, batch_id) in enumerate(schedule)
    )
    return table


def table_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Append each batch, compact the small files, and report file counts before and after."""
    changes_df = read_changes(spark, data_dir)
    spec = TableSpec(changes_df.schema, partition_by="category")
    table = Table.ensure(spark, resolve_work_dir(spark, work_dir) / "changes", spec)
    apply_writes(
        WriteRequest(table, "append", batch_df, Batch(_CHANGES_TABLE, batch_id))
        for batch_id, batch_df in split_batches(changes_df)
    )
    files_before_df = maintenance.get_file_stats(table, table.refresh())
    files_after_df = maintenance.get_file_stats(
        table, maintenance.compact(table, target_bytes)
    )
    # Repartition first so that one task doesn't hold all the distinct IDs of a compacted file.
    summary_df = summarize(
        table.read().repartition("change_id"),
        ["category"],
        "count(*) AS row_count",
        "count(DISTINCT change_id) AS changes",
        "max(updated_time) AS last_update",
        f"{layout.cell(spec)} AS cell",
    )
    return (
        summary_df.join(
            files_before_df.selectExpr("cell", "files AS files_before"), "cell"
        )
        .join(files_after_df.selectExpr("cell", "files AS files_after"), "cell")
        .drop("cell")
    )
