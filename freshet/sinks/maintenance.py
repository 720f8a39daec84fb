"""`Table` maintenance operations: compaction, repair, auditing and version diffs."""

from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.text import quoted, trim_to_null
from freshet.operators.grouping import summarize
from freshet.runtime import run_concurrently, create_small_df
from freshet.schemas import INT, LONG, STRING, build_schema
from freshet.sinks import layout
from freshet.sinks.commits import Commit
from freshet.sinks.spec import Batch
from freshet.sinks.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Adjacent rows compress well together, so compaction distributes them in chunks of this size.
_ROWS_PER_CHUNK = 1024


class IntegrityError(RuntimeError):
    """Raised when the result of a maintenance operation fails validation."""


def get_file_stats(table: Table, version: Commit) -> DataFrame:
    """Return the file count (`files`) and total bytes (`size`) per `cell` of a table version."""
    if not version.cells:
        return create_small_df(
            table.spark, [], build_schema(cell=STRING, files=LONG, size=LONG)
        )
    raw_df = table.read(replace(version, unmerged=False))
    files_df = raw_df.selectExpr(
        "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    cell_expr = "regexp_extract(file_path, '([^/]+/[^/]+)/[^/]+$') AS cell"
    return summarize(
        files_df, [cell_expr], "count(*) AS files", "sum(file_size) AS size"
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Commit:
    """Compact each cell's small files into files of approximately `target_bytes`.

    Output files can be smaller than planned, so compaction repeats until no cell qualifies.
    Each pass commits only after verifying that the old and new row counts match.
    """
    version = table.merged()
    while plan := _plan_compaction(table, version, target_bytes):
        source_df = table.read(version, plan)
        staged = table.write_cells(
            _repartition_for_compaction(table, source_df, plan), plan, balanced=True
        )
        scans = [source_df, table.read_staged(staged)]
        old_count, new_count = run_concurrently(
            table.spark, lambda df: df.count(), scans
        )
        if old_count != new_count:
            raise IntegrityError(
                f"compacting {table.path} turned {old_count} rows into {new_count}"
            )
        version = table.commit(version, "compact", staged)
    return version


def _plan_compaction(
    table: Table, version: Commit, target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each cell that needs compaction.

    A cell qualifies if its files would fit in one, or average under half of `target_bytes`.
    """
    stats_df = get_file_stats(table, version).selectExpr(
        "*", f"ceil(size / {target_bytes}) AS wanted"
    )
    needs_compaction = (
        f"files > wanted AND (wanted = 1 OR 2 * size < files * {target_bytes})"
    )
    return dict(stats_df.where(needs_compaction).select("cell", "wanted").collect())


def _repartition_for_compaction(
    table: Table, df: DataFrame, plan: dict[str, int]
) -> DataFrame:
    """Repartition the rows of the planned cells into one Spark partition per output file."""
    *start_ids, num_partitions = accumulate(plan.values(), initial=0)
    partition_ranges = zip(plan, start_ids, plan.values(), strict=True)
    partition_ranges = create_small_df(
        table.spark,
        partition_ranges,
        build_schema(_cell=STRING, _first=INT, _files=INT),
    )
    return (
        df.selectExpr(
            "*",
            f"{layout.cell(table.spec)} AS _cell",
            f"hash(_metadata.file_name) + _metadata.row_index DIV {_ROWS_PER_CHUNK} AS _run",
        )
        .join(F.broadcast(partition_ranges), "_cell")
        .repartitionById(
            num_partitions, F.expr("CAST(_first + pmod(_run, _files) AS INT)")
        )
    )


def find_key_violations(
    df: DataFrame, key: str, partition_by: str, version: str
) -> DataFrame:
    """Return missing-key rows and stale duplicates, with `reason` and the retained row's partition.

    Assumes keys are unique within each partition, as they are after partition overwrites.
    """
    key_column = quoted(key)
    has_key = f"{trim_to_null(quoted(key))} IS NOT NULL"
    kept_column = quoted(f"kept_{partition_by}")
    duplicate_keys_df = summarize(
        df.where(has_key),
        [key_column],
        f"max(struct({quoted(version)}, {quoted(partition_by)} AS place)).place AS {kept_column}",
        "count(*) AS _rows",
    ).where("_rows > 1")
    superseded_df = (
        df.join(duplicate_keys_df.drop("_rows"), key)
        .where(f"NOT ({quoted(partition_by)} <=> {kept_column})")
        .selectExpr("*", "'superseded' AS reason")
    )
    missing_key_df = df.where(f"NOT ({has_key})").withColumn(
        "reason", F.lit(f"no_{key}")
    )
    return superseded_df.unionByName(missing_key_df, allowMissingColumns=True)


def repair(table: Table, quarantine: Table, key: str, version: str) -> None:
    """Move missing-key rows and stale cross-partition duplicates from `table` to `quarantine`."""
    base_commit = table.merged()
    partition_by = base_commit.spec.partition_by
    violations_df = find_key_violations(
        table.read(base_commit), key, partition_by, version
    )
    repair_batch = Batch(f"repair of {table.path}", base_commit.number)
    quarantine.append(violations_df, repair_batch)

    if quarantine.has_applied(repair_batch):
        quarantined_df = quarantine.last_written()
        delete_keys_df = quarantined_df.selectExpr(
            f"{quoted(key)} AS _key", f"{quoted(partition_by)} AS _partition"
        )
        join_condition = F.expr(
            f"{quoted(key)} <=> _key AND {quoted(partition_by)} <=> _partition"
        )
        cells = table.cells_of(quarantined_df)
        valid_df = table.read(base_commit, cells).join(
            delete_keys_df, join_condition, "left_anti"
        )
        table.commit(base_commit, "repair", table.write_cells(valid_df, cells))

    key_counts_df = summarize(
        table.read(), [f"{quoted(key)} AS _key"], "count(*) AS _rows"
    )
    if not key_counts_df.where(
        f"_rows > 1 OR {trim_to_null('_key')} IS NULL"
    ).isEmpty():
        raise IntegrityError(f"{table.path} still doesn't have one row per {key}")


def compute_overwrite_metrics(counts_df: DataFrame, partition_by: str) -> DataFrame:
    """Count the rows added, rows removed and partitions overwritten per `batch_id`.

    `counts_df` holds the `row_count` written per batch and partition. Each batch replaces the
    previous write to that partition; a null `batch_id` represents the initial load.
    """
    previous_count = f"lag(row_count, 1, 0) OVER (PARTITION BY {quoted(partition_by)} ORDER BY batch_id)"
    return summarize(
        counts_df.selectExpr("*", f"{previous_count} AS replaced"),
        ["batch_id"],
        "sum(row_count) AS added_rows",
        "sum(replaced) AS removed_rows",
        "count(*) AS changed_partitions",
    )


def diff_versions(table: Table, old_version: Commit, new_version: Commit) -> DataFrame:
    """Return the row-level changes between two versions of a table with unique keys.

    `change_type` is insert, update or delete; `before` and `after` are structs of non-key columns.
    """
    keys = new_version.spec.keys
    value_columns = [
        quoted(name)
        for name in new_version.spec.schema.fieldNames()
        if name not in keys
    ]
    before_df, after_df = (
        new_version.spec.conform(table.read(version)).selectExpr(
            *map(quoted, keys), f"struct({', '.join(value_columns)}) AS {alias}"
        )
        for version, alias in ((old_version, "before"), (new_version, "after"))
    )
    change_type_expr = (
        "IF(before IS NULL, 'insert', IF(after IS NULL, 'delete', 'update'))"
    )
    return (
        before_df.join(after_df, list(keys), "full")
        .where("NOT (before <=> after)")
        .selectExpr("*", f"{change_type_expr} AS change_type")
    )
