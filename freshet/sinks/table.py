"""Versioned Parquet tables with per-batch appends, partition overwrites and upserts.

Files are partitioned by the table's partition column and by a hash bucket of its key; each such
leaf partition is called a cell. Regardless of size, a batch writes only the leaf partitions it
changes, to a new directory. Files are immutable, so a DataFrame from `read` is a consistent
snapshot even while later versions are written. Consecutive small upserts can share a single
rewrite; see `Table.upserting`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.functions.text import quoted
from freshet.paths import HadoopPath
from freshet.runtime import cached, run_concurrently, scoped_settings, create_small_df
from freshet.schemas import INT, LONG, STRING, build_schema, select_fields
from freshet.sinks import layout
from freshet.sinks.commits import (
    COMMIT_COLUMN,
    Commit,
    get_commit_dir,
    find_latest_commit_number,
)
from freshet.sinks.spec import PART_COLUMN, Batch, TableSpec

# Bucket count for a new table whose spec doesn't set one. Aim for a few hundred megabytes per
# leaf partition.
BUCKETS_CONF_KEY = "spark.freshet.keyBuckets"
DEFAULT_BUCKETS = 2

# Without that setting, a table with a known expected size gets one bucket per this many bytes.
TARGET_BUCKET_BYTES = 1 << 30
MAX_AUTO_BUCKETS = 2048

# Leaf partition names are collected to the driver, so a batch that touches more is rejected.
MAX_LEAF_PARTITIONS = 500_000

# Without concurrent file writers, Spark sorts a task's rows by partition even if they share one.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True, eq=False)
class WriteRequest:
    """A pending write to a table.

    `notes` receives the written rows and returns metadata to store in the same commit.
    `unique` declares that an upsert already has one row per key, which avoids a shuffle.
    """

    table: Table
    mode: Literal["append", "overwrite_partitions", "replace", "upsert"]
    rows: DataFrame
    batch: Batch | None = None
    notes: Callable[[DataFrame], dict] | None = None
    unique: bool = False


class StagedWrite(NamedTuple):
    """Uncommitted leaf partitions (`cells`) in `folder`, and the existing ones to replace."""

    folder: HadoopPath
    cells: Collection[str] = ()
    replaces: Collection[str] = ()


def choose_num_buckets(spark: SparkSession, expected_bytes: int | None) -> int:
    """Choose a new table's bucket count. Too few amplify writes; too many produce small files."""
    estimate = (
        DEFAULT_BUCKETS
        if expected_bytes is None
        else expected_bytes // TARGET_BUCKET_BYTES + 1
    )
    return int(
        spark.conf.get(BUCKETS_CONF_KEY, None) or min(estimate, MAX_AUTO_BUCKETS)
    )


def apply_writes(writes: Iterable[WriteRequest]) -> None:
    """Commit the writes in order, running work that depends on no earlier commit concurrently.

    Empty writes create no commit, except in "replace" mode. An already applied write is skipped,
    as are earlier writes of the same batch: they also completed, even if they left no commit.
    """
    writes = list(writes)
    last_applied = {
        write.batch: i
        for i, write in enumerate(writes)
        if write.table.has_applied(write.batch)
    }
    pending = [
        write for i, write in enumerate(writes) if i > last_applied.get(write.batch, -1)
    ]
    if not pending:
        return
    with ExitStack() as stack:
        prepared = run_concurrently(
            pending[0].table.spark, lambda w: w.table._prepare(w, stack), pending
        )
        for write, finalize in zip(
            pending, stack.enter_context(closing(prepared)), strict=True
        ):
            base = write.table.merged()
            write.table._publish(write, base, finalize(base))


class Table:
    """A versioned table stored at `path`. Use `Table.ensure` to create one."""

    def __init__(self, spark: SparkSession, path: str | HadoopPath):
        self.spark = spark
        self.path = HadoopPath(spark, path)
        self._newest: Commit | None = None

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str | HadoopPath,
        spec: TableSpec,
        merge_schema: bool = False,
        expected_bytes: int | None = None,
    ) -> Table:
        """Create the table if it doesn't exist. An existing table keeps its columns and rows.

        Raises ValueError if it is incompatible with `spec`; `merge_schema` allows missing columns
        to be added. `expected_bytes` determines a new table's bucket count, unless the spec or the
        session config sets it.
        """
        table = cls(spark, path)
        if find_latest_commit_number(table.path) < 0:
            num_buckets = spec.buckets or choose_num_buckets(spark, expected_bytes)
            initial_commit = Commit(
                0,
                datetime.now(timezone.utc),
                "create",
                replace(spec, buckets=num_buckets),
            )
            initial_commit.publish(table.path, table.path.unique_child("staged"))
            return table
        existing = table.spec
        available_fields = [*(spec.schema if merge_schema else ()), *existing.schema]
        column_types = {field.name: field.dataType for field in available_fields}
        columns_match = all(
            column_types.get(field.name) == field.dataType for field in spec.schema
        )
        requested = replace(
            spec, schema=existing.schema, buckets=spec.buckets or existing.buckets
        )
        if not columns_match or requested != existing:
            raise ValueError(f"{path} holds a different table: {existing}")
        table.add_columns(spec.schema)
        return table

    def refresh(self) -> Commit:
        """Return the latest version, including commits by other writers."""
        current = self._newest
        latest_number = find_latest_commit_number(
            self.path, current.number if current else -1
        )
        if latest_number < 0:
            raise FileNotFoundError(f"no table in {self.path}")
        if current is None or latest_number > current.number:
            current = self._newest = self.version(latest_number)
        return current

    @property
    def spec(self) -> TableSpec:
        return self.refresh().spec

    def version(self, number: int) -> Commit:
        return Commit.load(self.path, number)

    def version_as_of(self, timestamp: datetime) -> Commit:
        """Return the last version committed at or before `timestamp`, or the empty initial one."""
        version = self.refresh()
        while version.number > 0 and version.committed_at > timestamp:
            version = self.version(version.number - 1)
        return version

    def has_applied(self, batch: Batch | None) -> bool:
        last_position = self.refresh().applied.get(batch.writer) if batch else None
        return last_position is not None and batch.position <= last_position

    def read(
        self, version: Commit | None = None, cells: Iterable[str] | None = None
    ) -> DataFrame:
        """Read `version` (default: latest), optionally pruned to the leaf partitions in `cells`."""
        version = version or self.refresh()
        if version.unmerged:
            return self._read_unmerged(version, cells)
        folders = []
        for cell in version.cells.keys() & (version.cells if cells is None else cells):
            first_commit, last_commit = version.cells[cell]
            commit_numbers = ",".join(map(str, range(first_commit, last_commit + 1)))
            pattern = (
                commit_numbers
                if first_commit == last_commit
                else f"{{{commit_numbers}}}"
            )
            folders.append(get_commit_dir(self.path, pattern) / cell)
        return self._scan(self.path, folders, version.spec)

    def last_written(self) -> DataFrame:
        """Read the files written by the latest commit."""
        version = self.refresh()
        cells = [
            cell for cell, (_, last) in version.cells.items() if last == version.number
        ]
        return self.read_staged(
            StagedWrite(get_commit_dir(self.path, version.number), cells)
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan(
            staged.folder, [staged.folder / cell for cell in staged.cells], self.spec
        )

    def read_buckets(self, rows: DataFrame, version: Commit | None = None) -> DataFrame:
        """Read only the buckets that `rows` hash to; no other files are opened."""
        version = version or self.refresh()
        spec = version.spec
        bucket_schema = select_fields(spec.schema, *(spec.bucket_by or spec.keys))
        buckets = (
            _collect_distinct(rows.to(bucket_schema), layout.bucket(spec))
            if version.cells
            else ()
        )
        return self.read(
            version, (c for c in version.cells if layout.bucket_of(c) in buckets)
        )

    def lookup(self, keys_df: DataFrame, version: Commit | None = None) -> DataFrame:
        """Return the stored rows whose key appears in `keys_df`."""
        return self.read_buckets(keys_df, version).join(
            keys_df, list(self.spec.keys), "left_semi"
        )

    def cells_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the leaf partitions that `rows` belong to."""
        return _collect_distinct(rows, layout.cell(self.spec))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows` without deduplicating."""
        apply_writes([WriteRequest(self, "append", rows, batch)])

    def overwrite_partitions(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the partitions present in `rows`, leaving the others unchanged."""
        apply_writes([WriteRequest(self, "overwrite_partitions", rows, batch)])

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the whole table, even if `rows` is empty."""
        apply_writes([WriteRequest(self, "replace", rows, batch)])

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Insert new keys and update existing ones unless the stored row takes precedence.

        Each upserted key ends up with one row across all partitions. Null keys are ignored.
        """
        apply_writes([WriteRequest(self, "upsert", rows, batch)])

    @contextmanager
    def upserting(
        self, rows: DataFrame, batches: Sequence[Batch]
    ) -> Iterator[Callable[[Batch], None]]:
        """Stage upserts for consecutive `batches` and yield a function that commits one per call.

        Each batch produces the same version as `upsert` would, but only the last one rewrites the
        table. The others append a delta file to each bucket, and until the rewrite `read` picks
        the latest row per key (merge-on-read).
        """
        version = self.refresh()
        spec = version.spec
        pending_parts = [batch.part for batch in batches if not self.has_applied(batch)]
        rows = _to_multi_batch_spec(spec).conform(
            rows.where(rows[PART_COLUMN].isin(pending_parts))
        )
        updates_df = _to_multi_batch_spec(spec).reduce(rows.where(self._has_key()))
        with cached(updates_df), self.path.temporary_folder("staged") as folder:
            last_part = max(_collect_distinct(updates_df, PART_COLUMN), default=None)
            staged_by_part = {}
            if last_part is not None:
                deltas_df = updates_df.where(f"{PART_COLUMN} < {last_part}")
                merged_df = spec.reduce(
                    updates_df.drop(PART_COLUMN).unionByName(self.read(version))
                )
                writes = [
                    lambda: {
                        last_part: self.write_cells(merged_df, folder=folder / "merged")
                    },
                    lambda: self.write_parts(
                        deltas_df, folder / "parts", layout.UNMERGED_TOKEN
                    ),
                ]
                for result in run_concurrently(
                    self.spark, lambda write: write(), writes
                ):
                    staged_by_part |= result

            def commit_batch(batch: Batch) -> None:
                nonlocal version
                if staged := staged_by_part.get(batch.part):
                    is_last = batch.part == last_part
                    staged = staged._replace(replaces=version.cells if is_last else ())
                    version = self.commit(
                        version, "upsert", staged, batch, unmerged=not is_last
                    )

            yield commit_batch

    def merged(self) -> Commit:
        """Return the latest version, first merging deltas left by an interrupted `upserting`."""
        version = self.refresh()
        if not version.unmerged:
            return version
        staged = self.write_cells(self.read(version), version.cells)
        return self.commit(version, "merge", staged, unmerged=False)

    def add_columns(self, columns: StructType) -> None:
        """Add missing columns without rewriting files. Existing rows read them as null."""
        version = self.refresh()
        schema = version.spec.schema
        new_columns = StructType(
            [field for field in columns if field.name not in schema.fieldNames()]
        )
        if new_columns.fields:
            spec = replace(version.spec, schema=build_schema(schema, new_columns))
            self.commit(
                version,
                "add_columns",
                StagedWrite(self.path.unique_child("staged")),
                spec=spec,
            )

    def write_cells(
        self,
        rows: DataFrame,
        replaces: Collection[str] = (),
        *,
        balanced: bool = False,
        folder: HadoopPath | None = None,
    ) -> StagedWrite:
        """Stage `rows` in a new directory, to replace the leaf partitions in `replaces` on commit.

        Unless the input is already `balanced`, Spark rebalances it: one task per small partition,
        several per large one. Sorting by key lets lookups skip most of a file. Balanced rows
        without keys are written directly, with no sort.
        """
        spec = self.spec
        rows, partition_cols = _with_partition_columns(spec.conform(rows), spec)
        skip_sort = balanced and not spec.keys
        if (spec.partition_by or spec.keys) and not skip_sort:
            rows = rows if balanced else rows.hint("rebalance", *partition_cols)
            rows = rows.sortWithinPartitions(*partition_cols, *map(quoted, spec.keys))
        folder = folder or self.path.unique_child("staged")
        with scoped_settings(self.spark, _UNSORTED_WRITE_CONF if skip_sort else {}):
            _write_files(rows, partition_cols, folder)
        cells = [
            f"{name}/{bucket}"
            for name in folder.names()
            for bucket in (folder / name).names()
        ]
        if not cells:
            folder.remove_empty_folder()
        return StagedWrite(folder, cells, replaces)

    def write_parts(
        self, rows: DataFrame, folder: HadoopPath, partition_token: str | None = None
    ) -> dict[int, StagedWrite]:
        """Stage several batches in one Spark job, to be committed one part at a time.

        Rows go to their own partitions, or all under `partition_token` if it is given.
        """
        spec = self.spec
        cells: dict[int, list[str]] = {}
        for part, cell in _collect_distinct(
            rows, f"struct({PART_COLUMN}, {layout.cell(spec, partition_token)})"
        ):
            cells.setdefault(part, []).append(cell)
        rows, partition_cols = _with_partition_columns(
            _to_multi_batch_spec(spec).conform(rows), spec, partition_token
        )
        # Opening files costs more than writing them, so use every core even for small inputs.
        parallelism = self.spark.sparkContext.defaultParallelism
        rows = rows.repartition(parallelism, PART_COLUMN, *partition_cols)
        rows = rows.sortWithinPartitions(
            PART_COLUMN, *partition_cols, *map(quoted, spec.keys)
        )
        _write_files(rows, [PART_COLUMN, *partition_cols], folder)
        return {
            part: StagedWrite(folder / f"{PART_COLUMN}={part}", cells[part])
            for part in cells
        }

    def commit(
        self,
        base: Commit,
        operation: str,
        staged: StagedWrite,
        batch: Batch | None = None,
        **changes,
    ) -> Commit:
        """Publish `staged` as the version after `base`. Fails if `base` isn't the latest."""
        number = base.number + 1
        cells = {
            cell: commit_range
            for cell, commit_range in base.cells.items()
            if cell not in staged.replaces
        }
        cells |= {cell: [cells.get(cell, [number])[0], number] for cell in staged.cells}
        version = replace(
            base,
            number=number,
            committed_at=(
                batch.time if batch and batch.time else datetime.now(timezone.utc)
            ),
            operation=operation,
            cells=cells,
            applied=base.applied | ({batch.writer: batch.position} if batch else {}),
            **changes,
        )
        version.publish(self.path, staged.folder)
        self._newest = version
        return version

    def _read_unmerged(self, version: Commit, cells: Iterable[str] | None) -> DataFrame:
        """Merge whole buckets on read, since a key's newer row may be in any partition."""
        spec = version.spec
        raw_version = replace(version, unmerged=False)
        if cells is None:
            return spec.reduce(self.read(raw_version))
        cells = list(cells)
        buckets = set(map(layout.bucket_of, cells))
        rows = self.read(
            raw_version,
            (c for c in raw_version.cells if layout.bucket_of(c) in buckets),
        )
        target_cell = F.expr(layout.cell(spec))
        unmerged_cell = F.expr(layout.cell(spec, layout.UNMERGED_TOKEN))
        return spec.reduce(rows).where(
            target_cell.isin(cells) | unmerged_cell.isin(cells)
        )

    def _has_key(self) -> str:
        if not self.spec.keys:
            raise ValueError(f"the table in {self.path} has no keys to upsert by")
        return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.spec.keys)

    def _scan(
        self, base_path: HadoopPath, folders: list[HadoopPath], spec: TableSpec
    ) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], spec.schema).limit(0)
        paths = sorted(map(str, folders))
        partition_types = {
            COMMIT_COLUMN: LONG,
            layout.partition_token_column(spec): STRING,
            layout.BUCKET_COLUMN: INT,
        }
        reader = self.spark.read.schema(build_schema(spec.schema, **partition_types))
        rows = reader.option("basePath", str(base_path)).parquet(*paths)
        return rows.selectExpr(*layout.columns(spec, paths))

    def _prepare(
        self, write: WriteRequest, stack: ExitStack
    ) -> Callable[[Commit], StagedWrite | None]:
        """Run the steps that don't depend on table contents and return a callback for the rest."""
        if write.mode != "upsert":
            staged = self.write_cells(write.rows)
            return lambda _: staged
        spec, keys_not_null = self.spec, self._has_key()
        rows = spec.conform(write.rows).where(keys_not_null)
        updates_df = (rows if write.unique else spec.reduce(rows)).persist()
        stack.callback(updates_df.unpersist)
        cells = self.cells_of(updates_df)

        def stage_merge(version: Commit) -> StagedWrite | None:
            staged = self._merge(version, updates_df, cells) if cells else None
            updates_df.unpersist()
            return staged

        return stage_merge

    def _merge(
        self, version: Commit, updates_df: DataFrame, cells: set[str]
    ) -> StagedWrite:
        """Rewrite the target leaf partitions (`cells`) and any that updated keys move out of.

        A key never changes bucket, so only the affected buckets are scanned for moved keys.
        """
        spec, keys = version.spec, list(version.spec.keys)
        buckets = set(map(layout.bucket_of, cells))
        other_cells = [
            c for c in version.cells.keys() - cells if layout.bucket_of(c) in buckets
        ]
        if other_cells and spec.partition_by not in keys:
            cells |= self.cells_of(
                self.read(version, other_cells).join(updates_df, keys, "left_semi")
            )
        if cells.isdisjoint(version.cells):
            return self.write_cells(updates_df)
        existing_df = self.read(version, cells)
        merged_df = spec.reduce(
            updates_df.unionByName(existing_df.join(updates_df, keys, "left_semi"))
        )
        return self.write_cells(
            merged_df.unionByName(existing_df.join(updates_df, keys, "left_anti")),
            cells,
        )

    def _publish(
        self, write: WriteRequest, base: Commit, staged: StagedWrite | None
    ) -> None:
        has_rows = staged is not None and len(staged.cells) > 0
        if self.has_applied(write.batch) or not (has_rows or write.mode == "replace"):
            return
        if write.mode == "replace":
            staged = staged._replace(replaces=base.cells)
        elif write.mode == "overwrite_partitions":
            partitions = {cell.partition("/")[0] for cell in staged.cells}
            replaced_cells = {
                cell for cell in base.cells if cell.partition("/")[0] in partitions
            }
            staged = staged._replace(replaces=replaced_cells)
        metadata = base.notes | (
            write.notes(self.read_staged(staged)) if write.notes else {}
        )
        self.commit(base, write.mode, staged, write.batch, notes=metadata)


def save(
    rows: DataFrame, path: str | HadoopPath, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table at `path` with `rows`, then read it back."""
    return save_all((rows, path), partition_by=partition_by)[0]


def save_all(
    *outputs: tuple[DataFrame, str | HadoopPath], partition_by: str | None = None
) -> list[DataFrame]:
    """Save several (DataFrame, path) pairs concurrently; see `save`."""
    writes = []
    for rows, path in outputs:
        spec = TableSpec(rows.schema.toNullable(), partition_by)
        writes.append(
            WriteRequest(Table.ensure(rows.sparkSession, path, spec), "replace", rows)
        )
    apply_writes(writes)
    return [write.table.read() for write in writes]


def _to_multi_batch_spec(spec: TableSpec) -> TableSpec:
    """Extend `spec` with the batch part column, allowing one row per key and batch."""
    keys = (*spec.keys, PART_COLUMN) if spec.keys else ()
    return replace(
        spec, schema=build_schema(spec.schema, **{PART_COLUMN: INT}), keys=keys
    )


def _with_partition_columns(
    rows: DataFrame, spec: TableSpec, partition_token: str | None = None
) -> tuple[DataFrame, list[str]]:
    token_col = layout.partition_token_column(spec)
    bucket_col = layout.BUCKET_COLUMN
    exprs = (
        f"{partition_token or layout.partition_token_expr(spec)} AS {token_col}",
        f"{layout.bucket(spec)} AS {bucket_col}",
    )
    return rows.selectExpr("*", *exprs), [token_col, bucket_col]


def _write_files(rows: DataFrame, partition_by: list[str], folder: HadoopPath) -> None:
    writer = rows.write.option("compression", "zstd")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.partitionBy(partition_by).parquet(str(folder))


def _collect_distinct(rows: DataFrame, expression: str) -> set:
    distinct_rows = (
        rows.selectExpr(f"{expression} AS value")
        .distinct()
        .limit(MAX_LEAF_PARTITIONS + 1)
        .collect()
    )
    if len(distinct_rows) > MAX_LEAF_PARTITIONS:
        raise ValueError(
            f"a batch touches over {MAX_LEAF_PARTITIONS} cells; partition by a coarser column"
        )
    return {row.value for row in distinct_rows}
