"""Replay stored data as a stream, for backfills and for testing streaming jobs."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.operators.grouping import summarize
from freshet.paths import HadoopPath
from freshet.schemas import TABLES
from freshet.sources.tables import read_table, table_path

# Defaults for replaying a stored table: the minimum number of micro-batches, and the maximum
# number of rows per micro-batch.
REPLAY_BATCHES = 3
REPLAY_BATCH_CAP = 10_000_000

# Each batch gets one file per core, unless the files would hold fewer rows than this. Chunks are
# staged before their count is known, so file sizes assume a typical count.
_MIN_FILE_ROWS = 5000
_DEFAULT_NUM_CHUNKS = 8

_STAGING_METADATA_FILE = "staged.json"


def get_recursive_lookup_options(path: HadoopPath) -> dict[str, bool]:
    """Return reader options that enable recursive lookup unless it would drop partition columns."""
    return {"recursiveFileLookup": not path.is_partitioned()}


def stream_files(
    spark: SparkSession,
    path: HadoopPath,
    schema: StructType,
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under `path`, oldest first."""
    reader = spark.readStream.schema(schema).options(
        **get_recursive_lookup_options(path), **(options or {})
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.is_file():
        # The file source only accepts a single file when it is given as a glob pattern.
        parent, slash, name = str(path).rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")
    return reader.parquet(str(path))


class FileSet(NamedTuple):
    """The location of the files to stream and the number of files per micro-batch."""

    path: HadoopPath
    files_per_batch: int


def prepare_replay_files(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: HadoopPath,
    schema: StructType | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
    min_batches: int = REPLAY_BATCHES,
) -> FileSet:
    """Prepare files for at least `min_batches` micro-batches of at most `batch_cap` rows each.

    The table's files are used in place if they allow this. Otherwise it is rewritten to `folder`.
    """
    rows = read_table(spark, data_dir, table_name, schema)
    metadata = folder.read_note(_STAGING_METADATA_FILE)
    if metadata is None:
        row_counts = rows.groupBy("_metadata.file_path").count()
        num_files, max_file_rows, total_rows = row_counts.selectExpr(
            "count(*)", "max(count)", "sum(count)"
        ).first()
        files_per_batch = _files_per_batch(
            num_files, max_file_rows or 1, batch_cap, min_batches
        )
        if files_per_batch or not total_rows:
            return FileSet(
                HadoopPath(spark, table_path(data_dir, table_name)),
                max(files_per_batch, 1),
            )
        rows_per_batch = min(math.ceil(total_rows / min_batches), batch_cap)
        rows_per_file = _rows_per_file(spark, rows_per_batch)
        staging_dir = folder.unique_child("files")
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(str(staging_dir))
        files_per_batch = _files_per_batch(
            len(staging_dir.names()), rows_per_file, batch_cap, min_batches
        )
        metadata = [str(staging_dir), max(files_per_batch, 1)]
        folder.write_note(_STAGING_METADATA_FILE, metadata)
    return FileSet(HadoopPath(spark, metadata[0]), metadata[1])


def _files_per_batch(
    num_files: int, rows_per_file: int, batch_cap: int, min_batches: int
) -> int:
    return min(num_files // min_batches, batch_cap // rows_per_file)


def _rows_per_file(spark: SparkSession, rows_per_batch: int) -> int:
    num_files = min(
        rows_per_batch // _MIN_FILE_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    return math.ceil(rows_per_batch / num_files)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: HadoopPath,
    schema: StructType | None = None,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Stream a whole table in several micro-batches, split at file boundaries."""
    file_set = prepare_replay_files(
        spark, data_dir, table_name, folder, schema, batch_cap
    )
    return stream_files(
        spark, file_set.path, schema or TABLES[table_name], file_set.files_per_batch
    )


class ChunkedReplay:
    """Replay rows as a stream in exact chunks, one per value of the integer `chunk_expr`.

    The rows are staged in `folder` in one pass. Iterating moves the next chunk into `inbox` and
    yields its ID; draining the stream between iterations gives one micro-batch per chunk. A
    second run on the same folder resumes where the first stopped.
    """

    def __init__(self, rows: DataFrame, chunk_expr: str, folder: HadoopPath):
        self._rows = rows
        self.by = chunk_expr
        self.inbox = (folder / "inbox").make_folder()
        staging_dir = folder.read_note(_STAGING_METADATA_FILE)
        if staging_dir is None:
            staging_dir = str(folder.unique_child("waiting"))
            chunked_df = rows.selectExpr(
                "*", f"CAST({chunk_expr} AS BIGINT) AS delivery"
            )
            estimated_chunk_rows = max(
                rows.count() // _DEFAULT_NUM_CHUNKS, _MIN_FILE_ROWS
            )
            rows_per_file = _rows_per_file(rows.sparkSession, estimated_chunk_rows)
            writer = chunked_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.partitionBy("delivery").parquet(staging_dir)
            folder.write_note(_STAGING_METADATA_FILE, staging_dir)
        self._waiting = HadoopPath(rows.sparkSession, staging_dir)

    def stream(self) -> DataFrame:
        """Stream the chunks that have been moved into `inbox`."""
        return stream_files(self._rows.sparkSession, self.inbox, self._rows.schema)

    def sizes(self) -> dict[int, int]:
        """Return the row count of each chunk."""
        return dict(
            summarize(self._rows, [f"{self.by} AS delivery"], "count(*)").collect()
        )

    def remaining(self) -> list[int]:
        """Return the IDs of the pending chunks in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self._waiting.names())

    def __iter__(self) -> Iterator[int]:
        for chunk_id in self.remaining():
            (self._waiting / f"delivery={chunk_id}").move_to(self.inbox / str(chunk_id))
            yield chunk_id


def batch_chunk_expr(changes: DataFrame, num_chunks: int = REPLAY_BATCHES) -> str:
    """Build a `ChunkedReplay` expression that groups consecutive `batch_id`s into chunks.

    The expression evaluates to the highest batch ID that the row's chunk can contain.
    """
    min_id, max_id = changes.selectExpr("min(batch_id)", "max(batch_id)").first()
    if min_id is None:
        return "batch_id"
    width = math.ceil((max_id - min_id + 1) / num_chunks)
    return f"least(((batch_id - {min_id}L) DIV {width} + 1) * {width} + {min_id - 1}L, {max_id}L)"
