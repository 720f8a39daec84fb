"""Shared Spark helpers for corpus operators: input, materialization and grouped processing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.arrays import rebatch_by_key
from freshet.llm.words import CHUNK_BYTES, text_chunk_slices
from freshet.paths import HadoopPath
from freshet.runtime import scoped_settings, get_checkpoint_dir, resolve_work_dir
from freshet.sources.tables import table_path

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a step is materialized, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null texts become empty."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def stored(rows: DataFrame, folder: HadoopPath | None = None) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so that no lost executor takes them.

    Without a `folder` they stay until the application ends.
    """
    spark = rows.sparkSession
    path = str((folder or resolve_work_dir(spark)).unique_child("rows"))
    with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a version of `stored` for intermediate results, whose files are deleted on exit."""
    with HadoopPath(spark, get_checkpoint_dir(spark)).temporary_folder(
        "steps"
    ) as folder:
        yield partial(stored, folder=folder)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in chunks that never split a text.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply(batch: pa.Array) -> pa.Array:
        results = [
            func(batch[chunk]) for chunk in text_chunk_slices(batch, chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_or_empty()))


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows, sized by the byte length of their `text`."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], chunk_bytes):
                yield func(batch[chunk])

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by `key` and apply `func` to batches of complete groups.

    The caller is responsible for bounding the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, key):
            yield from func(batch)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
