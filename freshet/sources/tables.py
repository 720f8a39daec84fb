"""Readers for the order feed tables, stored in one directory as `<table_name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.functions.text import literal
from freshet.paths import HadoopPath
from freshet.schemas import ORDER_TOPIC, TABLES

_MIN_BYTES_PER_CORE = 4 * 1024 * 1024
_SKEW_FACTOR = 32


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(schema or TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def get_table_size_bytes(spark: SparkSession, data_dir: str, *table_names: str) -> int:
    """Return the total file size of the given tables, in bytes."""
    return sum(
        HadoopPath(spark, table_path(data_dir, name)).usage()[1] for name in table_names
    )


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


def read_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_orders")


def repartition_for_parsing(
    df: DataFrame, path: str, uneven: bool = False
) -> DataFrame:
    """Repartition JSON text from the table at `path` if its scan would leave cores idle.

    JSON compresses about tenfold, so a few row groups can take minutes to parse. Set `uneven` when
    a filter skews the rows toward one section of the table. Large tables are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    _, size_bytes = HadoopPath(df.sparkSession, path).usage()
    threshold_bytes = (
        parallelism * _MIN_BYTES_PER_CORE * (_SKEW_FACTOR if uneven else 1)
    )
    return df.repartition(parallelism) if size_bytes < threshold_bytes else df


def read_order_topic(
    spark: SparkSession, data_dir: str, predicate: str | None = None
) -> DataFrame:
    """Read order topic messages for parsing, optionally filtered by `predicate`."""
    messages = read_table(spark, data_dir, "order_messages").where(
        build_topic_filter(ORDER_TOPIC)
    )
    path = table_path(data_dir, "order_messages")
    return repartition_for_parsing(
        messages.where(predicate or "true"), path, uneven=predicate is not None
    )


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported order files, repartitioned for parsing if needed."""
    files_df = read_table(spark, data_dir, "order_files")
    return repartition_for_parsing(files_df, table_path(data_dir, "order_files"))


def build_topic_filter(*topics: str) -> str:
    """Build a SQL predicate that matches messages from any of the given topics."""
    return f"topic IN ({', '.join(map(literal, topics))})"
