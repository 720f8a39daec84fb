"""Read exported files that each contain a JSON array of records or a single record."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.functions.text import decode_utf8
from freshet.operators.codec import decode, split_objects
from freshet.paths import HadoopPath
from freshet.runtime import create_small_df
from freshet.schemas import STRING, build_schema

JSON_FILE_GLOB = "*.[jJ][sS][oO][nN]"


class LoadedFiles(NamedTuple):
    """The result of decoding JSON files.

    `records` has `file_id`, `element_no` and the decoded fields. `unreadable` has one row per
    rejected file, with a `reason`.
    """

    records: DataFrame
    unreadable: DataFrame


def split_json_dir(
    spark: SparkSession, path: str, pattern: str = JSON_FILE_GLOB
) -> DataFrame:
    """Apply `split_json_files` to the files under `path`, using each path's hash as `file_id`.

    Only files whose name matches the glob `pattern` are opened. The rest are reported with a
    `reason`, as are hidden and zero-byte files, which Spark can't read.
    """

    def scan_files(glob: str) -> DataFrame:
        reader = spark.read.format("binaryFile")
        return reader.load(path, pathGlobFilter=glob, recursiveFileLookup=True)

    id_exprs = ["xxhash64(path) AS file_id", "path AS file_name"]
    split_df = split_json_files(
        scan_files(pattern).selectExpr(
            *id_exprs, f"{decode_utf8('content')} AS file_text"
        )
    )
    skipped_files = (
        (name, "hidden_file" if is_hidden else "empty_file")
        for name, is_hidden in HadoopPath(spark, path).skipped_files()
    )
    unread_df = (
        scan_files("*")
        .selectExpr("path", "'name_not_matched' AS reason")
        .union(
            create_small_df(
                spark, skipped_files, build_schema(path=STRING, reason=STRING)
            )
        )
        .join(scan_files(pattern), "path", "left_anti")
    )
    return split_df.unionByName(
        unread_df.selectExpr(*id_exprs, "reason"), allowMissingColumns=True
    )


def split_json_files(files_df: DataFrame) -> DataFrame:
    """Split each file into JSON strings (`objects`), with a `reason` if the file is invalid."""
    reason_expr = """CASE
        WHEN coalesce(file_text, '') = '' THEN 'empty_file'
        WHEN objects IS NULL THEN 'not_an_array_or_object'
        WHEN exists(objects, element -> element IS NULL) THEN 'element_not_an_object'
    END"""
    return split_objects(files_df, "file_text").selectExpr(
        "file_id", "file_name", "objects", f"{reason_expr} AS reason"
    )


def decode_json_files(split_df: DataFrame, schema: StructType) -> LoadedFiles:
    """Decode the output of `split_json_files`. A type mismatch affects only that field."""
    objects_df = split_df.where("reason IS NULL").selectExpr(
        "file_id", "posexplode(objects) AS (element_no, element)"
    )
    return LoadedFiles(
        records=decode(objects_df, schema, "element", keep=["file_id", "element_no"]),
        unreadable=split_df.where("reason IS NOT NULL").drop("objects"),
    )
