"""Jobs that decode payloads into clean, typed orders and encode orders as payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.functions.json import to_json_object
from freshet.operators.cleaning import (
    ACCEPTED,
    BUSINESS_STEPS,
    REJECTED,
    Step,
    apply_steps,
    clean_orders,
)
from freshet.operators.codec import classify_payloads, decode, flatten
from freshet.operators.payloads import profile_payload_fields
from freshet.runtime import materialize, resolve_work_dir
from freshet.schemas import (
    CHANGE,
    ORDER,
    ORDER_EXTENSIONS,
    ORDER_FIELDS,
    build_schema,
    select_fields,
)
from freshet.sinks.table import save, save_all
from freshet.sources.json_files import (
    JSON_FILE_GLOB,
    decode_json_files,
    split_json_files,
    split_json_dir,
)
from freshet.sources.replay import REPLAY_BATCH_CAP, stream_table
from freshet.sources.tables import (
    read_changes,
    read_order_files,
    read_order_topic,
    read_table,
)
from freshet.streaming.job import StreamJob

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's bytes as text and classify the payload, for inspecting a topic."""
    messages = read_table(spark, data_dir, "order_messages")
    return classify_payloads(
        messages.selectExpr("topic", *_POSITION_COLUMNS, "msg_value").distinct()
    )


def json_decode(
    spark: SparkSession, data_dir: str, schema: StructType = ORDER
) -> DataFrame:
    """Decode the order topic into typed columns. Malformed messages produce nulls."""
    return decode(read_order_topic(spark, data_dir), schema, keep=_POSITION_COLUMNS)


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each order's sales channel and nested shipping details into top-level columns.

    Messages where all of these fields are null are dropped.
    """
    schema = build_schema(select_fields(ORDER, "order_id"), ORDER_EXTENSIONS)
    flattened = flatten(json_decode(spark, data_dir, schema))
    return flattened.dropna(
        how="all", subset=["channel", "shipping_carrier", "shipping_fee"]
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct change as a single-line JSON payload."""
    changes = (
        read_changes(spark, data_dir).selectExpr("change_id", *ORDER_FIELDS).distinct()
    )
    return changes.selectExpr(
        "change_id", "order_id", f"{to_json_object(ORDER)} AS payload"
    )


def json_array_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_dir: str | None = None,
    pattern: str = JSON_FILE_GLOB,
) -> DataFrame:
    """Load orders from exported JSON files, recording failed files in the `unreadable` table.

    Files are read from `files_dir` if set, otherwise from the `order_files` table. Every file
    is either loaded or reported as unreadable; only files whose names match `pattern` are opened.
    """
    if files_dir:
        files = split_json_dir(spark, files_dir, pattern)
    else:
        files = split_json_files(read_order_files(spark, data_dir))
    decoded = decode_json_files(materialize(files), ORDER)
    save(decoded.unreadable, resolve_work_dir(spark, work_dir) / "unreadable")
    return decoded.records.drop("element_no")


def clean_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the changes, write the `clean` and `quarantine` tables, and return their union."""
    work_path = resolve_work_dir(spark, work_dir)
    cleaned = clean_orders(
        read_changes(spark, data_dir).selectExpr("change_id", *ORDER_FIELDS)
    )
    accepted, rejected = save_all(
        (cleaned.where(ACCEPTED).drop("reject_reason"), work_path / "clean"),
        (cleaned.where(REJECTED), work_path / "quarantine"),
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def processor_chain(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    steps: Sequence[Step] = BUSINESS_STEPS,
    batch_cap: int = REPLAY_BATCH_CAP,
) -> DataFrame:
    """Apply business-rule `steps` to the change stream and return the ids and derived columns."""
    work_path = resolve_work_dir(spark, work_dir)
    changes = stream_table(
        spark, data_dir, "order_changes", work_path / "feed", batch_cap=batch_cap
    )
    processed = apply_steps(changes, steps)
    result = processed.drop(*(set(CHANGE.fieldNames()) - {"change_id", "order_id"}))
    StreamJob.to_folder(
        result, work_path / "processed", work_path / "checkpoint"
    ).drain()
    return spark.read.schema(result.schema).parquet(str(work_path / "processed"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and JSON types observed in payloads, including fields not in the schema."""
    return profile_payload_fields(read_order_topic(spark, data_dir), ORDER)
