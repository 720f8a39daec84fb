"""Profiling and dead-letter handling for payloads that don't fully match the declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshet.functions import json
from freshet.functions.text import literal, quoted, decode_utf8
from freshet.operators.codec import decode, split_objects
from freshet.operators.grouping import summarize
from freshet.schemas import STRING, build_schema

_POSITION_COLUMNS = ["topic", "msg_partition", "msg_offset"]


def profile_payload_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count distinct messages per top-level field name and JSON type.

    Each payload is reduced to its shape (field names and types) before any shuffle, and each
    distinct shape is parsed only once.
    """
    payloads = messages.selectExpr(
        *_POSITION_COLUMNS, "msg_time", f"{decode_utf8('msg_value')} AS text"
    )
    message_shapes = payloads.selectExpr(
        "* EXCEPT (text)", f"{json.field_type_codes('text')} AS shape"
    ).distinct()
    shape_stats = summarize(
        message_shapes,
        ["shape"],
        "count(*) AS messages",
        "min(msg_time) AS first_seen",
        "max(msg_time) AS last_seen",
    )
    fields = shape_stats.selectExpr(
        "*", "explode(from_json(shape, 'MAP<STRING, STRING>')) AS (member_name, kind)"
    )
    declared_fields = ", ".join(map(literal, schema.fieldNames()))
    return summarize(
        fields,
        ["member_name", f"{json.json_type_name('kind')} AS json_type"],
        f"member_name IN ({declared_fields}) AS declared",
        "sum(messages) AS messages",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    )


def find_dead_letters(messages: DataFrame, key: str) -> DataFrame:
    """Return the distinct messages that aren't JSON objects with a non-null `key` field."""
    parse_expr = json.parse_object(
        decode_utf8("msg_value"), build_schema(**{key: STRING})
    )
    return (
        messages.selectExpr("*", f"explode(array({parse_expr})) AS _probe")
        .where(f"{json.object_body('_probe')}.{quoted(key)} IS NULL")
        .drop("_probe")
        .distinct()
    )


def recover_dead_letters(
    dead_letters: DataFrame, schema: StructType, key: str, keep: Sequence[str]
) -> DataFrame:
    """Reparse dead letters leniently and return the records with a non-null `key`.

    Unwraps double-encoded payloads, explodes arrays into one record per element (indexed by
    `element_no`), and matches field names case-insensitively (ASCII only).
    """
    payloads = dead_letters.selectExpr(
        *keep, f"{json.unquote(decode_utf8('msg_value'))} AS text"
    )
    elements = split_objects(payloads, "text").selectExpr(
        *keep, "posexplode(objects) AS (element_no, element)"
    )
    normalized_json = json.normalize_field_names("element", schema)
    records = decode(elements, schema, normalized_json, keep=[*keep, "element_no"])
    return records.where(f"{quoted(key)} IS NOT NULL")
