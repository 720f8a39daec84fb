"""DuckDB reference queries for the `recovery` jobs."""

from freshet.plans.shared_sql import (
    DECODED_FIELDS,
    DECODED_MESSAGES,
    FIELDS,
    EXPORTED_ORDERS,
    LAST_COMMITS,
    LATEST_MESSAGE_FIRST,
    ORDER_DOCUMENTS,
    try_parse_json,
    clean_orders_sql,
    first_row_per_key,
    upsert_orders_sql,
)
from freshet.schemas import ORDER_FIELDS

ORDER_STREAM_RESTART = f"""
    SELECT order_id, category, order_status, updated_time,
        count(*) OVER (PARTITION BY order_id) AS deliveries
    FROM {DECODED_MESSAGES} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_MESSAGE_FIRST}) = 1
"""

OFFSET_REPLAY = f"""
    SELECT DISTINCT msg_partition, msg_offset, {FIELDS}
    FROM {DECODED_MESSAGES} JOIN {LAST_COMMITS} USING (topic, msg_partition)
    WHERE group_name = 'order-ingest' AND msg_offset >= next_offset
"""

ORDER_REPLAY_MERGE = upsert_orders_sql(f"({OFFSET_REPLAY})", LATEST_MESSAGE_FIRST)

ORDER_FILE_BACKFILL = upsert_orders_sql(
    f"(FROM {clean_orders_sql(EXPORTED_ORDERS)} WHERE reject_reason IS NULL)",
    "updated_time DESC NULLS LAST, file_id DESC NULLS FIRST, element_no DESC",
)

_LATEST_FIRST = "updated_time DESC NULLS LAST"
_MISMATCHED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM e.{name} THEN '{name}' END"
    for name in sorted(ORDER_FIELDS)
)

ORDER_EXPORT_RECONCILE = f"""
    WITH s AS {first_row_per_key('order_id', f'{_LATEST_FIRST}, category DESC NULLS LAST', 'stored_orders')},
    e AS {first_row_per_key('order_id', f'{_LATEST_FIRST}, file_id DESC, element_no DESC', EXPORTED_ORDERS)}
    SELECT coalesce(s.order_id, e.order_id) AS order_id,
        CASE WHEN s.order_id IS NULL THEN 'not_stored'
            WHEN e.order_id IS NULL THEN 'not_exported'
            WHEN coalesce(s.updated_time, '-infinity') < e.updated_time THEN 'stored_older'
            WHEN s.updated_time > coalesce(e.updated_time, '-infinity') THEN 'stored_newer'
            ELSE 'conflict' END AS finding,
        s.updated_time AS stored_time, e.updated_time AS exported_time,
        CASE WHEN s.order_id = e.order_id THEN concat_ws(',', {_MISMATCHED_FIELD_EXPRS}) END AS differing_fields
    FROM s FULL JOIN e ON s.order_id = e.order_id
    WHERE coalesce(s.order_id, e.order_id) IS NOT NULL AND differing_fields IS DISTINCT FROM ''
"""

_INNER_DOCUMENT = try_parse_json("(doc ->> '$')")

DEAD_LETTER_REDRIVE = f"""
    WITH letters AS (
        SELECT DISTINCT msg_partition, msg_offset,
            CASE WHEN json_type(doc) = 'VARCHAR' THEN {_INNER_DOCUMENT} ELSE doc END AS whole
        FROM {ORDER_DOCUMENTS} WHERE (doc ->> '$.order_id') IS NULL
    ),
    listed AS (
        SELECT *, CASE json_type(whole)
            WHEN 'ARRAY' THEN json_extract(whole, '$[*]') WHEN 'OBJECT' THEN [whole] END AS docs
        FROM letters
    ),
    offered AS (
        SELECT msg_partition, msg_offset,
            CAST(generate_subscripts(docs, 1) - 1 AS INTEGER) AS element_no, unnest(docs) AS element
        FROM listed
    ),
    renamed AS (
        SELECT msg_partition, msg_offset, element_no,
            json_group_object(lower(member.key), member.value) AS doc
        FROM (FROM offered WHERE json_type(element) = 'OBJECT'), json_each(element) AS member
        GROUP BY ALL
    )
    SELECT msg_partition, msg_offset, element_no, order_id, category, order_status, price, quantity
    FROM (SELECT *, {DECODED_FIELDS} FROM renamed) WHERE order_id IS NOT NULL
"""
