"""DuckDB reference queries for the `messages` jobs."""

from freshet.plans.shared_sql import (
    AMOUNT,
    DECODED_MESSAGES,
    DISTINCT_MESSAGES,
    FIELDS,
    EXPORTED_ORDERS,
    KEYED_CHANGES,
    ORDER_DOCUMENTS,
    STATUS,
    try_parse_json,
    clean_orders_sql,
    extract_double_field,
    extract_string_field,
)
from freshet.schemas import ORDER_FIELDS

PAYLOAD_TO_STRING = f"""
    SELECT topic, msg_partition, msg_offset, payload, CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN octet_length(msg_value) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'binary'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN json_type({try_parse_json('payload')}) = 'OBJECT' THEN 'object'
        WHEN json_type({try_parse_json('payload')}) = 'ARRAY' THEN 'array'
        ELSE 'scalar'
    END AS payload_kind
    FROM (SELECT *, TRY(decode(msg_value)) AS payload FROM {DISTINCT_MESSAGES})
"""

JSON_DECODE = f"SELECT msg_partition, msg_offset, {FIELDS} FROM {DECODED_MESSAGES}"

STRUCT_FLATTEN = f"""
    SELECT msg_partition, msg_offset,
        {extract_string_field('order_id')} AS order_id,
        {extract_string_field('channel')} AS channel,
        {extract_string_field('shipping.carrier')} AS shipping_carrier,
        {extract_double_field('shipping.fee')} AS shipping_fee
    FROM {ORDER_DOCUMENTS}
    WHERE channel IS NOT NULL OR shipping_carrier IS NOT NULL OR shipping_fee IS NOT NULL
"""

JSON_ARRAY_LOAD = f"SELECT file_id, {FIELDS} FROM {EXPORTED_ORDERS}"

CLEAN_RECORDS = f"SELECT change_id, {FIELDS}, reject_reason FROM {clean_orders_sql('order_changes')}"

PROCESSOR_CHAIN = f"""
    SELECT change_id, order_id, {STATUS} AS status,
        CASE WHEN status IN ('cancelled', 'returned') THEN 0 ELSE {AMOUNT} END AS amount,
        CAST(delivery_date - order_date AS INTEGER) AS lead_days
    FROM {KEYED_CHANGES}
"""

SCHEMA_DRIFT_REPORT = f"""
    SELECT member.key AS member_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
        member.key IN {ORDER_FIELDS} AS declared,
        count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM (SELECT DISTINCT * FROM {ORDER_DOCUMENTS} WHERE json_type(doc) = 'OBJECT'),
        json_each(doc) AS member
    GROUP BY ALL
"""
