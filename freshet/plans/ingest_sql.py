"""DuckDB reference queries for the `ingest` jobs."""

from freshet.plans.shared_sql import (
    DECODED_MESSAGES,
    FIELDS,
    LATEST_MESSAGE_FIRST,
    clean_orders_sql,
    first_row_per_key,
    extract_double_field,
    extract_string_field,
    to_utc_date,
)

ORDER_STREAM_OVERWRITE = f"""
    WITH weekly AS (SELECT *, date_trunc('week', {to_utc_date('msg_time')}) AS week
        FROM {DECODED_MESSAGES})
    SELECT {FIELDS} FROM {first_row_per_key('week, order_id', LATEST_MESSAGE_FIRST, 'weekly')}
    QUALIFY week = max(week) OVER (PARTITION BY category)
"""

ORDER_STREAM_UPSERT = f"""
    WITH accepted AS (FROM {clean_orders_sql(DECODED_MESSAGES)} WHERE reject_reason IS NULL)
    SELECT {FIELDS} FROM {first_row_per_key('order_id', LATEST_MESSAGE_FIRST, 'accepted')}
"""

CAPPED_BACKLOG_INGEST = f"""
    WITH backlog AS (
        SELECT *, cume_dist() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS progress,
            row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_MESSAGE_FIRST}) AS age
        FROM (SELECT DISTINCT msg_partition, msg_offset, order_id, updated_time
            FROM {DECODED_MESSAGES})
    ),
    admitted AS (
        SELECT *, (row_number() OVER (ORDER BY progress, msg_partition) - 1) // 3000 AS batch_no
        FROM backlog
    ),
    offers AS (
        SELECT batch_no, order_id, count(*) AS sent, min(age) AS offered,
            min(min(age)) OVER (PARTITION BY order_id ORDER BY batch_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
        FROM admitted GROUP BY batch_no, order_id
    ),
    batches AS (
        SELECT batch_no, CAST(sum(sent) AS BIGINT) AS messages,
            coalesce(max(sent) FILTER (order_id IS NULL), 0) AS rejected,
            count(order_id) FILTER (held IS NULL) AS inserted,
            count(order_id) FILTER (offered < held) AS updated
        FROM offers GROUP BY batch_no
    )
    SELECT *, CAST(sum(inserted) OVER (ORDER BY batch_no) AS BIGINT) AS table_rows FROM batches
"""

GENERIC_FEED_UPSERT = """
    SELECT user_id, event_id, ts, event_type, value, props FROM events
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS LAST, event_id DESC, event_type DESC NULLS LAST,
            value DESC NULLS LAST, props DESC NULLS LAST
    ) = 1
"""

SCHEMA_EVOLUTION_UPSERT = f"""
    SELECT order_id, category, order_status, updated_time,
        {extract_string_field('channel')} AS channel,
        {extract_string_field('shipping.carrier')} AS shipping_carrier,
        {extract_double_field('shipping.fee')} AS shipping_fee
    FROM (
        SELECT * REPLACE (
            CASE WHEN msg_time >= TIMESTAMPTZ '2025-06-23 00:00:00Z' THEN doc END AS doc
        )
        FROM {first_row_per_key('order_id', LATEST_MESSAGE_FIRST, DECODED_MESSAGES)}
        WHERE order_id IS NOT NULL
    )
"""

TOMBSTONE_DELETES = f"""
    WITH keyed AS (
        SELECT * REPLACE (TRY(decode(msg_key)) AS msg_key) FROM order_messages
        WHERE topic = 'ODS_ORDER_LOG'
    )
    SELECT msg_key, msg_partition, msg_offset, msg_time, octet_length(msg_value) AS value_bytes
    FROM {first_row_per_key('msg_key', 'msg_time DESC, msg_partition DESC, msg_offset DESC', 'keyed')}
    WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
"""
