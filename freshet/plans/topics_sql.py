"""DuckDB SQL reference queries for the jobs in `topics`."""

from freshet.plans.shared_sql import (
    DISTINCT_MESSAGES,
    LAST_COMMITS,
    first_row_per_key,
    to_utc_date,
)

TOPIC_ARCHIVE = f"""
    SELECT topic, msg_partition, msg_offset, msg_time, {to_utc_date('msg_time')} AS msg_date,
        octet_length(msg_key) AS key_bytes, octet_length(msg_value) AS value_bytes,
        sha256(msg_value) AS value_sha256
    FROM order_messages WHERE topic IN ('ODS_ORDER_LOG', 'ODS_ORDER_RETRY')
"""

SUBSCRIBE_FROM_LATEST = f"""
    SELECT msg_partition, msg_offset, msg_time, TRY(decode(msg_key)) AS msg_key
    FROM {DISTINCT_MESSAGES} WHERE topic = 'ODS_ORDER_LOG'
    QUALIFY max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
        >= TIMESTAMPTZ '2025-06-23 00:00:00Z'
"""

RATE_LIMITED_INGEST = f"""
    WITH backlog AS (
        SELECT msg_partition, msg_offset,
            cume_dist() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS progress
        FROM {DISTINCT_MESSAGES} WHERE topic = 'ODS_ORDER_LOG'
    ),
    admitted AS (
        SELECT *, (row_number() OVER (ORDER BY progress, msg_partition) - 1) // 3000 AS batch_no
        FROM backlog
    )
    SELECT batch_no, msg_partition, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) AS messages
    FROM admitted GROUP BY batch_no, msg_partition
"""

OFFSET_GAP_REPORT = f"""
    SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
        lag(msg_time) OVER log AS time_before, msg_time AS time_after
    FROM {DISTINCT_MESSAGES}
    WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
    QUALIFY missing > 0
"""

CONSUMER_LAG = f"""
    SELECT group_name, topic, msg_partition, next_offset AS committed_offset,
        max(msg_offset) + 1 AS end_offset,
        count(*) FILTER (msg_offset >= next_offset) AS unread,
        min(msg_time) FILTER (msg_offset >= next_offset) AS oldest_unread,
        CASE WHEN end_offset IS NULL THEN 'empty'
            WHEN next_offset < min(msg_offset) THEN 'expired'
            WHEN next_offset > end_offset THEN 'ahead' ELSE 'ok' END AS position_state
    FROM {LAST_COMMITS} LEFT JOIN {DISTINCT_MESSAGES} USING (topic, msg_partition)
    GROUP BY group_name, topic, msg_partition, next_offset
"""

TOPIC_PARTITION_LOAD = f"""
    WITH loads AS (
        SELECT topic, msg_partition, count(*) AS messages,
            count(*) - count(msg_key) AS unkeyed, count(DISTINCT msg_key) AS distinct_keys,
            CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
        FROM {DISTINCT_MESSAGES} GROUP BY topic, msg_partition
    ),
    keys AS (
        SELECT topic, msg_partition, msg_key, count(*) AS sent
        FROM {DISTINCT_MESSAGES} WHERE msg_key IS NOT NULL GROUP BY ALL
    )
    SELECT loads.*, TRY(decode(msg_key)) AS top_key, coalesce(sent, 0) AS top_key_messages,
        messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio
    FROM loads LEFT JOIN {first_row_per_key('topic, msg_partition', 'sent DESC, msg_key', 'keys')}
        USING (topic, msg_partition)
"""

KEY_PARTITION_SPREAD = f"""
    SELECT topic, lower(hex(sent.msg_key)) AS key_hex, TRY(decode(sent.msg_key)) AS msg_key,
        count(DISTINCT msg_partition) AS partition_count,
        array_to_string(list_sort(list(DISTINCT msg_partition)), ',') AS partition_list,
        count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM {DISTINCT_MESSAGES} AS sent WHERE sent.msg_key IS NOT NULL
    GROUP BY topic, sent.msg_key HAVING partition_count > 1
"""
