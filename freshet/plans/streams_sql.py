"""DuckDB reference queries for the `streams` jobs."""

from freshet.plans.shared_sql import (
    AMOUNT,
    CURRENT_ORDERS,
    DISTINCT_CHANGES,
    STATUS,
    VERSIONS,
)

CATEGORY_SUMMARY_STREAM = f"""
    SELECT category, count(*) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
        coalesce(sum({AMOUNT}), 0) AS revenue
    FROM {CURRENT_ORDERS} GROUP BY category
"""

STREAM_WINDOW_ACTIVITY = f"""
    SELECT to_timestamp((floor(epoch_us(updated_time) / 900e6) - back) * 900) AS window_start,
        category, count(*) AS changes, count(*) FILTER ({STATUS} = 'completed') AS completions,
        coalesce(sum({AMOUNT}) FILTER ({STATUS} = 'completed'), 0) AS completed_amount
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {DISTINCT_CHANGES})
    WHERE updated_time IS NOT NULL GROUP BY window_start, category
"""

STREAM_USER_SESSIONS = f"""
    WITH placements AS (
        SELECT *, epoch_us(updated_time) - lag(epoch_us(updated_time))
            OVER (PARTITION BY user_id ORDER BY updated_time, change_id) AS pause
        FROM {DISTINCT_CHANGES}
        WHERE {STATUS} = 'pending' AND user_id IS NOT NULL AND updated_time IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800e6)
            OVER (PARTITION BY user_id ORDER BY updated_time, change_id) AS session_no
        FROM placements
    )
    SELECT user_id, min(updated_time) AS session_start, max(updated_time) AS session_end,
        count(*) AS changes, count(DISTINCT order_id) AS orders
    FROM numbered GROUP BY user_id, session_no
"""

STREAM_FULFILMENT_MATCH = f"""
    WITH payments AS (
        SELECT DISTINCT order_id, updated_time AS paid_time FROM {VERSIONS} WHERE {STATUS} = 'paid'
    ),
    shipments AS (FROM {VERSIONS} WHERE {STATUS} = 'shipped')
    SELECT payments.order_id, paid_time, min(updated_time) AS shipped_time,
        (epoch_us(shipped_time) - epoch_us(paid_time)) / 1e6 AS wait_seconds
    FROM payments LEFT JOIN shipments ON shipments.order_id = payments.order_id
        AND epoch_us(updated_time)
            BETWEEN epoch_us(paid_time) AND epoch_us(paid_time) + 72 * 3600000000
    GROUP BY payments.order_id, paid_time
"""

STREAM_STATUS_NOTICES = f"""
    WITH applied AS (
        SELECT *, {STATUS} AS status FROM {VERSIONS} WHERE status != ''
        QUALIFY updated_time
            = max(updated_time) OVER (PARTITION BY order_id ORDER BY batch_id, change_id)
    )
    SELECT change_id, order_id, updated_time,
        lag(status) OVER (PARTITION BY order_id ORDER BY batch_id, change_id) AS old_status,
        status AS new_status
    FROM applied QUALIFY old_status IS DISTINCT FROM new_status
"""

STREAM_LATE_CHANGES = f"""
    WITH marks AS (
        SELECT batch_id, max(max(updated_time)) OVER (
            ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 1 HOUR AS mark_time
        FROM order_changes GROUP BY batch_id
    )
    SELECT change_id, batch_id, order_id, updated_time, mark_time,
        (epoch_us(mark_time) - epoch_us(updated_time)) / 1e6 AS seconds_late
    FROM {DISTINCT_CHANGES} JOIN marks USING (batch_id) WHERE updated_time < mark_time
"""
