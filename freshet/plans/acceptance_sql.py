"""DuckDB reference queries for the `acceptance` jobs."""

from freshet.plans.shared_sql import (
    KEYED_CHANGES,
    LATEST_CHANGE_FIRST,
    first_row_per_key,
)

ORDER_ROUND_TRIP_CHECK = f"""
    WITH wire AS (
        SELECT * REPLACE (floor(epoch_us(updated_time) / 1e6) AS updated_time) FROM {KEYED_CHANGES}
    ),
    sent AS {first_row_per_key('batch_id, order_id', LATEST_CHANGE_FIRST, 'wire')},
    so_far AS (
        SELECT batches.batch_id, sent.* EXCLUDE (batch_id)
        FROM (SELECT DISTINCT batch_id FROM sent) AS batches
        JOIN sent ON sent.batch_id <= batches.batch_id
    ),
    held AS (
        SELECT *, row_number() OVER (
            PARTITION BY batch_id ORDER BY updated_time DESC NULLS LAST, order_id
        ) AS place
        FROM {first_row_per_key('batch_id, order_id', LATEST_CHANGE_FIRST, 'so_far')}
    )
    SELECT batch_id, count(sent.change_id) AS orders_sent, count(sent.change_id) AS rows_found,
        count(sent.change_id) FILTER (held.order_status IS NOT DISTINCT FROM sent.order_status)
            AS status_matches,
        count(sent.change_id) FILTER (held.product_name IS NOT DISTINCT FROM sent.product_name)
            AS name_matches,
        max(order_id) FILTER (place = 1) AS newest_order,
        max(order_id) FILTER (place = 2) AS second_order
    FROM held LEFT JOIN sent USING (batch_id, order_id)
    GROUP BY batch_id
"""

_ALL_ROWS = """(
    FROM (FROM order_changes UNION ALL BY NAME FROM stored_orders) WHERE order_id IS NOT NULL
)"""

ORDER_TABLE_SQL = f"""
    WITH held AS {first_row_per_key('order_id', f'{LATEST_CHANGE_FIRST}, category DESC NULLS LAST', _ALL_ROWS)},
    asked AS (
        SELECT DISTINCT lookup_id,
            unnest(CASE WHEN lookup_kind = 'count' THEN order_ids ELSE [order_id] END) AS id
        FROM order_lookups
    )
    SELECT lookup_kind, lookup_id AS request_no,
        count(held.order_id) FILTER (
            lookup_kind != 'integrity' OR held.product_name = requests.product_name
        ) AS order_count,
        max(order_status) FILTER (lookup_kind = 'status') AS answer
    FROM order_lookups AS requests LEFT JOIN asked USING (lookup_id)
    LEFT JOIN held ON held.order_id = asked.id
    WHERE lookup_kind IN ('count', 'status', 'integrity') GROUP BY lookup_kind, lookup_id
    UNION ALL
    SELECT 'recent', row_number() OVER (ORDER BY updated_time DESC NULLS LAST, order_id) AS place,
        1, order_id
    FROM held QUALIFY place <= 2
"""
