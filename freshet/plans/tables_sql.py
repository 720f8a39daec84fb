"""DuckDB SQL reference queries for the jobs in `tables`."""

from freshet.plans.shared_sql import (
    CURRENT_ORDERS,
    FIELDS,
    KEYED_CHANGES,
    LATEST_IN_BATCH,
    LATEST_CHANGE_FIRST,
    first_row_per_key,
    upsert_orders_sql,
)

LATEST_PER_KEY = f"SELECT batch_id, change_id, {FIELDS} FROM {LATEST_IN_BATCH}"

ENSURE_TABLE = """
    SELECT category, count(*) AS row_count,
        min(updated_time) AS first_update, max(updated_time) AS last_update
    FROM stored_orders GROUP BY category
"""

OVERWRITE_PARTITIONS = f"""
    SELECT {FIELDS} FROM (FROM {LATEST_IN_BATCH} UNION ALL BY NAME FROM stored_orders)
    QUALIFY batch_id IS NOT DISTINCT FROM max(batch_id) OVER (PARTITION BY category)
"""

KEYED_UPSERT = upsert_orders_sql("order_changes", LATEST_CHANGE_FIRST)

BATCH_AUDIT = f"""
    WITH written AS (
        SELECT batch_id, category, count(*) AS added,
            lag(count(*), 1, 0) OVER (PARTITION BY category ORDER BY batch_id NULLS FIRST)
                AS removed
        FROM (FROM {LATEST_IN_BATCH} UNION ALL BY NAME FROM stored_orders)
        GROUP BY batch_id, category
    ),
    effects AS (
        SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS version_no,
            sum(added) AS added, sum(removed) AS removed, count(*) AS partitions
        FROM written WHERE batch_id IS NOT NULL GROUP BY batch_id
    ),
    inputs AS (SELECT batch_id, count(*) AS given FROM order_changes GROUP BY batch_id)
    SELECT batch_id, trigger_time, version_no, coalesce(given, 0) AS input_rows,
        CAST(coalesce(added, 0) AS BIGINT) AS added_rows,
        CAST(coalesce(removed, 0) AS BIGINT) AS removed_rows,
        coalesce(partitions, 0) AS changed_partitions,
        CAST((SELECT count(*) FROM stored_orders)
            + sum(coalesce(added - removed, 0)) OVER (ORDER BY batch_id) AS BIGINT) AS total_rows
    FROM inputs JOIN effects USING (batch_id) FULL JOIN batch_triggers USING (batch_id)
"""

TABLE_SCAN_FRESH = f"""
    WITH written AS {CURRENT_ORDERS},
    scans AS (
        SELECT 'before' AS moment, {FIELDS} FROM stored_orders
        UNION ALL SELECT 'after', {FIELDS} FROM written
        UNION ALL SELECT 'after', {FIELDS} FROM stored_orders AS stored
            ANTI JOIN written ON stored.category IS NOT DISTINCT FROM written.category
    )
    SELECT moment, category, count(*) AS row_count,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, max(updated_time) AS last_update
    FROM scans GROUP BY moment, category
"""

STORED_TABLE_REPAIR = """
    WITH ranked AS (
        SELECT *, coalesce(trim(order_id, ' '), '') = '' AS keyless,
            row_number() OVER newest AS place, first_value(category) OVER newest AS kept
        FROM stored_orders
        WINDOW newest AS (
            PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, category DESC NULLS LAST
        )
    )
    SELECT order_id, category, updated_time,
        CASE WHEN keyless THEN 'no_order_id' ELSE 'superseded' END AS reason,
        CASE WHEN NOT keyless THEN kept END AS kept_category
    FROM ranked WHERE keyless OR place > 1
"""

UPSERT_CHANGE_FEED = f"""
    WITH so_far AS (
        SELECT batches.batch_id AS moment, changes.*
        FROM (SELECT DISTINCT batch_id FROM order_changes) AS batches
        JOIN {KEYED_CHANGES} AS changes ON changes.batch_id <= batches.batch_id
    )
    SELECT moment AS batch_id, order_id,
        CASE WHEN row_number() OVER steps = 1 THEN 'insert' ELSE 'update' END AS change_type,
        lag(change_id) OVER steps AS old_change_id, change_id AS new_change_id,
        lag(order_status) OVER steps AS old_status, order_status AS new_status,
        lag(category) OVER steps AS old_category, category AS new_category
    FROM {first_row_per_key('moment, order_id', LATEST_CHANGE_FIRST, 'so_far')}
    WINDOW steps AS (PARTITION BY order_id ORDER BY moment)
    QUALIFY old_change_id IS DISTINCT FROM new_change_id
"""

_COMMITTED = f"(FROM {KEYED_CHANGES} JOIN batch_triggers USING (batch_id))"
_COMMITTED_EARLIER = (
    f"(FROM {_COMMITTED} WHERE trigger_time <= TIMESTAMPTZ '2025-04-15 00:00:00Z')"
)

TABLE_TIME_TRAVEL = f"""
    SELECT batch_id, change_id, {FIELDS}
    FROM {first_row_per_key('order_id', LATEST_CHANGE_FIRST, _COMMITTED_EARLIER)}
"""

TABLE_VERSION_DIFF = f"""
    SELECT order_id,
        CASE WHEN earlier.change_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
        earlier.change_id AS old_change_id, later.change_id AS new_change_id,
        earlier.order_status AS old_status, later.order_status AS new_status
    FROM {first_row_per_key('order_id', LATEST_CHANGE_FIRST, _COMMITTED)} AS later
    LEFT JOIN ({TABLE_TIME_TRAVEL}) AS earlier USING (order_id)
    WHERE earlier.change_id IS DISTINCT FROM later.change_id
"""
