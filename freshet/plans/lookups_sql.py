"""DuckDB reference queries for the `lookups` jobs."""

from freshet.plans.shared_sql import first_row_per_key

COUNT_BY_KEYS = """
    WITH asked AS (SELECT DISTINCT lookup_id, unnest(order_ids) AS id FROM order_lookups)
    SELECT lookup_id, count(stored.order_id) AS order_count
    FROM order_lookups LEFT JOIN asked USING (lookup_id)
    LEFT JOIN stored_orders AS stored ON stored.order_id = asked.id
    WHERE lookup_kind = 'count' GROUP BY lookup_id
"""

_LATEST_STORED_ORDERS = first_row_per_key(
    "order_id",
    "updated_time DESC NULLS LAST, category DESC NULLS LAST",
    "stored_orders",
)

POINT_LOOKUP = f"""
    SELECT lookup_id, asked.order_id, stored.order_id IS NOT NULL AS found, order_status
    FROM order_lookups AS asked
    LEFT JOIN {_LATEST_STORED_ORDERS} AS stored ON stored.order_id = asked.order_id
    WHERE lookup_kind = 'status'
"""

INTEGRITY_COUNT = """
    SELECT lookup_id, count(*) FILTER (stored.product_name = asked.product_name) AS order_count,
        count(stored.order_id) AS id_count
    FROM order_lookups AS asked
    LEFT JOIN stored_orders AS stored ON stored.order_id = asked.order_id
    WHERE lookup_kind = 'integrity' GROUP BY lookup_id
"""

TOP_K_RECENT = """
    SELECT CAST(row_number() OVER (
            ORDER BY updated_time DESC NULLS LAST, order_id NULLS LAST, category NULLS LAST
        ) AS INTEGER) AS rank_no, order_id, category, updated_time
    FROM stored_orders QUALIFY rank_no <= 2
"""

STATUS_AS_OF_LOOKUP = """
    WITH versions AS (
        SELECT *, {'at': updated_time, 'id': change_id, 'status': order_status} AS version
        FROM order_changes
    ),
    answers AS (
        SELECT lookup_id, max(version) AS actual,
            max(version) FILTER (arrival_time <= asked_time) AS known
        FROM order_lookups AS asked
        LEFT JOIN versions ON versions.order_id = asked.order_id AND updated_time <= asked_time
        WHERE lookup_kind = 'status' GROUP BY lookup_id
    )
    SELECT lookup_id, actual.id AS true_change_id, actual.status AS true_status,
        known.id AS known_change_id, known.status AS known_status
    FROM answers
"""
