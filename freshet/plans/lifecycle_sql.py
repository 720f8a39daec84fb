"""DuckDB SQL equivalents of the queries in `lifecycle`."""

from freshet.plans.shared_sql import (
    VERSION_WINDOW,
    LATEST_CHANGE_FIRST,
    STATUS,
    VERSIONS,
    first_row_per_key,
    to_utc_date,
)

ORDER_VERSION_HISTORY = f"""
    WITH marked AS (
        SELECT *, row(order_status, category, price, quantity) AS image,
            image IS DISTINCT FROM lag(image) OVER {VERSION_WINDOW} AS opens
        FROM {VERSIONS}
    ),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER {VERSION_WINDOW} AS period_no FROM marked)
    SELECT order_id, period_no, order_status, category, price, quantity, count(*) AS versions,
        min(updated_time) AS valid_from,
        lead(valid_from) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to
    FROM numbered GROUP BY order_id, period_no, order_status, category, price, quantity
"""

STATUS_TRANSITIONS = f"""
    WITH stays AS (
        SELECT *, {STATUS} AS status FROM {VERSIONS} WHERE status != ''
        QUALIFY status IS DISTINCT FROM lag(status) OVER {VERSION_WINDOW}
    ),
    steps AS (
        SELECT order_id, lag(status) OVER {VERSION_WINDOW} AS from_status, status AS to_status,
            (epoch_us(updated_time) - lag(epoch_us(updated_time)) OVER {VERSION_WINDOW}) / 1e6 AS stay
        FROM stays QUALIFY from_status IS NOT NULL
    )
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
        avg(stay) AS mean_seconds, max(stay) AS max_seconds,
        count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS exit_share
    FROM steps GROUP BY from_status, to_status
"""

OPEN_ORDER_BACKLOG = f"""
    WITH days AS (SELECT DATE '2025-03-03' + CAST(range AS INTEGER) AS backlog_date FROM range(84)),
    known AS (FROM days JOIN {VERSIONS} ON {to_utc_date('updated_time')} <= backlog_date)
    SELECT backlog_date, category, count(*) AS open_orders,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS open_units
    FROM {first_row_per_key('backlog_date, order_id', LATEST_CHANGE_FIRST, 'known')}
    WHERE {STATUS} IN ('pending', 'paid', 'shipped') GROUP BY backlog_date, category
"""

_CHANGES_AND_STORED_ORDERS = "(FROM order_changes UNION ALL BY NAME FROM stored_orders)"

OVERDUE_ORDERS = f"""
    SELECT order_id, user_id, category, {STATUS} AS status, delivery_date,
        CAST(DATE '2025-05-26' - delivery_date AS INTEGER) AS days_overdue,
        CASE WHEN change_id IS NULL THEN 'stored' ELSE 'change' END AS origin
    FROM {first_row_per_key('order_id', LATEST_CHANGE_FIRST + ', category DESC NULLS LAST', _CHANGES_AND_STORED_ORDERS)}
    WHERE order_id IS NOT NULL AND status IN ('pending', 'paid', 'shipped') AND days_overdue > 0
"""

DELIVERY_LEAD_TIME = f"""
    WITH plans AS (
        SELECT order_id, first(delivery_date ORDER BY updated_time, change_id) AS planned
        FROM {VERSIONS} WHERE delivery_date IS NOT NULL GROUP BY order_id
    ),
    delivered AS (
        SELECT *, CAST(delivery_date - order_date AS INTEGER) AS lead_days
        FROM {first_row_per_key('order_id', LATEST_CHANGE_FIRST, VERSIONS)} JOIN plans USING (order_id)
        WHERE {STATUS} = 'completed' AND lead_days >= 0
    )
    SELECT category, count(*) AS orders, avg(lead_days) AS mean_days,
        list(lead_days ORDER BY lead_days)[(count(*) + 1) // 2] AS median_days,
        list(lead_days ORDER BY lead_days)[(9 * count(*) + 9) // 10] AS p90_days,
        count(*) FILTER (delivery_date > planned) AS missed_plan
    FROM delivered GROUP BY category
"""
