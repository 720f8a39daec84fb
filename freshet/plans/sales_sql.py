"""DuckDB reference queries for the `sales` jobs."""

from freshet.plans.shared_sql import AMOUNT, CURRENT_ORDERS, IS_SALE, STATUS

CATEGORY_SUMMARY = f"""
    SELECT grouping(category) = 1 AS is_total, category, count(*) AS row_count,
        count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
        coalesce(sum({AMOUNT}), 0) AS revenue, max(updated_time) AS last_update
    FROM stored_orders GROUP BY ROLLUP (category)
"""

DAILY_CATEGORY_REVENUE = f"""
    WITH days AS (
        SELECT category, order_date, count(*) AS orders, coalesce(sum({AMOUNT}), 0) AS revenue
        FROM {CURRENT_ORDERS} WHERE order_date IS NOT NULL AND {IS_SALE} GROUP BY ALL
    )
    SELECT days.*, sum(week.revenue) AS revenue_7d
    FROM days JOIN days AS week ON week.category IS NOT DISTINCT FROM days.category
        AND week.order_date BETWEEN days.order_date - 6 AND days.order_date
    GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    WITH products AS (
        SELECT category, product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS orders
        FROM {CURRENT_ORDERS} WHERE product_id IS NOT NULL AND quantity >= 1 AND {IS_SALE}
        GROUP BY ALL
    )
    SELECT category,
        CAST(row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS INTEGER)
            AS rank_no,
        product_id, units, orders, units / sum(units) OVER (PARTITION BY category) AS unit_share
    FROM products QUALIFY rank_no <= 5
"""

USER_ORDER_SUMMARY = f"""
    WITH placed AS (
        SELECT *, count(category) OVER (PARTITION BY user_id, category) AS in_category
        FROM {CURRENT_ORDERS} WHERE user_id IS NOT NULL
    )
    SELECT user_id, count(*) AS orders, count(*) FILTER ({STATUS} = 'cancelled') AS cancelled,
        coalesce(sum({AMOUNT}) FILTER ({IS_SALE}), 0) AS spend,
        min(order_date) AS first_order, max(order_date) AS last_order,
        first(category ORDER BY in_category DESC, category) AS top_category
    FROM placed GROUP BY user_id
"""

COHORT_RETENTION = f"""
    WITH weeks AS (
        SELECT user_id, CAST(date_trunc('week', order_date) AS DATE) AS week,
            min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM {CURRENT_ORDERS} WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    ),
    cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
        count(DISTINCT user_id) AS active_users, cohort_users,
        active_users / cohort_users AS retention
    FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_users
"""
