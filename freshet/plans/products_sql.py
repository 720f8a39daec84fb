"""DuckDB reference queries for the `products` jobs."""

from string import ascii_lowercase, ascii_uppercase

from freshet.plans.shared_sql import CURRENT_ORDERS, LATEST_CHANGE_FIRST

PRODUCT_DIMENSION = f"""
    WITH usable AS (
        SELECT * REPLACE (
            nullif(trim(product_name, ' '), '') AS product_name,
            nullif(trim(category, ' '), '') AS category,
            CASE WHEN isfinite(price) AND price > 0 THEN price END AS price
        )
        FROM order_changes WHERE product_id IS NOT NULL
    )
    SELECT product_id, any_value(product_name ORDER BY {LATEST_CHANGE_FIRST}) AS product_name,
        any_value(category ORDER BY {LATEST_CHANGE_FIRST}) AS category,
        any_value(price ORDER BY {LATEST_CHANGE_FIRST}) AS price,
        min(price) AS min_price, max(price) AS max_price,
        count(DISTINCT order_id) AS orders, max(order_date) AS last_ordered
    FROM usable GROUP BY product_id
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH bought AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS users
        FROM (SELECT DISTINCT user_id, product_id FROM {CURRENT_ORDERS})
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_users,
        a.users AS users_a, b.users AS users_b,
        count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.users * b.users) AS lift
    FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b, a.users, b.users HAVING count(*) >= 3
"""

PRODUCT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE listings AS (
        SELECT DISTINCT product_id, translate(
            nullif(trim(product_name, ' '), ''), '{ascii_uppercase}', '{ascii_lowercase}'
        ) AS name
        FROM (FROM order_changes UNION ALL BY NAME FROM stored_orders) WHERE product_id IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT a.product_id AS here, b.product_id AS there
        FROM listings AS a JOIN listings AS b USING (name)
    ),
    reached AS (
        SELECT product_id, product_id AS here FROM listings
        UNION
        SELECT product_id, there FROM reached JOIN links USING (here)
    )
    SELECT product_id, min(here) AS group_id, count(*) AS group_size
    FROM reached GROUP BY product_id
"""
