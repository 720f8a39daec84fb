"""DuckDB reference queries for the `quality` jobs."""

from freshet.plans.shared_sql import (
    VERSION_WINDOW,
    CURRENT_ORDERS,
    DISTINCT_CHANGES,
    LATEST_IN_BATCH,
    VERSIONS,
)
from freshet.schemas import DOUBLE, ORDER, ORDER_FIELDS, STRING

OVERWRITE_LOSS_REPORT = f"""
    WITH held AS (
        FROM {LATEST_IN_BATCH} QUALIFY batch_id = max(batch_id) OVER (PARTITION BY category)
    ),
    compared AS (
        SELECT order_id, newest.change_id, newest.category, count(held.change_id) AS rows_held,
            bool_or(held.change_id = newest.change_id) AS has_newest
        FROM {CURRENT_ORDERS} AS newest LEFT JOIN held USING (order_id) GROUP BY ALL
    )
    SELECT order_id, CASE WHEN rows_held = 0 THEN 'lost' WHEN NOT has_newest THEN 'stale'
            WHEN rows_held > 1 THEN 'duplicated' END AS problem,
        rows_held, change_id, category
    FROM compared WHERE problem IS NOT NULL
"""

STALE_CHANGE_REPORT = f"""
    WITH compared AS (
        SELECT change_id, updated_time AS given, max(updated_time) OVER (
            PARTITION BY order_id ORDER BY batch_id, change_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
        FROM {VERSIONS}
    )
    SELECT batch_id, count(*) AS input_rows, count(*) - count(DISTINCT change_id) AS replayed,
        count(DISTINCT change_id) FILTER (given IS NULL) AS unusable,
        count(DISTINCT change_id) FILTER (given IS NOT NULL AND newest IS NULL) AS first_seen,
        count(DISTINCT change_id) FILTER (given > newest) AS newer,
        count(DISTINCT change_id) FILTER (given = newest) AS same_time,
        count(DISTINCT change_id) FILTER (given < newest) AS stale
    FROM order_changes LEFT JOIN compared USING (change_id) GROUP BY batch_id
"""

_CONTENT_FIELDS = sorted(set(ORDER_FIELDS) - {"order_id", "updated_time"})
_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _CONTENT_FIELDS
)

VERSION_CONFLICTS = f"""
    SELECT order_id, updated_time, count(*) AS changes,
        count(DISTINCT row({', '.join(_CONTENT_FIELDS)})) AS images, max(change_id) AS winner_change_id,
        concat_ws(',', {_CONFLICTING_FIELD_EXPRS}) AS differing_fields
    FROM {VERSIONS} GROUP BY order_id, updated_time HAVING images > 1
"""

CATEGORY_MOVES = f"""
    WITH moves AS (
        SELECT *, lag(category) OVER {VERSION_WINDOW} AS from_category FROM {VERSIONS}
        QUALIFY row_number() OVER {VERSION_WINDOW} > 1 AND from_category IS DISTINCT FROM category
    )
    SELECT from_category, category AS to_category, count(*) AS moves,
        count(DISTINCT order_id) AS orders,
        min(updated_time) AS first_move, max(updated_time) AS last_move
    FROM moves GROUP BY from_category, category
"""

_BLANK_PREDICATES = {STRING: "trim({}, ' ') = ''", DOUBLE: "NOT isfinite({})"}
_FIELD_PROFILES = " UNION ALL ".join(f"""
    SELECT batch_id, '{field.name}' AS field_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(*) FILTER ({_BLANK_PREDICATES.get(field.dataType, 'false').format(field.name)}) AS blank_count,
        count(DISTINCT {field.name}) AS distinct_count
    FROM changes GROUP BY batch_id
    """ for field in ORDER)

BATCH_COLUMN_PROFILE = f"""
    WITH changes AS {DISTINCT_CHANGES}
    SELECT *, null_count / row_count AS null_share,
        lag(null_share) OVER (PARTITION BY field_name ORDER BY batch_id) AS previous_null_share
    FROM ({_FIELD_PROFILES})
"""

PRICE_OUTLIERS = f"""
    WITH priced AS (
        FROM {CURRENT_ORDERS} WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    ),
    usual AS (
        SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price,
            count(*) AS product_orders
        FROM priced GROUP BY product_id HAVING count(*) >= 5
    )
    SELECT order_id, product_id, price, usual_price, product_orders
    FROM priced JOIN usual USING (product_id)
    WHERE price > 8 * usual_price OR price < usual_price / 8
"""
