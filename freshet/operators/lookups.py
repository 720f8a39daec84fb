"""Batched lookups against the order table, resolving any number of requests in one join.

Values are compared as columns and never interpolated into SQL, so quotes in IDs need no escaping.
Multiple requests may reference the same order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.operators.grouping import latest, summarize
from freshet.operators.skew import lookup_join

_NAMED_TABLE_LOOKUP_SQL = """
    WITH asked AS (
        SELECT lookup_id, lookup_kind, product_name, explode_outer(
            IF(lookup_kind = 'count', array_distinct(order_ids), array(order_id))) AS order_id
        FROM {requests} WHERE lookup_kind IN ('count', 'status', 'integrity')
    ),
    newest AS (
        SELECT order_id, updated_time FROM IDENTIFIER(:table)
        ORDER BY updated_time DESC, order_id LIMIT 2
    )
    SELECT lookup_kind, lookup_id AS request_no,
        count(held.order_id) FILTER (
            WHERE lookup_kind != 'integrity' OR held.product_name = asked.product_name
        ) AS order_count,
        max(IF(lookup_kind = 'status', order_status, NULL)) AS answer
    FROM asked LEFT JOIN IDENTIFIER(:table) AS held ON held.order_id = asked.order_id
    GROUP BY lookup_kind, lookup_id
    UNION ALL
    SELECT 'recent', row_number() OVER (ORDER BY updated_time DESC, order_id), 1, order_id
    FROM newest
"""


def _join_requests(
    requests: DataFrame, lookup: DataFrame, keys: list[str], at_most: int
) -> DataFrame:
    return lookup_join(
        requests, lookup, keys, "left", spread_by=["lookup_id"], at_most=at_most
    )


def count_by_order_ids(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `order_count` per request: the number of rows whose ID is in its `order_ids`."""
    request_keys = requests.selectExpr(
        "lookup_id", "explode_outer(array_distinct(order_ids)) AS order_id"
    )
    order_counts = summarize(orders, ["order_id"], "count(*) AS held")
    return summarize(
        _join_requests(request_keys, order_counts, ["order_id"], request_keys.count()),
        ["lookup_id"],
        "coalesce(sum(held), 0) AS order_count",
    )


def lookup_order_status(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a `found` flag and the order's latest `order_status` for each request."""
    latest_orders = latest(orders, ["order_id"], ["updated_time", "category"])
    statuses = latest_orders.selectExpr("order_id", "order_status", "true AS found")
    request_keys = requests.selectExpr("lookup_id", "order_id")
    return _join_requests(
        request_keys, statuses, ["order_id"], request_keys.count()
    ).selectExpr("lookup_id", "order_id", "found IS NOT NULL AS found", "order_status")


def count_matching(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the rows matching each request on order ID and product name, and on order ID alone."""
    join_keys = ["order_id", "product_name"]
    product_counts = summarize(orders, join_keys, "count(*) AS order_count")
    id_counts = summarize(orders, ["order_id"], "count(*) AS id_count")
    request_keys = requests.selectExpr("lookup_id", *join_keys)
    request_count = request_keys.count()
    return _join_requests(
        _join_requests(request_keys, product_counts, join_keys, request_count),
        id_counts,
        ["order_id"],
        request_count,
    ).selectExpr(
        "lookup_id",
        "coalesce(order_count, 0) AS order_count",
        "coalesce(id_count, 0) AS id_count",
    )


def get_most_recent_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recently updated rows, ranked in `rank_no`, without a full sort."""
    sort_order = [
        F.desc_nulls_last("updated_time"),
        *map(F.asc_nulls_last, ("order_id", "category")),
    ]
    recent_orders = orders.orderBy(sort_order).limit(limit)
    return recent_orders.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("rank_no"), "*"
    )


def run_lookups(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Resolve requests of every kind in a single join. `orders` must have one row per order.

    `order_count` counts the matching orders; `order_status` is set for status requests.
    """
    ids_expr = "IF(lookup_kind = 'count', array_distinct(order_ids), array(order_id))"
    request_keys = requests.selectExpr(
        "lookup_id",
        "lookup_kind",
        "product_name AS expected",
        f"explode_outer({ids_expr}) AS order_id",
    )
    order_lookup = orders.selectExpr(
        "order_id", "order_status", "product_name", "true AS found"
    )
    name_matches = "(lookup_kind != 'integrity' OR product_name = expected)"
    return summarize(
        _join_requests(request_keys, order_lookup, ["order_id"], request_keys.count()),
        ["lookup_id", "lookup_kind"],
        f"count_if(found AND {name_matches}) AS order_count",
        "max(IF(lookup_kind = 'status', order_status, NULL)) AS order_status",
    )


def run_lookups_sql(requests: DataFrame, table_name: str) -> DataFrame:
    """Run count, status and integrity lookups on a catalog table and fetch its two latest orders.

    The table must have one row per order. `request_no` is the request ID, or a recent order's rank.
    """
    requests.sparkSession.catalog.refreshTable(table_name)
    return requests.sparkSession.sql(
        _NAMED_TABLE_LOOKUP_SQL, {"table": table_name}, requests=requests
    )
