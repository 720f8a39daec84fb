"""Jobs that run the logged lookup requests against the order table.

They read the stored orders by default. Pass `table` to read an ingest job's catalog table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.text import literal
from freshet.operators import lookups
from freshet.operators.changes import IS_VERSION
from freshet.operators.skew import is_small
from freshet.operators.temporal import as_of_join_max
from freshet.sources.tables import read_changes, read_stored_orders, read_table


def _read_lookup_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lookups").where(
        f"lookup_kind = {literal(kind)}"
    )


def _read_orders(spark: SparkSession, data_dir: str, table: str | None) -> DataFrame:
    if table is None:
        return read_stored_orders(spark, data_dir)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def count_by_keys(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Count the stored rows whose order id is in a request's list."""
    requests = _read_lookup_requests(spark, data_dir, "count")
    return lookups.count_by_order_ids(requests, _read_orders(spark, data_dir, table))


def point_lookup(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Look up the stored status of each requested order. A missing order is not an error."""
    return lookups.lookup_order_status(
        _read_lookup_requests(spark, data_dir, "status"),
        _read_orders(spark, data_dir, table),
    )


def integrity_count(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Count the stored rows that match each request's order id and expected product name."""
    requests = _read_lookup_requests(spark, data_dir, "integrity")
    return lookups.count_matching(requests, _read_orders(spark, data_dir, table))


def top_k_recent(
    spark: SparkSession, data_dir: str, count: int = 2, table: str | None = None
) -> DataFrame:
    """Return the most recently updated stored orders, to verify event ordering."""
    recent_orders = lookups.get_most_recent_orders(
        _read_orders(spark, data_dir, table), count
    )
    return recent_orders.selectExpr("rank_no", "order_id", "category", "updated_time")


def status_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested order's actual status and known status as of the request time.

    A change is effective from its update time, and known from the later of its update time and
    arrival time.
    """
    requests = _read_lookup_requests(spark, data_dir, "status")
    changes = read_changes(spark, data_dir)
    request_count = requests.count()
    change_count = changes.count()
    versions = changes.where(IS_VERSION).selectExpr(
        "order_id", "arrival_time", "updated_time", "change_id", "order_status"
    )
    if is_small(spark, request_count):
        requested_hashes = F.broadcast(
            requests.selectExpr("xxhash64(order_id) AS wanted").distinct()
        )
        versions = versions.join(
            requested_hashes, F.expr("xxhash64(order_id) = wanted"), "left_semi"
        )
    version_expr = "struct(updated_time, change_id, order_status)"
    facts = versions.selectExpr(
        "order_id",
        f"""stack(2,
            updated_time, {version_expr}, NULL,
            greatest(updated_time, arrival_time), NULL, {version_expr}
        ) AS (moment, actual, known)""",
    )
    joined = as_of_join_max(
        requests.selectExpr("lookup_id", "order_id", "asked_time AS moment"),
        facts,
        key="order_id",
        question_id="lookup_id",
        at_most=2 * change_count + request_count,
    )
    return joined.selectExpr(
        "lookup_id",
        "actual.change_id AS true_change_id",
        "actual.order_status AS true_status",
        "known.change_id AS known_change_id",
        "known.order_status AS known_status",
    )
