"""Sales reports by category, day, product and buyer."""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.orders import AMOUNT, IS_VOID, STATUS
from freshet.functions.time import week_start
from freshet.operators.changes import get_current_orders
from freshet.operators.grouping import summarize, top_per_key
from freshet.operators.skew import null_safe_join
from freshet.runtime import resolve_work_dir
from freshet.sinks.table import save
from freshet.sources.tables import read_changes, read_stored_orders


def category_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the `category_summary` table: orders, buyers, units and revenue, with a total row."""
    expanded_orders = read_stored_orders(spark, data_dir).selectExpr(
        "* EXCEPT (category)",
        "true AS is_row",
        "stack(2, false, category, true, NULL) AS (is_total, category)",
    )
    # A placeholder row ensures a grand total for empty input, where a rollup would omit it.
    placeholder = spark.range(1, numPartitions=1).selectExpr("true AS is_total")
    summary = summarize(
        expanded_orders.unionByName(placeholder, allowMissingColumns=True),
        ["is_total", "category"],
        "count(is_row) AS row_count",
        "count(DISTINCT order_id) AS orders",
        "count(DISTINCT user_id) AS buyers",
        "coalesce(sum(quantity), 0) AS units",
        f"coalesce(sum({AMOUNT}), 0D) AS revenue",
        "max(updated_time) AS last_update",
    )
    return save(summary, resolve_work_dir(spark, work_dir) / "category_summary")


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue per category and order date, with a trailing seven-day total."""
    sales = get_current_orders(read_changes(spark, data_dir)).where(
        f"order_date IS NOT NULL AND NOT {IS_VOID}"
    )
    daily_totals = summarize(
        sales,
        ["category", "order_date"],
        "count(*) AS orders",
        f"coalesce(sum({AMOUNT}), 0D) AS revenue",
    )
    window_7d = "PARTITION BY category ORDER BY unix_date(order_date) RANGE 6 PRECEDING"
    return daily_totals.selectExpr(
        "*", f"sum(revenue) OVER ({window_7d}) AS revenue_7d"
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank each category's best-selling products by units, with their share of its units."""
    sales = get_current_orders(read_changes(spark, data_dir)).where(
        f"product_id IS NOT NULL AND quantity >= 1 AND NOT {IS_VOID}"
    )
    product_totals = summarize(
        sales,
        ["category", "product_id"],
        "sum(quantity) AS units",
        "count(*) AS orders",
    )
    top_products = top_per_key(
        product_totals, ["category"], ["units DESC", "product_id"], count
    )
    category_totals = summarize(sales, ["category"], "sum(quantity) AS all_units")
    return null_safe_join(top_products, category_totals, ["category"]).selectExpr(
        "category",
        "rank_no",
        "product_id",
        "units",
        "orders",
        "units / all_units AS unit_share",
    )


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer's current orders: count, cancellations, spend, dates, top category."""
    by_category = summarize(
        get_current_orders(read_changes(spark, data_dir)).where("user_id IS NOT NULL"),
        ["user_id", "category"],
        "count(*) AS placed",
        f"count_if({STATUS} = 'cancelled') AS cancelled",
        f"sum(IF({IS_VOID}, NULL, {AMOUNT})) AS spend",
        "min(order_date) AS first_order",
        "max(order_date) AS last_order",
    )
    top_category = "min_by(category, struct(-placed, category)) FILTER (WHERE category IS NOT NULL)"
    return summarize(
        by_category,
        ["user_id"],
        "sum(placed) AS orders",
        "sum(cancelled) AS cancelled",
        "coalesce(sum(spend), 0D) AS spend",
        "min(first_order) AS first_order",
        "max(last_order) AS last_order",
        f"{top_category} AS top_category",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for buyer cohorts, grouped by the week of their first order."""
    orders = get_current_orders(read_changes(spark, data_dir)).where(
        "user_id IS NOT NULL AND order_date IS NOT NULL"
    )
    # The collected set is bounded by the number of calendar weeks, regardless of order volume.
    buyer_weeks = summarize(
        orders, ["user_id"], f"collect_set({week_start('order_date')}) AS weeks"
    )
    cohort_activity = summarize(
        buyer_weeks.selectExpr("array_min(weeks) AS cohort_week", "weeks").selectExpr(
            "cohort_week", "explode(weeks) AS week"
        ),
        [
            "cohort_week",
            "CAST(datediff(week, cohort_week) DIV 7 AS INT) AS weeks_later",
        ],
        "count(*) AS active_users",
    )
    return cohort_activity.selectExpr(
        "*", "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_users"
    ).selectExpr("*", "active_users / cohort_users AS retention")
