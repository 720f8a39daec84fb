"""Reports on how orders move through their statuses from placement to delivery."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.orders import IS_OPEN, STATUS
from freshet.functions.time import seconds_between, utc_date
from freshet.operators.changes import (
    CHANGE_PRECEDENCE,
    IS_VERSION,
    merge_orders,
    build_order_timelines,
)
from freshet.operators.grouping import latest, summarize
from freshet.operators.markov import absorption_probabilities
from freshet.operators.quantiles import exact_quantiles
from freshet.operators.sequences import Sequences, previous_non_null
from freshet.operators.temporal import build_validity_periods
from freshet.runtime import resolve_work_dir
from freshet.sinks.table import save
from freshet.sources.tables import read_changes, read_stored_orders

FIRST_BACKLOG_DAY = date(2025, 3, 3)
LAST_BACKLOG_DAY = date(2025, 5, 25)
REPORT_DAY = date(2025, 5, 26)


def order_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 `history` table, tracking status, category, price and quantity."""
    tracked_cols = ["order_status", "category", "price", "quantity"]
    versions = build_order_timelines(read_changes(spark, data_dir), tracked_cols)
    periods_df = build_validity_periods(versions, tracked_cols, time="updated_time")
    return save(periods_df, resolve_work_dir(spark, work_dir) / "history")


def _build_status_timelines(
    spark: SparkSession, data_dir: str, *columns: str
) -> Sequences:
    changes_df = read_changes(spark, data_dir)
    return build_order_timelines(
        changes_df, [f"{STATUS} AS status", *columns], where=f"{STATUS} != ''"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status transitions and the time spent in the preceding status."""
    transitions_df = (
        _build_status_timelines(spark, data_dir)
        .annotate(from_status=previous_non_null("status"))
        .where("NOT (from_status <=> status)")
        .annotate(entered=previous_non_null("updated_time"))
        .where("from_status IS NOT NULL")
        .rows()
    )
    duration_expr = seconds_between("entered", "updated_time")
    total_exits_expr = "sum(transitions) OVER (PARTITION BY from_status)"
    return summarize(
        transitions_df,
        ["from_status", "status AS to_status"],
        "count(*) AS transitions",
        "count(DISTINCT order_id) AS orders",
        f"avg({duration_expr}) AS mean_seconds",
        f"max({duration_expr}) AS max_seconds",
    ).selectExpr("*", f"transitions / {total_exits_expr} AS exit_share")


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an order eventually completes, per category and status."""
    transitions_df = (
        _build_status_timelines(spark, data_dir, "category")
        .annotate(before=previous_non_null("struct(status, category)"))
        .where("before.status != status")
        .rows()
    )
    counts_df = summarize(
        transitions_df,
        [
            "before.category AS category",
            "before.status AS state",
            "status AS next_state",
        ],
        "count(*) AS transitions",
    )
    probabilities_df = absorption_probabilities(
        counts_df, "category", success="completed", failures=["cancelled"]
    )
    return probabilities_df.toDF(
        "category", "status", "transitions", "completion_chance"
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_BACKLOG_DAY,
    last_day: date = LAST_BACKLOG_DAY,
) -> DataFrame:
    """Reconstruct how many orders were open in each category at the end of each day.

    An order contributes a delta only on the days it enters and leaves a backlog. The days in
    between are filled in from a running total per category.
    """
    versions_df = read_changes(spark, data_dir).where(IS_VERSION)
    dated_df = versions_df.selectExpr(
        "order_id",
        *CHANGE_PRECEDENCE,
        "category",
        f"greatest({utc_date('updated_time')}, DATE '{first_day}') AS day",
        f"{IS_OPEN} AS is_open",
        "CAST(coalesce(quantity, 0) AS BIGINT) AS units",
    ).where(f"day <= DATE '{last_day}'")

    # Deduplicate to one row per order and day, so the windows are bounded by the number of days.
    exclusive_end = f"date_add(DATE '{last_day}', 1)"
    daily_states_df = latest(
        dated_df, ["order_id", "day"], CHANGE_PRECEDENCE
    ).selectExpr(
        "*",
        f"lead(day, 1, {exclusive_end}) OVER (PARTITION BY order_id ORDER BY day) AS until",
    )
    deltas_df = daily_states_df.where("is_open").selectExpr(
        "category",
        "stack(2, day, 1L, units, until, -1L, -units) AS (day, orders, units)",
    )
    category_window = "OVER (PARTITION BY category ORDER BY day)"
    running_totals_df = summarize(
        deltas_df, ["category", "day"], "sum(orders) AS orders", "sum(units) AS units"
    ).selectExpr(
        "category",
        "day",
        f"lead(day) {category_window} AS until",
        f"sum(orders) {category_window} AS open_orders",
        f"sum(units) {category_window} AS open_units",
    )
    return running_totals_df.where("open_orders > 0").selectExpr(
        "explode(sequence(day, date_sub(until, 1))) AS backlog_date",
        "category",
        "open_orders",
        "open_units",
    )


def overdue_orders(
    spark: SparkSession, data_dir: str, as_of_date: date = REPORT_DAY
) -> DataFrame:
    """List open orders past their delivery date, from the stored table and unmerged changes."""
    latest_df = merge_orders(
        read_stored_orders(spark, data_dir), read_changes(spark, data_dir)
    )
    return latest_df.where(
        f"{IS_OPEN} AND delivery_date < DATE '{as_of_date}'"
    ).selectExpr(
        "order_id",
        "user_id",
        "category",
        f"{STATUS} AS status",
        "delivery_date",
        f"datediff(DATE '{as_of_date}', delivery_date) AS days_overdue",
        "IF(change_id IS NULL, 'stored', 'change') AS origin",
    )


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time in days per category, and count deliveries later than first planned."""
    changes_df = read_changes(spark, data_dir)
    sort_key = f"struct({', '.join(CHANGE_PRECEDENCE)})"
    orders_df = summarize(
        changes_df.where(IS_VERSION),
        ["order_id"],
        f"max_by(struct(order_status, category, order_date, delivery_date), {sort_key}) AS last",
        f"min_by(delivery_date, {sort_key}) FILTER (WHERE delivery_date IS NOT NULL) AS planned",
    ).selectExpr("last.*", "planned")
    lead_times_df = summarize(
        orders_df.where(f"{STATUS} = 'completed' AND delivery_date >= order_date"),
        ["category", "datediff(delivery_date, order_date) AS days"],
        "count(*) AS weight",
        "count_if(delivery_date > planned) AS missed",
    )
    return exact_quantiles(
        lead_times_df,
        ["category"],
        "days",
        {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)},
        "sum(weight) AS orders",
        "sum(double(weight) * days) / sum(weight) AS mean_days",
        "sum(missed) AS missed_plan",
        at_most=changes_df.count(),
    ).selectExpr(
        "category", "orders", "mean_days", "median_days", "p90_days", "missed_plan"
    )
