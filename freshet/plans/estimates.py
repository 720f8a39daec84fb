"""Jobs that trade a known error for bounded memory: sketches and samples of the change feed."""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.numbers import in_hash_sample
from freshet.functions.time import seconds_between, utc_date, week_start
from freshet.operators import sketches
from freshet.operators.grouping import summarize
from freshet.runtime import resolve_work_dir
from freshet.schemas import ORDER_FIELDS
from freshet.sinks.table import save
from freshet.sources.tables import read_changes, read_stored_orders

# A percentile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers and orders per category and week, and over all weeks.

    Both come from the weekly sketches in the `sketches` table. Totals have a null `week_start`.
    """
    value_exprs = {"buyers": "user_id", "orders": "order_id"}
    weekly_sketches_df = sketches.build_hll_sketches(
        read_changes(spark, data_dir).where("updated_time IS NOT NULL"),
        ["category", f"{week_start(utc_date('updated_time'))} AS week_start"],
        value_exprs,
    )
    rollup_df = save(
        weekly_sketches_df, resolve_work_dir(spark, work_dir) / "sketches"
    ).selectExpr(
        "category", "explode(array(week_start, NULL)) AS week_start", *value_exprs
    )
    return sketches.estimate_distinct(
        rollup_df, ["category", "week_start"], list(value_exprs)
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of change arrival delay, to help choose the allowed lateness."""
    delay_expr = seconds_between("updated_time", "arrival_time")
    return summarize(
        read_changes(spark, data_dir).where("updated_time IS NOT NULL"),
        [f"{utc_date('arrival_time')} AS arrival_date"],
        "count(*) AS deliveries",
        f"percentile_approx({delay_expr}, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS marks",
        f"max({delay_expr}) AS max_seconds",
    ).selectExpr(
        "arrival_date",
        "deliveries",
        "marks[0] AS p50_seconds",
        "marks[1] AS p95_seconds",
        "marks[2] AS p99_seconds",
        "max_seconds",
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find the orders, buyers and products that each make up at least `min_support` of the feed."""
    key_cols = ["order_id", "user_id", "product_id"]
    return sketches.find_heavy_hitters(
        read_changes(spark, data_dir), key_cols, min_support
    )


def approx_key_presence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Distinguish definite inserts from possible updates with a Bloom filter of stored order IDs."""
    bloom_df = sketches.build_bloom_filter(
        read_stored_orders(spark, data_dir), "order_id"
    )
    saved_bloom_df = save(bloom_df, resolve_work_dir(spark, work_dir) / "key_summary")
    changes_df = read_changes(spark, data_dir)
    return sketches.might_contain(
        saved_bloom_df, changes_df, "order_id", "maybe_stored"
    )


def order_history_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Deterministically sample a `fraction` of the orders, each with its full change history."""
    sample_filter = (
        f"order_id IS NOT NULL AND {in_hash_sample(['order_id'], fraction, seed)}"
    )
    changes_df = read_changes(spark, data_dir).where(sample_filter)
    return changes_df.selectExpr("change_id", "batch_id", *ORDER_FIELDS).distinct()
