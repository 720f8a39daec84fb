"""Data quality reports on the change feed and its effect on the target table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from freshet.functions.numbers import is_finite
from freshet.functions.orders import HAS_VALID_PRICE
from freshet.operators.changes import (
    IS_VERSION,
    get_current_orders,
    get_latest_per_batch,
    build_order_timelines,
)
from freshet.operators.grouping import summarize
from freshet.operators.quantiles import exact_quantiles
from freshet.operators.sequences import Sequences, max_before, previous_non_null
from freshet.operators.skew import lookup_join, checkpoint_if_large
from freshet.runtime import materialize
from freshet.schemas import DOUBLE, ORDER, ORDER_FIELDS, STRING, TIMESTAMP
from freshet.sources.tables import read_changes


def overwrite_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that partition overwrites would lose, leave stale or duplicate.

    Each category partition retains only the last batch written to it, so the report can be
    computed without building the table.
    """
    changes = read_changes(spark, data_dir)
    change_count = changes.count()
    columns = ["batch_id", "order_id", "updated_time", "change_id", "category"]
    deduped = checkpoint_if_large(
        get_latest_per_batch(changes).selectExpr(*columns), change_count
    )
    last_batches = summarize(deduped, ["category"], "max(batch_id) AS last_batch")
    flagged = lookup_join(
        deduped,
        last_batches,
        ["category"],
        spread_by=["change_id"],
        at_most=change_count,
        match_nulls=True,
    ).selectExpr("*", "batch_id = last_batch AS held")
    orders = summarize(
        flagged.where("order_id IS NOT NULL"),
        ["order_id"],
        "count_if(held) AS rows_held",
        "max(struct(updated_time, change_id, category, held)) AS newest",
    )
    problem_expr = "IF(rows_held = 0, 'lost', IF(newest.held, 'duplicated', 'stale'))"
    return orders.where("NOT (rows_held = 1 AND newest.held)").selectExpr(
        "order_id",
        f"{problem_expr} AS problem",
        "rows_held",
        "newest.change_id",
        "newest.category",
    )


def stale_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first-seen, newer, duplicate and out-of-order changes in each batch."""
    changes = read_changes(spark, data_dir)
    arrival_sequences = Sequences.of_distinct(
        changes.selectExpr("order_id", "batch_id", "change_id", "updated_time"),
        ["order_id"],
        ["batch_id", "change_id"],
        at_most=changes.count(),
    )
    batch_stats = summarize(
        arrival_sequences.annotate(newest=max_before("updated_time")).rows(),
        ["batch_id"],
        "count(*) AS changes",
        f"count_if(NOT {IS_VERSION}) AS unusable",
        f"count_if({IS_VERSION} AND newest IS NULL) AS first_seen",
        f"count_if({IS_VERSION} AND updated_time > newest) AS newer",
        f"count_if({IS_VERSION} AND updated_time = newest) AS same_time",
        f"count_if({IS_VERSION} AND updated_time < newest) AS stale",
    )
    input_counts = summarize(changes, ["batch_id"], "count(*) AS input_rows")
    return input_counts.join(batch_stats, "batch_id").selectExpr(
        "batch_id",
        "input_rows",
        "input_rows - changes AS replayed",
        *batch_stats.columns[2:],
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions of an order that share an update time but differ in content.

    Conflicts are rare, so they are first detected by content hash. Only the conflicting rows are
    then shuffled in full and compared field by field.
    """
    key_columns = ["order_id", "updated_time"]
    content_columns = sorted(set(ORDER_FIELDS) - set(key_columns))
    changes = read_changes(spark, data_dir)
    hash_expr = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in content_columns)})"
    )
    versions = changes.where(IS_VERSION).selectExpr("*", f"{hash_expr} AS digest")
    hash_comparison = summarize(
        versions, key_columns, "min(digest) != max(digest) AS differs"
    )
    conflict_keys = materialize(hash_comparison.where("differs"))
    conflict_rows = lookup_join(
        versions,
        conflict_keys,
        key_columns,
        "left_semi",
        spread_by=["change_id"],
        at_most=changes.count(),
        lookup_at_most=conflict_keys.count(),
    )
    row_images = summarize(
        conflict_rows,
        [*key_columns, *content_columns],
        "count(DISTINCT change_id) AS changes",
        "max(change_id) AS change_id",
    )
    diff_exprs = (
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in content_columns
    )
    return summarize(
        row_images,
        key_columns,
        "sum(changes) AS changes",
        "count(*) AS images",
        "max(change_id) AS winner_change_id",
        f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_fields",
    ).where("images > 1")


def category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order moves between categories, which determine the partitions an upsert rewrites."""
    versions = build_order_timelines(read_changes(spark, data_dir), ["category"])
    moves = versions.annotate(before=previous_non_null("struct(category)")).where(
        "before IS NOT NULL AND NOT (before.category <=> category)"
    )
    return summarize(
        moves.rows(),
        ["before.category AS from_category", "category AS to_category"],
        "count(*) AS moves",
        "count(DISTINCT order_id) AS orders",
        "min(updated_time) AS first_move",
        "max(updated_time) AS last_move",
    )


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's null, blank and distinct values per batch, to detect a faulty producer."""
    changes = read_changes(spark, data_dir).drop("arrival_time").distinct()
    unpivot_expr = f"stack({len(ORDER)}, {', '.join(map(_field_profile_expr, ORDER))})"
    value_counts = summarize(
        changes.selectExpr("batch_id", f"{unpivot_expr} AS (field_name, text, blank)"),
        ["batch_id", "field_name", "text", "blank"],
        "count(*) AS weight",
    )
    return summarize(
        value_counts,
        ["batch_id", "field_name"],
        "sum(weight) AS row_count",
        "sum(IF(text IS NULL, weight, 0)) AS null_count",
        "sum(IF(blank, weight, 0)) AS blank_count",
        "count(text) AS distinct_count",
    ).selectExpr(
        "*",
        "null_count / row_count AS null_share",
        "lag(null_count / row_count) OVER (PARTITION BY field_name ORDER BY batch_id)"
        " AS previous_null_share",
    )


def _field_profile_expr(field: StructField) -> str:
    """Build the `stack` arguments for a field: its name, its value as a string and a blank flag.

    Distinct values always map to distinct strings.
    """
    name = field.name
    value_expr = f"unix_micros({name})" if field.dataType == TIMESTAMP else name
    blank_predicates = {STRING: f"trim({name}) = ''", DOUBLE: f"NOT {is_finite(name)}"}
    return f"'{name}', CAST({value_expr} AS STRING), {blank_predicates.get(field.dataType, 'false')}"


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 8.0, min_orders: int = 5
) -> DataFrame:
    """Find current orders priced more than `factor` times above or below their product's median."""
    changes = read_changes(spark, data_dir)
    change_count = changes.count()
    orders = get_current_orders(changes).where(
        f"product_id IS NOT NULL AND {HAS_VALID_PRICE}"
    )
    prices = checkpoint_if_large(
        orders.selectExpr("order_id", "product_id", "price"), change_count
    )
    medians = exact_quantiles(
        summarize(prices, ["product_id", "price"], "count(*) AS weight"),
        ["product_id"],
        "price",
        {"usual_price": Fraction(1, 2)},
        "sum(weight) AS product_orders",
        at_most=change_count,
    ).where(f"product_orders >= {min_orders}")
    return (
        lookup_join(
            prices,
            medians,
            ["product_id"],
            spread_by=["order_id"],
            at_most=change_count,
        )
        .where(f"price > {factor}D * usual_price OR price < usual_price / {factor}D")
        .selectExpr("order_id", "product_id", "price", "usual_price", "product_orders")
    )
