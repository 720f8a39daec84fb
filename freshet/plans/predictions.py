"""Jobs that train models on historical orders and generate predictions for later orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.orders import AMOUNT, STATUS
from freshet.functions.text import trim_to_null
from freshet.models.forecast import forecast_counts
from freshet.models.outcomes import FEATURE_SLOTS, predict_outcome
from freshet.models.recommendations import recommend
from freshet.models.segments import with_segments
from freshet.models.text_classes import WORD_SLOTS, predict_class
from freshet.operators.changes import get_current_orders
from freshet.operators.grouping import summarize
from freshet.plans.lifecycle import REPORT_DAY
from freshet.runtime import materialize
from freshet.sources.tables import read_changes

TRAIN_BEFORE = date(2025, 4, 28)
DEMAND_START_DATE = date(2025, 3, 3)
DEMAND_END_DATE = date(2025, 5, 11)

_PLACEMENT_FEATURES = (
    "category",
    "product_id",
    "user_id",
    "price",
    "quantity",
    "order_date",
)


def _train_test_split(
    orders: DataFrame, train_before: date
) -> tuple[DataFrame, DataFrame]:
    """Split orders into a training set placed before `train_before` and a test set of the rest.

    The input is materialized so that the feed is read only once.
    """
    orders = materialize(orders)
    train_filter = f"order_date < DATE '{train_before}'"
    return orders.where(train_filter), orders.where(f"({train_filter}) IS NOT TRUE")


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    num_features: int = FEATURE_SLOTS,
) -> DataFrame:
    """Return predicted and actual delivery days for the completed orders in the test set."""
    delivered_orders = (
        get_current_orders(read_changes(spark, data_dir))
        .where(f"{STATUS} = 'completed'")
        .selectExpr(
            "order_id",
            *_PLACEMENT_FEATURES,
            "datediff(delivery_date, order_date) AS days",
        )
        .where("days BETWEEN 0 AND 60")
    )
    train_df, test_df = _train_test_split(delivered_orders, train_before)
    return predict_outcome(
        train_df, test_df, "days", "gaussian", num_features
    ).selectExpr(
        "order_id", "days AS lead_days", "greatest(prediction, 0D) AS predicted_days"
    )


def cancellation_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    num_features: int = FEATURE_SLOTS,
) -> DataFrame:
    """Return the cancellation risk and actual outcome for the closed orders in the test set."""
    closed_orders = (
        get_current_orders(read_changes(spark, data_dir))
        .where(
            f"order_date IS NOT NULL AND {STATUS} IN ('completed', 'returned', 'cancelled')"
        )
        .selectExpr(
            "order_id", *_PLACEMENT_FEATURES, f"{STATUS} = 'cancelled' AS cancelled"
        )
    )
    train_df, test_df = _train_test_split(closed_orders, train_before)
    return predict_outcome(
        train_df, test_df, "cancelled", "binomial", num_features
    ).selectExpr("order_id", "cancelled", "prediction AS risk")


def category_from_name(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    num_features: int = WORD_SLOTS,
) -> DataFrame:
    """Predict the category from the product name for held-out and uncategorized orders."""
    orders = materialize(
        get_current_orders(read_changes(spark, data_dir))
        .where(f"{trim_to_null('product_name')} IS NOT NULL")
        .selectExpr(
            "order_id",
            "product_name",
            "order_date",
            f"{trim_to_null('category')} AS known",
        )
    )
    train_filter = f"known IS NOT NULL AND order_date < DATE '{train_before}'"
    train_df = orders.where(train_filter)
    test_df = orders.where(f"({train_filter}) IS NOT TRUE")
    return predict_class(
        train_df, test_df, "product_name", "known", num_features
    ).selectExpr(
        "order_id", "known AS known_category", "prediction AS predicted_category"
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 5,
    as_of_date: date = REPORT_DAY,
) -> DataFrame:
    """Cluster users by order recency, frequency and monetary value (RFM)."""
    orders = get_current_orders(read_changes(spark, data_dir)).where(
        "user_id IS NOT NULL AND order_date IS NOT NULL"
    )
    user_metrics = summarize(
        orders,
        ["user_id"],
        "count(*) AS orders",
        f"sum(greatest({AMOUNT}, 0D)) AS spend",
        f"least(greatest(datediff(DATE '{as_of_date}', max(order_date)), 0), 365) AS recency_days",
    )
    feature_exprs = ["log1p(orders)", "log1p(least(spend, 1e308))", "recency_days"]
    return with_segments(user_metrics, feature_exprs, num_segments)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    count: int = 5,
) -> DataFrame:
    """Recommend products a user hasn't ordered yet, based on orders before `train_before`."""
    train_df = get_current_orders(read_changes(spark, data_dir)).where(
        f"user_id IS NOT NULL AND product_id IS NOT NULL AND order_date < DATE '{train_before}'"
    )
    return recommend(train_df, train_before, count)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = DEMAND_START_DATE,
    end_date: date = DEMAND_END_DATE,
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily order counts per category after `end_date`."""
    orders = get_current_orders(read_changes(spark, data_dir)).where(
        "category IS NOT NULL"
    )
    demand = materialize(
        summarize(orders, ["category", "order_date AS day"], "count(*) AS demand")
    )
    forecast = forecast_counts(demand, "category", start_date, end_date, horizon_days)
    return forecast.join(demand, ["category", "day"], "left").selectExpr(
        "category",
        "day AS forecast_date",
        "coalesce(demand, 0) AS actual_orders",
        "forecast AS forecast_orders",
    )
