"""Tests for the ML models, including their accuracy on holdout orders."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from freshet.models.forecast import forecast_counts
from freshet.models.outcomes import predict_outcome
from freshet.models.recommendations import PRIOR_PURCHASES, recommend
from freshet.plans import predictions
from freshet.plans.shared_sql import CURRENT_ORDERS, STATUS
from freshet.schemas import DOUBLE, ORDER, build_schema
from tests.compare import assert_matches_sql, collect_rows, run_duckdb_query
from tests.feeds import frame

IS_HOLDOUT = "order_date >= DATE '2025-04-28'"

DELIVERED_ORDERS = f"""(
    SELECT *, CAST(delivery_date - order_date AS INTEGER) AS lead_days FROM {CURRENT_ORDERS}
    WHERE {STATUS} = 'completed' AND lead_days BETWEEN 0 AND 60
)"""

PURCHASES = f"""
    SELECT DISTINCT user_id, product_id, {IS_HOLDOUT} AS is_later FROM {CURRENT_ORDERS}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
"""


def get_column_array(rows, column):
    return np.array([row[column] for row in rows])


def baskets(purchases, is_holdout):
    products_by_user = defaultdict(set)
    for row in purchases:
        if row["is_later"] == is_holdout:
            products_by_user[row["user_id"]].add(row["product_id"])
    return products_by_user


def group_recommendations(recommendations_df):
    recs_by_user = defaultdict(list)
    for row in collect_rows(recommendations_df.orderBy("rank_no")):
        recs_by_user[row["user_id"]].append(row["product_id"])
        assert row["rank_no"] == len(recs_by_user[row["user_id"]])
    return recs_by_user


def test_delivery_days_model_beats_mean_baseline(spark, shop_dir):
    rows = collect_rows(predictions.delivery_days_model(spark, shop_dir))
    [baseline] = run_duckdb_query(
        shop_dir,
        f"SELECT avg(lead_days) AS days FROM {DELIVERED_ORDERS} WHERE NOT {IS_HOLDOUT}",
    )
    actual = get_column_array(rows, "lead_days")
    mae = np.abs(get_column_array(rows, "predicted_days") - actual).mean()
    assert mae <= 0.5 * np.abs(baseline["days"] - actual).mean()


def test_delivery_days_model_handles_edge_case_orders(spark, odd_dir):
    result_df = predictions.delivery_days_model(spark, odd_dir)
    holdout_sql = (
        f"SELECT order_id, lead_days FROM {DELIVERED_ORDERS} WHERE {IS_HOLDOUT}"
    )
    assert_matches_sql(result_df.drop("predicted_days"), odd_dir, holdout_sql)
    assert all(0 <= row["predicted_days"] < math.inf for row in collect_rows(result_df))


def test_cancellation_model_meets_auc_threshold(spark, large_shop_dir):
    rows = collect_rows(predictions.cancellation_model(spark, large_shop_dir))
    risk = get_column_array(rows, "risk")
    cancelled = get_column_array(rows, "cancelled")
    area_under_curve = (risk[cancelled][:, None] > risk[~cancelled]).mean()
    assert area_under_curve >= 0.7


def test_cancellation_model_handles_edge_case_orders(spark, odd_dir):
    result_df = predictions.cancellation_model(spark, odd_dir)
    assert_matches_sql(
        result_df.drop("risk"),
        odd_dir,
        f"""SELECT order_id, {STATUS} = 'cancelled' AS cancelled FROM {CURRENT_ORDERS}
        WHERE {IS_HOLDOUT} AND {STATUS} IN ('completed', 'returned', 'cancelled')""",
    )
    assert all(0 <= row["risk"] <= 1 for row in collect_rows(result_df))


@pytest.mark.parametrize(
    "labels", [[], [1.0], [0.0, 0.0, 0.0], [0.0, 1.0], [0.0, 1.0] * 20]
)
def test_outcome_model_handles_small_or_separable_training_sets(spark, labels):
    rows = [{"category": str(label), "outcome": label} for label in labels]
    train_df = frame(spark, rows, build_schema(ORDER, outcome=DOUBLE))
    test_df = frame(spark, [{"category": "new"}], ORDER)
    [row] = predict_outcome(train_df, test_df, "outcome", "binomial").collect()
    assert 0 <= row.prediction <= 1


@pytest.mark.parametrize("family", ["binomial", "gaussian"])
def test_outcome_model_learns_rare_products_among_frequent_ones(spark, family):
    products = [{"product_id": f"P{n}", "outcome": float(n % 2)} for n in range(1000)]
    train_df = frame(
        spark,
        products[:400] * 50 + products[400:] * 5,
        build_schema(ORDER, outcome=DOUBLE),
    )
    rare_df = frame(spark, products[400:], build_schema(ORDER, outcome=DOUBLE))
    rows = collect_rows(predict_outcome(train_df, rare_df, "outcome", family))
    assert (
        np.abs(get_column_array(rows, "prediction") - get_column_array(rows, "outcome"))
        < 0.45
    ).mean() > 0.98


def test_category_classifier_meets_accuracy_threshold(spark, shop_dir):
    rows = collect_rows(predictions.category_from_name(spark, shop_dir).dropna())
    assert (
        get_column_array(rows, "known_category")
        == get_column_array(rows, "predicted_category")
    ).mean() >= 0.9


def test_predicted_categories_are_training_labels_and_depend_only_on_name(
    spark, odd_dir
):
    named_orders = run_duckdb_query(
        odd_dir,
        f"""SELECT order_id, product_name, nullif(trim(category, ' '), '') AS known,
            coalesce(known IS NOT NULL AND NOT {IS_HOLDOUT}, false) AS teaches
        FROM {CURRENT_ORDERS} WHERE trim(product_name, ' ') != ''""",
    )
    name_by_order = {
        row["order_id"]: row["product_name"]
        for row in named_orders
        if not row["teaches"]
    }
    rows = collect_rows(predictions.category_from_name(spark, odd_dir))
    assert sorted(row["order_id"] for row in rows) == sorted(name_by_order)
    name_category_pairs = {
        (name_by_order[row["order_id"]], row["predicted_category"]) for row in rows
    }
    assert len(name_category_pairs) == len(set(name_by_order.values()))
    assert {category for _, category in name_category_pairs} <= {
        r["known"] for r in named_orders if r["teaches"]
    }


def test_user_segments_form_compact_non_empty_clusters(spark, shop_dir):
    rows = collect_rows(predictions.user_segments(spark, shop_dir))
    log_features = [
        np.log1p(get_column_array(rows, column)) for column in ("orders", "spend")
    ]
    features = np.column_stack([*log_features, get_column_array(rows, "recency_days")])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = get_column_array(rows, "segment")
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_segment_features_match_sql_for_edge_case_users(spark, odd_dir):
    assert_matches_sql(
        predictions.user_segments(spark, odd_dir)
        .where("segment BETWEEN 0 AND 4")
        .drop("segment"),
        odd_dir,
        f"""SELECT user_id, count(*) AS orders,
            coalesce(sum(price * quantity)
                FILTER (isfinite(price * quantity) AND price * quantity > 0), 0) AS spend,
            CAST(least(greatest(DATE '2025-05-26' - max(order_date), 0), 365) AS INTEGER)
                AS recency_days
        FROM {CURRENT_ORDERS} WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )


def test_recommendations_beat_popularity_baseline(spark, large_shop_dir):
    purchases = run_duckdb_query(large_shop_dir, PURCHASES)
    train_baskets = baskets(purchases, False)
    holdout_baskets = baskets(purchases, True)
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_user = group_recommendations(
        predictions.product_recommendations(spark, large_shop_dir)
    )
    hits = baseline_hits = 0
    for user in train_baskets.keys() & holdout_baskets.keys():
        hits += not holdout_baskets[user].isdisjoint(recs_by_user[user])
        best_sellers = [
            product
            for product in popular_products
            if product not in train_baskets[user]
        ][:5]
        baseline_hits += not holdout_baskets[user].isdisjoint(best_sellers)
    assert hits > 1.2 * baseline_hits


def test_recommends_up_to_five_unpurchased_products_per_user(spark, data_dir):
    train_baskets = baskets(run_duckdb_query(data_dir, PURCHASES), False)
    catalogue = set().union(*train_baskets.values())
    recs_by_user = group_recommendations(
        predictions.product_recommendations(spark, data_dir)
    )
    assert recs_by_user.keys() <= train_baskets.keys()
    for user, basket in train_baskets.items():
        assert set(recs_by_user[user]) <= catalogue - basket
        assert (
            len(recs_by_user[user])
            == len(set(recs_by_user[user]))
            == min(5, len(catalogue - basket))
        )


def test_recommendations_match_brute_force_scoring(spark, split_hot_keys):
    rng = np.random.default_rng(3)
    purchases = {
        (f"U{rng.integers(40)}", min(rng.geometric(0.1), 29)) for _ in range(300)
    }
    purchases |= {("SHARED", product) for product in range(1, 27)}
    today = date(2025, 1, 1)
    rows = [
        (user, f"P{product:02}", f"c{product % 4}", today)
        for user, product in purchases
    ]
    schema = "user_id string, product_id string, category string, order_date date"
    recs_by_user = group_recommendations(
        recommend(frame(spark, rows, schema), today, 5)
    )

    buyer_counts = Counter(product for _, product in purchases)
    category_counts = Counter(product % 4 for _, product in purchases)
    for user in {user for user, _ in purchases}:
        user_products = {product for buyer, product in purchases if buyer == user}
        user_category_counts = Counter(product % 4 for product in user_products)
        scores = {
            f"P{p:02}": n
            * (
                user_category_counts[p % 4] / category_counts[p % 4]
                + PRIOR_PURCHASES / len(purchases)
            )
            for p, n in buyer_counts.items()
            if p not in user_products
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [scores[product] for product in recs_by_user[user]] == pytest.approx(
            top_scores
        )


def test_forecast_beats_seasonal_naive_baseline(spark, large_shop_dir):
    daily_counts_sql = (
        f"SELECT category, order_date, count(*) AS n FROM {CURRENT_ORDERS} GROUP BY ALL"
    )
    daily_counts = run_duckdb_query(large_shop_dir, daily_counts_sql)
    demand = Counter(
        {(row["category"], row["order_date"]): row["n"] for row in daily_counts}
    )
    start_date = predictions.DEMAND_START_DATE
    end_date = predictions.DEMAND_END_DATE
    categories = {
        category for category, day in demand if day and start_date <= day <= end_date
    } - {None}
    rows = collect_rows(predictions.category_demand_forecast(spark, large_shop_dir))
    assert len(rows) == 14 * len(categories)
    forecast_error = baseline_error = 0
    for row in rows:
        category, day = row["category"], row["forecast_date"]
        assert row["actual_orders"] == demand[category, day]
        same_weekday = day - timedelta(weeks=math.ceil((day - end_date).days / 7))
        forecast_error += abs(row["forecast_orders"] - row["actual_orders"])
        baseline_error += abs(demand[category, same_weekday] - row["actual_orders"])
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_handles_weekly_seasonality_and_ended_series_without_leakage(spark):
    days = [date(2025, 3, 3) + timedelta(days=n) for n in range(35)]
    rows = [("steady", day, 60 if day.weekday() == 5 else 10) for day in days[:28]]
    rows += [("ended", day, demand) for _, day, demand in rows[:21]]
    rows += [("steady", days[30], 9999), ("new", days[30], 5)]
    history_df = frame(spark, rows, "series string, day date, demand long")
    result_df = forecast_counts(history_df, "series", days[0], days[27], 7).orderBy(
        "series", "day"
    )
    expected_ended = [0] * 7
    expected_steady = [10] * 5 + [60, 10]
    assert [row.forecast for row in result_df.collect()] == pytest.approx(
        expected_ended + expected_steady
    )
