"""Jobs that derive product attributes, identity groups and relationships from the order feed."""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.orders import HAS_VALID_PRICE
from freshet.functions.text import ascii_lower, trim_to_null
from freshet.operators.changes import CHANGE_PRECEDENCE, get_current_orders
from freshet.operators.cooccurrence import frequent_pairs
from freshet.operators.graphs import connected_components, page_rank
from freshet.operators.grouping import summarize
from freshet.operators.sequences import Sequences, next_non_null
from freshet.operators.skew import lookup_join
from freshet.runtime import materialize, resolve_work_dir
from freshet.sinks.table import save
from freshet.sources.tables import read_changes, read_stored_orders


def product_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the `products` table with each product's latest valid name, category and price."""
    cleaned = (
        read_changes(spark, data_dir)
        .where("product_id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (product_name, category, price)",
            f"{trim_to_null('product_name')} AS product_name",
            f"{trim_to_null('category')} AS category",
            f"IF({HAS_VALID_PRICE}, price, NULL) AS price",
        )
    )
    sort_key = f"struct({', '.join(CHANGE_PRECEDENCE)})"
    products = summarize(
        cleaned,
        ["product_id"],
        *(
            f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in ("product_name", "category", "price")
        ),
        "min(price) AS min_price",
        "max(price) AS max_price",
        "count(DISTINCT order_id) AS orders",
        "max(order_date) AS last_ordered",
    )
    return save(products, resolve_work_dir(spark, work_dir) / "products")


def products_bought_together(
    spark: SparkSession, data_dir: str, min_users: int = 3
) -> DataFrame:
    """Find product pairs co-purchased by at least `min_users` users and compute their lift."""
    basket_items = get_current_orders(read_changes(spark, data_dir)).selectExpr(
        "user_id AS basket", "product_id AS item"
    )
    pairs = frequent_pairs(basket_items.dropna(), min_users)
    return pairs.toDF(
        "product_a", "product_b", "both_users", "users_a", "users_b", "lift"
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same product, using connected components over shared names."""
    columns = ["product_id", "product_name"]
    listings = (
        read_changes(spark, data_dir)
        .selectExpr(*columns)
        .union(read_stored_orders(spark, data_dir).selectExpr(*columns))
        .where("product_id IS NOT NULL")
        .distinct()
    )
    listings = materialize(
        listings.selectExpr(
            "product_id AS node", f"{ascii_lower(trim_to_null('product_name'))} AS name"
        )
    )
    listing_count = listings.count()

    # Link each id to the smallest id with the same name, to avoid generating all pairs.
    named_listings = listings.where("name IS NOT NULL")
    min_ids = summarize(named_listings, ["name"], "min(node) AS other")
    edges = lookup_join(
        named_listings, min_ids, ["name"], spread_by=["node"], at_most=listing_count
    )
    members = (
        listings.selectExpr("node")
        .distinct()
        .join(connected_components(edges, at_most=listing_count), "node", "left")
        .selectExpr("node AS product_id", "coalesce(component, node) AS group_id")
    )
    group_sizes = summarize(members, ["group_id"], "count(*) AS group_size")
    return lookup_join(
        members,
        group_sizes,
        ["group_id"],
        spread_by=["product_id"],
        at_most=listing_count,
    ).selectExpr("product_id", "group_id", "group_size")


def product_journey_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score products by PageRank over the transitions between each user's consecutive orders."""
    changes = read_changes(spark, data_dir)
    orders = get_current_orders(changes).selectExpr(
        "user_id", "order_date", "order_id", "product_id"
    )
    order_sequences = Sequences.of(
        orders.dropna(),
        ["user_id"],
        ["order_date", "order_id"],
        at_most=changes.count(),
    )
    transitions = materialize(
        summarize(
            order_sequences.annotate(target=next_non_null("product_id")).rows(),
            ["product_id AS source", "target"],
            "count(*) AS weight",
        )
    )
    products = transitions.selectExpr("source AS node").distinct()
    scores = page_rank(products, transitions.where("source != target"), iterations)
    return scores.toDF("product_id", "score")
