"""Product recommendations based on popularity and each user's category affinity.

The model assumes a user picks a category in proportion to their own purchases, smoothed with a
global prior, and then a product by its recent popularity in that category. Their best new products
are therefore among the top unpurchased ones in one of their categories or in the global ranking.
Only those candidates are scored, which gives the same result as scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame

from freshet.operators.grouping import summarize, top_per_key
from freshet.operators.sequences import Sequences, group_sum, running_sum
from freshet.operators.skew import lookup_join
from freshet.runtime import materialize

# The global prior carries the same weight as this many of the user's own purchases.
PRIOR_PURCHASES = 3.0

# Half-life of a purchase's contribution to product popularity. Age is capped at one year.
HALF_LIFE_DAYS = 28
_MAX_AGE_DAYS = 365


def recommend(orders: DataFrame, today: date, top_n: int) -> DataFrame:
    """Return the `top_n` unpurchased products for each `user_id`, ranked by `rank_no`."""
    age_days = f"least(datediff(DATE '{today}', max(order_date)), {_MAX_AGE_DAYS})"
    purchases = materialize(
        summarize(
            orders,
            ["user_id", "product_id"],
            "max(nullif(lower(trim(category)), '')) AS category",
            # Integer weights sum to the same popularity in any order, keeping ties deterministic.
            f"ceil(1e6 * pow(0.5, {age_days} / {HALF_LIFE_DAYS})) AS weight",
        )
    )
    num_purchases, total_weight = purchases.selectExpr(
        "count(*)", "coalesce(sum(weight), 1)"
    ).first()
    rankings = materialize(_rank_by_popularity(purchases, num_purchases))

    candidates = lookup_join(
        _find_unpurchased_ranks(purchases, rankings, top_n, num_purchases),
        rankings,
        ["shelf", "place"],
        spread_by=["user_id"],
        at_most=2 * top_n * num_purchases,
    )
    affinity = f"IF(shelf = '', 0, owned / shelf_popularity) + {PRIOR_PURCHASES / total_weight!r}D"
    scores = summarize(
        candidates,
        ["user_id", "product_id"],
        f"max(popularity * ({affinity})) AS score",
    )
    top_products = top_per_key(scores, ["user_id"], ["score DESC", "product_id"], top_n)
    return top_products.selectExpr("user_id", "rank_no", "product_id")


def _rank_by_popularity(purchases: DataFrame, num_purchases: int) -> DataFrame:
    """Return each product's popularity rank (`place`) in its category and globally (`shelf` '')."""
    products = summarize(
        purchases,
        ["product_id"],
        "sum(weight) AS popularity",
        "mode(category, true) AS category",
    )
    exploded = products.selectExpr(
        "product_id",
        "popularity",
        "explode(array('', concat_ws('', '+', category))) AS shelf",
    )
    ranking = Sequences.of(
        exploded, ["shelf"], ["-popularity", "product_id"], at_most=2 * num_purchases
    )
    return ranking.annotate(
        place=running_sum("1"), shelf_popularity=group_sum("popularity")
    ).rows()


def _find_unpurchased_ranks(
    purchases: DataFrame, rankings: DataFrame, top_n: int, num_purchases: int
) -> DataFrame:
    """Return each user's first `top_n` unpurchased ranks in every ranking they have bought from.

    The k-th purchased rank has `place - k` unpurchased ranks before it, so the j-th unpurchased
    rank is j plus the number of purchased ranks preceded by fewer than j unpurchased ones.
    """
    purchased_ranks = lookup_join(
        purchases,
        rankings,
        ["product_id"],
        spread_by=["user_id"],
        at_most=num_purchases,
    )
    sequences = Sequences.of(
        purchased_ranks, ["user_id", "shelf"], ["place"], at_most=2 * num_purchases
    )
    unpurchased_ranks = ", ".join(
        f"{j} + count_if(place - k < {j})" for j in range(1, top_n + 1)
    )
    return summarize(
        sequences.annotate(k=running_sum("1")).rows(),
        ["user_id", "shelf"],
        "count(*) AS owned",
        f"array({unpurchased_ranks}) AS free",
    ).selectExpr("user_id", "shelf", "owned", "explode(free) AS place")
