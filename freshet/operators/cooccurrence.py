"""Exact frequent pair mining that avoids enumerating the pairs in the largest baskets."""

from pyspark.sql import DataFrame

from freshet.operators.grouping import summarize, top_per_key
from freshet.operators.skew import lookup_join, checkpoint_if_large
from freshet.runtime import materialize

# Approximate number of items per block. A task pairs at most two blocks at a time.
BLOCK_ITEMS = 128
_PAIRS_PER_TASK = 5_000_000


def frequent_pairs(
    memberships: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support` baskets, with their lift.

    `memberships` must have non-null `basket` and `item` columns. The result has `item_a`, `item_b`
    (with `item_a < item_b`), `together`, `baskets_a`, `baskets_b` and `lift`.

    This is a prefix-filtered overlap join (Chaudhuri, Ganti and Kaushik, 2006). An item's
    `min_support - 1` largest baskets form its suffix, and the rest form its prefix. A frequent pair
    must share a basket that is in both prefixes, so candidates are generated from prefixes only,
    and a basket containing every item (such as a shared account) generates none. Each candidate is
    then verified against the suffix baskets to get exact counts.
    """
    if min_support < 2:
        raise ValueError("min_support must be at least 2")
    suffix_length = min_support - 1
    memberships = materialize(memberships.selectExpr("basket", "item").distinct())
    basket_sizes = summarize(memberships, ["basket"], "count(*) AS size")
    basket_count, row_count = basket_sizes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()

    with_sizes = lookup_join(
        memberships, basket_sizes, ["basket"], spread_by=["item"], at_most=row_count
    )
    weighted = checkpoint_if_large(
        with_sizes.selectExpr("basket", "item", "struct(size, basket) AS weight"),
        row_count,
    )
    suffixes = summarize(
        top_per_key(weighted, ["item"], ["weight DESC"], suffix_length),
        ["item"],
        "sort_array(collect_list(weight)) AS aside",
    )
    support = summarize(memberships, ["item"], "count(*) AS baskets")
    frequent_items = support.where(f"baskets >= {min_support}").join(suffixes, "item")
    prefixes = materialize(
        lookup_join(
            weighted, frequent_items, ["item"], spread_by=["basket"], at_most=row_count
        )
        .where("weight.size > 1 AND weight < aside[0]")
        .drop("weight")
    )

    prefix_counts = summarize(prefixes, ["basket"], "count(*) AS width")
    max_pairs = int(
        prefix_counts.selectExpr("coalesce(sum(width / 2 * width), 0)").first()[0]
    )
    # Any shared basket not counted here is in the suffix that starts at the lower weight.
    candidates = summarize(
        _pairs_by_tile(prefixes, prefix_counts, block_items, row_count, max_pairs),
        [
            "a.item AS item_a",
            "b.item AS item_b",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            "IF(a.aside[0] <= b.aside[0], a.aside.basket, b.aside.basket) AS unchecked",
            "IF(a.aside[0] <= b.aside[0], b.item, a.item) AS item",
        ],
        "count(*) AS together",
    )
    membership_lookup = memberships.selectExpr("*", "1 AS held")
    for suffix_index in range(suffix_length):
        viable = candidates.where(
            f"together + {suffix_length - suffix_index} >= {min_support}"
        )
        probes = viable.selectExpr("*", f"unchecked[{suffix_index}] AS basket")
        candidates = lookup_join(
            checkpoint_if_large(probes, max_pairs),
            membership_lookup,
            ["basket", "item"],
            "left",
            spread_by=["item_a", "item_b"],
            at_most=max_pairs,
        ).selectExpr(
            "* EXCEPT (basket, held, together)",
            "together + coalesce(held, 0) AS together",
        )
    return candidates.where(f"together >= {min_support}").selectExpr(
        "item_a",
        "item_b",
        "together",
        "baskets_a",
        "baskets_b",
        f"together * {basket_count}D / (double(baskets_a) * baskets_b) AS lift",
    )


def _pairs_by_tile(
    prefixes: DataFrame,
    prefix_counts: DataFrame,
    block_items: int,
    at_most: int,
    max_pairs: int,
) -> DataFrame:
    """Generate candidate pairs (`a`, `b`) per basket, splitting large ones into bounded tiles."""
    with_counts = lookup_join(
        prefixes,
        prefix_counts.where("width > 1"),
        ["basket"],
        spread_by=["item"],
        at_most=at_most,
    )
    block_pairs = with_counts.selectExpr(
        "*",
        f"CAST(ceil(width / {block_items}) AS INT) AS blocks",
        "pmod(hash(item), blocks) AS block",
    ).selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
    tile_members = block_pairs.selectExpr(
        "struct(basket, least(block, partner) AS low, greatest(block, partner) AS high) AS tile",
        "struct(item, block, baskets, aside) AS member",
    )
    # Set the partition count explicitly: tiles are small in bytes, so AQE would coalesce them.
    spark = prefixes.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, max_pairs // _PAIRS_PER_TASK
    )
    tiles = summarize(
        tile_members.repartition(num_partitions, "tile"),
        ["tile"],
        "collect_list(member) AS members",
    )
    return (
        tiles.selectExpr("tile", "members", "explode(members) AS a")
        .selectExpr("tile", "a", "explode(members) AS b")
        .where("a.item < b.item AND (tile.low = tile.high OR a.block != b.block)")
    )
