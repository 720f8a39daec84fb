"""Tests comparing the skew-safe operators with equivalent standard windows, joins and loops."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from freshet.operators import offsets, skew
from freshet.operators.cooccurrence import frequent_pairs
from freshet.operators.graphs import connected_components, page_rank
from freshet.operators.markov import absorption_probabilities
from freshet.operators.quantiles import exact_quantiles
from freshet.operators.sequences import (
    Sequences,
    next_non_null,
    group_sum,
    max_before,
    previous_non_null,
    running_sum,
)
from freshet.operators.skew import lookup_join
from freshet.plans import topics_sql
from freshet.schemas import MESSAGE, ORDER_TOPIC
from freshet.sources.tables import build_topic_filter, read_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.feeds import frame, message

pytestmark = pytest.mark.usefixtures("split_hot_keys")

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third on one hot key, a third on null, and long null runs in `rare`."""
    rng = random.Random(5)
    rows = []
    for serial in range(ROWS):
        key = rng.choice(["hot", None, f"k{rng.randrange(900)}"])
        value = rng.randrange(999)
        rows.append((key, serial // 2000, serial, value, value if value < 3 else None))
    return frame(spark, rows, "key string, day int, serial int, value int, rare int")


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("cut", ["sampled", "with copies", "by expression"])
def test_sequences_match_window_functions(skewed, cut, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    keys, order_by = ["key"], ["day", "serial"]
    sequences = {
        "sampled": Sequences.of(skewed, keys, order_by, at_most=ROWS),
        "with copies": Sequences.of_distinct(
            skewed.union(skewed), keys, order_by, at_most=2 * ROWS
        ),
        "by expression": Sequences.in_chunks(skewed, keys, order_by, "serial DIV 100"),
    }[cut]
    actual = (
        sequences.annotate(
            before=previous_non_null("rare"),
            after=next_non_null("rare"),
            top=max_before("value"),
            so_far=running_sum("value"),
            total=group_sum("rare"),
        )
        .where("so_far % 50 = 0")
        .annotate(number=running_sum("1"), last_top=previous_non_null("top"))
    )
    window = "PARTITION BY key ORDER BY day, serial"
    expected_df = (
        skewed.selectExpr(
            "*",
            f"lag(rare) IGNORE NULLS OVER ({window}) AS before",
            f"lead(rare) IGNORE NULLS OVER ({window}) AS after",
            f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top",
            f"sum(value) OVER ({window}) AS so_far",
            "sum(rare) OVER (PARTITION BY key) AS total",
        )
        .where("so_far % 50 = 0")
        .selectExpr(
            "*",
            f"row_number() OVER ({window}) AS number",
            f"lag(top) IGNORE NULLS OVER ({window}) AS last_top",
        )
    )
    assert_same_rows(collect_rows(actual.rows()), collect_rows(expected_df))


def test_hot_key_is_split_into_small_chunks(skewed):
    sequences = Sequences.of(skewed, ["key"], ["day", "serial"], at_most=ROWS)
    chunks = sequences.frame.where("key = 'hot'").groupBy("_chunk").count().collect()
    assert len(chunks) > 2
    assert max(chunk["count"] for chunk in chunks) < ROWS / 6


@pytest.mark.parametrize("holder", ["{}", "binary({})", "array({})"])
def test_single_wide_row_forces_shuffle_instead_of_broadcast(
    skewed, holder, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1 << 20)
    for size, should_broadcast in ((10, True), (1 << 20, False)):
        note_expr = holder.format(f"repeat('x', IF(serial = 77, {size}, 1))")
        df = skewed.selectExpr("key", "serial", f"{note_expr} AS note")
        sequences = Sequences.of_distinct(df, ["key"], ["serial"], at_most=ROWS)
        assert sequences.chunked and sequences.narrow == should_broadcast


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(
    spark, skewed, monkeypatch
):
    duplicates_df = spark.range(ROWS).selectExpr("'flooded'", "0", "-1", "0", "0")
    shuffle_inputs = []
    monkeypatch.setattr(
        Sequences,
        "_cut_at",
        lambda df, *_: shuffle_inputs.append(df) or Sequences(df, [], []),
    )
    Sequences.of_distinct(
        skewed.union(duplicates_df), ["key"], ["day", "serial"], at_most=2 * ROWS
    )
    assert shuffle_inputs[0].count() == ROWS + 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("absent", 5)]
    lookup_df = frame(spark, lookup_rows, "key string, found int")
    joined_df = lookup_join(
        skewed, lookup_df, ["key"], how, spread_by=["serial"], at_most=ROWS
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_quantiles_are_exact(skewed):
    histogram_df = (
        skewed.groupBy("key", "value").count().withColumnRenamed("count", "weight")
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    rows = skewed.collect()
    for result in exact_quantiles(
        histogram_df, ["key"], "value", quantiles, at_most=ROWS
    ).collect():
        values = sorted(row[3] for row in rows if row[0] == result.key)
        for name, quantile in quantiles.items():
            assert result[name] == values[math.ceil(quantile * len(values)) - 1]


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    shuffled_nodes = random.Random(2).sample(range(200, 400), 200)
    edges = [(n, n + 1) for n in range(150)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, n) for n in range(500, 900)] + [(7000, 7000), (1, 0)]
    edges_df = frame(spark, edges, "node int, other int")
    expected = {n: 0 for n in range(1, 151)} | {n: 200 for n in range(201, 400)}
    expected |= {n: 500 for n in [*range(501, 900), 999]}
    assert (
        dict(connected_components(edges_df, at_most=len(edges)).collect()) == expected
    )


@pytest.mark.parametrize("edges", [[], [("", "a", 2), ("a", "", 5)]])
def test_page_rank_is_uniform_for_edgeless_and_cycle_graphs(spark, edges):
    nodes_df = frame(spark, [("",), ("a",)], "node string")
    scores_df = page_rank(
        nodes_df, frame(spark, edges, "source string, target string, weight long"), 3
    )
    assert dict(scores_df.collect()) == pytest.approx({"": 0.5, "a": 0.5})


@pytest.mark.parametrize("min_support", [2, 4])
def test_frequent_pairs_match_brute_force_counts(spark, min_support):
    rng = random.Random(min_support)
    sizes = [60, 55, 50, 50, 30] + [rng.randrange(1, 7) for _ in range(80)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items_df = frame(spark, rows * 2, "basket int, item int")
    pairs_df = frequent_pairs(basket_items_df, min_support, block_items=4)
    assert sorted(
        ((row.item_a, row.item_b), row.together) for row in pairs_df.collect()
    ) == sorted(
        (pair, count) for pair, count in pair_counts.items() if count >= min_support
    )


def test_largest_baskets_generate_no_candidate_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = frame(spark, [(2, 17), (2, 99_999)], "basket long, item long")
    [pair] = frequent_pairs(large_baskets_df.union(small_basket_df), 3).collect()
    assert pair[:3] == (17, 99_999, 3)


def test_absorption_probability_handles_cycles_and_is_zero_for_unreachable_target(
    spark,
):
    transitions = [
        ("a", "b", 2),
        ("a", "lost", 1),
        ("a", "x", 1),
        ("b", "a", 1),
        ("b", "won", 1),
    ]
    transitions += [
        ("x", "y", 1),
        ("y", "x", 1),
        ("lost", "won", 9),
        ("won", "lost", 9),
    ]
    schema = "state string, next_state string, transitions long"
    counts_df = frame(spark, transitions, schema).selectExpr(
        "string(NULL) AS shop", "*"
    )
    probabilities = absorption_probabilities(
        counts_df, "shop", "won", ["lost"]
    ).collect()
    expected = {"a": 1 / 3, "b": 2 / 3, "x": 0, "y": 0}
    assert {row.state: row.chance for row in probabilities} == pytest.approx(expected)


def test_absorption_probability_is_exact_on_long_random_walk(spark):
    transitions = [
        ("shop", str(n), str(n + step), 1) for n in range(1, 5000) for step in (-1, 1)
    ]
    counts_df = frame(
        spark,
        transitions,
        "shop string, state string, next_state string, transitions long",
    )
    for row in absorption_probabilities(counts_df, "shop", "5000", ["0"]).collect():
        assert row.chance == pytest.approx(int(row.state) / 5000)


@pytest.mark.parametrize("backlogs", [[1], [4, 4, 4], [1, 17, 6, 2]])
def test_count_admitted_orders_by_relative_progress_then_partition(backlogs):
    queue = sorted(
        ((i + 1) / n, partition)
        for partition, n in enumerate(backlogs)
        for i in range(n)
    )
    for limit in range(len(queue) + 2):
        admitted = [partition for _, partition in queue[:limit]]
        assert offsets.count_admitted(backlogs, limit) == list(
            map(admitted.count, range(len(backlogs)))
        )


def test_offset_reports_match_sql_with_small_block_size(spark, shop_dir):
    messages_df = read_table(spark, shop_dir, "order_messages")
    commits_df = read_table(spark, shop_dir, "offset_commits")
    backlog_df = messages_df.where(build_topic_filter(ORDER_TOPIC))
    for result_df, sql in [
        (
            offsets.find_offset_gaps(messages_df, block_bits=2),
            topics_sql.OFFSET_GAP_REPORT,
        ),
        (
            offsets.compute_consumer_lag(commits_df, messages_df, block_bits=2),
            topics_sql.CONSUMER_LAG,
        ),
        (
            offsets.plan_backlog_batches(backlog_df, 3000, block_bits=2),
            topics_sql.RATE_LIMITED_INGEST,
        ),
    ]:
        assert_matches_sql(result_df, shop_dir, sql)


def test_fail_on_data_loss_raises_only_on_offset_gaps(spark):
    contiguous_df = frame(
        spark, [message(offset, b"") for offset in (5, 6, 6, 7)], MESSAGE
    )
    assert offsets.find_offset_gaps(contiguous_df, fail_on_data_loss=True).isEmpty()
    with pytest.raises(offsets.DataLossError, match="offsets 6 to 6"):
        offsets.find_offset_gaps(
            contiguous_df.where("msg_offset != 6"), fail_on_data_loss=True
        )
