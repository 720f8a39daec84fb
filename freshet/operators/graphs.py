"""Iterative graph algorithms using joins and aggregations, checkpointed to the shared directory."""

from pyspark.sql import DataFrame

from freshet.operators.grouping import summarize
from freshet.operators.skew import detect_hot_keys, lookup_join
from freshet.runtime import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame, *, at_most: int) -> DataFrame:
    """Return each connected `node` and its `component`, given undirected (`node`, `other`) edges.

    The component ID is its smallest node, which has no output row of its own. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star. The edge
    count never grows, and a path of n nodes converges in O(log n) iterations.
    """
    current_edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        current_edges = materialize(current_edges.distinct())
        symmetric_edges = current_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours = summarize(
            symmetric_edges,
            ["node"],
            "least(node, min(other)) AS smallest",
            "count(*) AS degree",
        )
        if neighbours.where("smallest < node AND degree > 1").isEmpty():
            return current_edges.withColumnRenamed("other", "component")

        # Large-star: connect each node's larger neighbours to the minimum of it and its neighbours.
        targets = neighbours.selectExpr("node AS other", "smallest")
        large_star = lookup_join(
            current_edges, targets, ["other"], spread_by=["node"], at_most=at_most
        )
        current_edges = large_star.selectExpr("node", "smallest AS other").distinct()

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        targets = summarize(current_edges, ["node"], "min(other) AS smallest")
        small_star = lookup_join(
            current_edges, targets, ["node"], spread_by=["other"], at_most=at_most
        )
        current_edges = small_star.selectExpr(
            "IF(other = smallest, node, other) AS node", "smallest AS other"
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, identified by a string.

    Runs exactly `iterations` iterations from a uniform distribution. `edges` has one row per
    `source` and `target`, with a `weight`. A dangling node (one with no outgoing edges) distributes
    its score evenly over all nodes.

    The dangling mass is tracked by one virtual node, whose next value is also linear in the current
    scores. Each iteration is therefore one join and one aggregation, with no need to collect a
    total to the driver between iterations.
    """
    edges = materialize(edges)
    edge_count = edges.count()
    out_weights = summarize(edges, ["source AS node"], "sum(weight) AS outflow")
    nodes = materialize(nodes.join(out_weights, "node", "left"))
    node_count, dangling_count = nodes.selectExpr(
        "count(*)", "count_if(outflow IS NULL)"
    ).first()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")

    transitions = materialize(
        _build_transition_matrix(nodes, edges, edge_count, node_count, dangling_count)
    )
    # The virtual node's ID is the empty string; real IDs are prefixed to avoid a collision.
    initial_score = f"IF(source = '', {dangling_count}L, 1L) / {node_count}D"
    scores = (
        transitions.selectExpr("target AS source")
        .distinct()
        .selectExpr("*", f"{initial_score} AS score")
    )
    transition_count = edge_count + 2 * node_count + 1
    hot_keys = detect_hot_keys(transitions, ["source"], ["target"], transition_count)
    hot_keys = None if hot_keys is None else materialize(hot_keys)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = lookup_join(
            transitions,
            scores,
            ["source"],
            spread_by=["target"],
            at_most=transition_count,
            hot=hot_keys,
        )
        scores = summarize(
            contributions.selectExpr("target AS source", "score * share AS inflow"),
            ["source"],
            f"{1 - damping}D * {initial_score} + {damping}D * sum(inflow) AS score",
        )
    return scores.where("source != ''").selectExpr(
        "substring(source, 2) AS node", "score"
    )


def _build_transition_matrix(
    nodes: DataFrame,
    edges: DataFrame,
    edge_count: int,
    node_count: int,
    dangling_count: int,
) -> DataFrame:
    """Return the transition weight (`share`) per `source` and `target`, including the virtual node.

    The virtual node's score is the sum of the dangling nodes' scores, so every contribution to a
    dangling node is also added to it.
    """
    sources = nodes.selectExpr("node AS source", "outflow")
    targets = nodes.selectExpr("node AS target", "outflow IS NULL AS to_dead_end")
    enriched = lookup_join(
        edges, sources, ["source"], spread_by=["target"], at_most=edge_count
    )
    enriched = lookup_join(
        enriched, targets, ["target"], spread_by=["source"], at_most=edge_count
    )
    target_ids = (
        "IF(to_dead_end, array(concat('+', target), ''), array(concat('+', target)))"
    )
    edge_transitions = enriched.selectExpr(
        "concat('+', source) AS source",
        f"explode({target_ids}) AS target",
        "weight / outflow AS share",
    )
    virtual_edges = nodes.selectExpr("''", "concat('+', node)", f"1 / {node_count}D")
    virtual_self_loop = nodes.sparkSession.range(1).selectExpr(
        "''", "''", f"{dangling_count} / {node_count}D"
    )
    return summarize(
        edge_transitions.union(virtual_edges).union(virtual_self_loop),
        ["source", "target"],
        "sum(share) AS share",
    )
