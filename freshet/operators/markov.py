"""Absorption probabilities for many small Markov chains, one per group."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.functions.text import literal
from freshet.schemas import DOUBLE, LONG, STRING, build_schema


def absorption_probabilities(
    transition_counts: DataFrame, group_col: str, success: str, failures: Sequence[str]
) -> DataFrame:
    """Compute the probability of reaching `success` from each state with outgoing transitions.

    `transition_counts` has one row per group, `state` and `next_state` with a `transitions` count,
    so group size depends on the number of distinct states rather than the data volume. The result
    has the total `transitions` and the probability (`chance`) per group and `state`. Probabilities
    are the minimal non-negative solution, so a cycle that can't reach `success` gets zero.

    Uses state elimination, least connected state first: a state's incoming transitions are
    redirected to its successors. This is exact, needs no dense matrix, and works the same way for
    chains of any size.
    """

    # Nested so that it is pickled by value and executors need only PyArrow to run it.
    def solve_chain(chain: pa.Table) -> pa.Table:
        outgoing = defaultdict(Counter)
        incoming = defaultdict(set)
        columns = (
            chain.select(["state", "next_state", "transitions"]).to_pydict().values()
        )
        for state, target, transitions in sorted(zip(*columns, strict=True)):
            outgoing[state][target] += transitions
            incoming[target].add(state)
        totals = {state: targets.total() for state, targets in outgoing.items()}

        def elimination_cost(state: str) -> tuple[int, str]:
            return len(incoming[state]) * len(outgoing[state]), state

        heap = sorted(map(elimination_cost, totals))
        eliminated = []
        while heap:
            _, state = queued_cost = heapq.heappop(heap)
            if elimination_cost(state) > queued_cost:
                heapq.heappush(heap, elimination_cost(state))
                continue
            outgoing[state].pop(state, None)
            out_weight = outgoing[state].total()
            transition_probs = {
                target: weight / out_weight
                for target, weight in outgoing.pop(state).items()
            }
            # A state with only a self-loop is absorbing, like one with no outgoing transitions.
            sources = incoming.pop(state) - {state} if transition_probs else set()
            for source in sources:
                weight = outgoing[source].pop(state)
                outgoing[source].update(
                    {target: weight * prob for target, prob in transition_probs.items()}
                )
            for target in transition_probs:
                incoming[target].discard(state)
                incoming[target] |= sources
            eliminated.append((state, transition_probs))

        success_probs = defaultdict(float, {success: 1.0})
        for state, transition_probs in reversed(eliminated):
            success_probs[state] = min(
                sum(
                    prob * success_probs[target]
                    for target, prob in transition_probs.items()
                ),
                1.0,
            )
        return pa.table(
            {
                group_col: chain[group_col].take([0] * len(totals)),
                "state": list(totals),
                "transitions": list(totals.values()),
                "chance": pa.array(
                    [success_probs[state] for state in totals], pa.float64()
                ),
            }
        )

    absorbing_states = ", ".join(map(literal, [success, *failures]))
    schema = build_schema(
        transition_counts.select(group_col).schema,
        state=STRING,
        transitions=LONG,
        chance=DOUBLE,
    )
    return (
        transition_counts.where(f"state NOT IN ({absorbing_states})")
        .groupBy(group_col)
        .applyInArrow(solve_chain, schema)
    )
