"""Skew-resistant temporal operators: validity periods, sessionization and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.time import shift_timestamp
from freshet.operators.sequences import (
    Sequences,
    next_non_null,
    group_sum,
    max_before,
    previous_non_null,
    running_sum,
)


def build_validity_periods(
    versions: Sequences, tracked_cols: Sequence[str], time: str
) -> DataFrame:
    """Collapse a key's consecutive versions with equal `tracked_cols` into SCD Type 2 periods.

    A period has `period_no`, `versions`, `valid_from` and `valid_to` (null for the latest period).
    """
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    return (
        versions.annotate(
            _before=previous_non_null(tracked_struct),
            _number=running_sum("1"),
            _total=group_sum("1"),
        )
        .where(f"NOT ({tracked_struct} <=> _before)")
        .annotate(
            period_no=running_sum("1"), _next=next_non_null(f"struct(_number, {time})")
        )
        .rows()
        .selectExpr(
            *versions.keys,
            "period_no",
            *tracked_cols,
            "coalesce(_next._number, _total + 1) - _number AS versions",
            f"{time} AS valid_from",
            f"_next.{time} AS valid_to",
        )
    )


def with_session_start(events: Sequences, time: str, gap: timedelta) -> DataFrame:
    """Add `session_start` to each event, starting a new session when inactivity exceeds `gap`."""
    start_expr = f"IF({time} <= {shift_timestamp('_before', gap)}, NULL, {time})"
    return (
        events.annotate(_before=previous_non_null(time))
        .annotate(_opened=previous_non_null(start_expr))
        .rows()
        .selectExpr(
            "* EXCEPT (_before, _opened)",
            f"coalesce({start_expr}, _opened) AS session_start",
        )
    )


def as_of_join_max(
    queries_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    question_id: str,
    *,
    at_most: int,
) -> DataFrame:
    """Join each query row to the maximum fact values for its key at or before its `moment`.

    Both sides have `key` and `moment`. The maximum of every other column of `facts_df` is computed
    independently, ignoring nulls. The two sides are unioned and sorted per key, which avoids a
    Cartesian product of a hot key's queries and facts.
    """
    value_cols = [name for name in facts_df.columns if name not in (key, "moment")]
    timelines = Sequences.of_distinct(
        facts_df.unionByName(queries_df, allowMissingColumns=True),
        [key],
        ["moment", question_id, *value_cols],
        at_most=at_most,
    )
    running_max_df = timelines.annotate(
        **{f"_{name}": max_before(name) for name in value_cols}
    ).rows()
    return running_max_df.where(f"{question_id} IS NOT NULL").selectExpr(
        *queries_df.columns, *(f"_{name} AS {name}" for name in value_cols)
    )
