"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from freshet.operators.grouping import summarize
from freshet.operators.sequences import Sequences, group_sum, running_sum


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *agg_exprs: str,
    at_most: int,
) -> DataFrame:
    """Compute each named quantile q per group, as the value at ascending rank ceil(q * n).

    `histogram` has one row per group and value, with its frequency in `weight`. Any additional
    `agg_exprs` over its rows are computed in the same pass. Unlike the built-in exact `percentile`,
    this never collects all of a group's values into one buffer.
    """
    cumulative = Sequences.of(histogram, keys, [value_col], at_most=at_most).annotate(
        _through=running_sum("weight"), _total=group_sum("weight")
    )
    quantile_exprs = (
        f"min({value_col}) FILTER (WHERE _through * {q.denominator} >= _total * {q.numerator})"
        f" AS {name}"
        for name, q in quantiles.items()
    )
    return summarize(cumulative.rows(), keys, *quantile_exprs, *agg_exprs)
