"""Per-key aggregations. Each reduces its input before the shuffle, so hot keys don't cause skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.text import quoted


def summarize(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and aggregate with `agg_exprs`, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based row number in column `rank`.

    Spark plans a filter on `row_number` as a group limit on both sides of the shuffle, so each task
    shuffles at most `limit` rows per key regardless of its input size.
    """
    key_list = ", ".join(map(quoted, keys))
    # Lead with a hash: Spark sorts fastest on an 8-byte prefix, and IDs often share that prefix.
    window = (
        f"PARTITION BY xxhash64({key_list}), {key_list} ORDER BY {', '.join(order)}"
    )
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}")
    return ranked.where(f"{rank} <= {limit}")


def latest(df: DataFrame, keys: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that ranks highest by the `precedence` expressions.

    Null precedence values rank lowest. Null keys are grouped like any other value.
    """
    order = [f"{expression} DESC NULLS LAST" for expression in precedence]
    return top_per_key(df, keys, order, 1, rank="_rank").drop("_rank")


def latest_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate like `latest`, but sum `sum_cols` over all rows of each key."""
    latest_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *sum_cols)
    ]
    aggregated = summarize(
        df,
        [quoted(key) for key in keys],
        f"max_by(struct({', '.join(latest_cols)}), struct({', '.join(precedence)})) AS _latest",
        *(f"sum({quoted(name)}) AS {quoted(name)}" for name in sum_cols),
    )
    output_cols = map(quoted, df.columns)
    return aggregated.selectExpr(
        *(f"_latest.{name}" if name in latest_cols else name for name in output_cols)
    )
