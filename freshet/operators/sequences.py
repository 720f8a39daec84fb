"""Window functions over ordered groups that may be too large for a single task.

A large group is split into consecutive chunks. The window function runs within each chunk, and a
second window over one summary row per chunk supplies the contribution of the other chunks. The
result is the same as a regular window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.operators.grouping import summarize
from freshet.operators.skew import (
    MAX_SLICES,
    can_broadcast,
    is_small,
    lookup_join,
    null_safe_join,
    target_rows_per_task,
)
from freshet.runtime import materialize

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """SQL templates that evaluate a window function over `value` chunk by chunk.

    `within` runs over the rows of a chunk, `summary` aggregates a chunk, `across` runs over the
    chunk summaries, and `merged` combines the results of `within` and `across`.
    """

    value: str
    within: str
    summary: str
    across: str
    merged: str = "coalesce({within}, {across})"


def previous_non_null(value: str) -> ChunkedWindowFunction:
    """Build a window function for the last non-null `value` in the group's preceding rows."""
    lag_sql = "lag({value}) IGNORE NULLS OVER ({window})"
    last_sql = "max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return ChunkedWindowFunction(value, lag_sql, last_sql, lag_sql)


def next_non_null(value: str) -> ChunkedWindowFunction:
    """Build a window function for the first non-null `value` in the group's following rows."""
    lead_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    first_sql = "min_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return ChunkedWindowFunction(value, lead_sql, first_sql, lead_sql)


def max_before(value: str) -> ChunkedWindowFunction:
    """Build a window function for the maximum `value` in the group's preceding rows."""
    max_sql = "max({value}) OVER ({window} " + _PRECEDING_FRAME + ")"
    return ChunkedWindowFunction(
        value, max_sql, "max({value})", max_sql, "greatest({within}, {across})"
    )


def running_sum(value: str) -> ChunkedWindowFunction:
    """Build an inclusive running sum of a non-null `value`. Summing 1 gives the row number."""
    return ChunkedWindowFunction(
        value,
        "sum({value}) OVER ({window} " + _CUMULATIVE_FRAME + ")",
        "sum({value})",
        "sum({value}) OVER ({window} " + _PRECEDING_FRAME + ")",
        "{within} + coalesce({across}, 0)",
    )


def group_sum(value: str) -> ChunkedWindowFunction:
    """Build a window function for the sum of `value` over the whole group."""
    total_sql = "sum({value}) OVER ({window} " + _UNBOUNDED_FRAME + ")"
    return ChunkedWindowFunction(
        value, total_sql, "sum({value})", total_sql, "coalesce({across}, {within})"
    )


@dataclass(frozen=True)
class _Sample:
    """A sample of about one distinct row per chunk, materialized so every use sees the same rows.

    Holds at most `limit` rows drawn from up to `population`. `narrow` means that `limit` of the
    widest input rows fit in a broadcast. If so, per-chunk data is broadcast rather than shuffled.
    """

    rows: DataFrame
    population: int
    limit: int
    narrow: bool

    @classmethod
    def draw(cls, df: DataFrame, at_most: int) -> _Sample | None:
        rows_per_chunk = target_rows_per_task(df.sparkSession, at_most)
        if rows_per_chunk is None:
            return None
        limit = min(2 * at_most // rows_per_chunk, MAX_SLICES)
        sampled = materialize(
            df.sample(1 / rows_per_chunk, seed=0).distinct().limit(limit)
        )
        return cls(sampled, at_most, limit, can_broadcast(df, limit))

    def without_floods(self, df: DataFrame, dedup_keys: list[str]) -> DataFrame:
        """Deduplicate heavily repeated rows by `dedup_keys`. Rarer duplicates may remain."""
        if not self.narrow:
            return df.dropDuplicates(dedup_keys)
        unsampled = null_safe_join(df, F.broadcast(self.rows), dedup_keys, "left_anti")
        return unsampled.unionByName(self.rows)

    def with_cuts(self, df: DataFrame, keys: Sequence[str], sort_key: str) -> DataFrame:
        """Add `_cuts`, the sorted chunk boundaries of each group sampled more than once."""
        boundaries = summarize(
            self.rows, keys, f"sort_array(collect_list({sort_key})) AS _cuts"
        )
        boundaries = boundaries.where("size(_cuts) > 1")
        if self.narrow:
            return null_safe_join(df, F.broadcast(boundaries), keys, "left")
        salting_options = {
            "spread_by": df.columns,
            "at_most": self.population,
            "match_nulls": True,
        }
        return lookup_join(df, boundaries, keys, "left", **salting_options)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    Chained calls share one shuffle: `Sequences.of(...).annotate(...).where(...).annotate(...)`.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    chunked: bool = False
    few_chunks: bool = False
    narrow: bool = False
    null_keys: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], *, at_most: int
    ) -> Sequences:
        """Split large groups into chunks at sampled boundaries, leaving small groups intact.

        Makes no assumptions about the data distribution. `at_most` is an upper bound on the row
        count of `df`; the source table's row count is sufficient. If the bound is large, `df` is
        checkpointed and counted first.
        """
        if not is_small(df.sparkSession, at_most):
            df = materialize(df)
            at_most = df.count()
        sample = _Sample.draw(df, at_most)
        return cls._cut_at(df, keys, order, sample) if sample else cls(df, keys, order)

    @classmethod
    def of_distinct(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], *, at_most: int
    ) -> Sequences:
        """Split groups like `of`, and deduplicate on the `keys` and `order` columns.

        Duplicates are adjacent after sorting, so dropping them needs no extra shuffle. A heavily
        duplicated row can't be split across chunks, but it will appear in the sample, and sampled
        rows are shuffled only once. `df` is read more than once, so it should be a plain scan or
        cached.
        """
        sequences = cls(df, keys, order)
        if sample := _Sample.draw(df, at_most):
            partially_deduped = sample.without_floods(df, [*keys, *order])
            sequences = cls._cut_at(partially_deduped, keys, order, sample)
        sort_key = f"struct({', '.join(order)})"
        window = cls._window([*keys, *sequences._chunk_columns], order)
        with_previous = sequences.frame.selectExpr(
            "*", f"lag({sort_key}) OVER ({window}) AS _last"
        )
        return replace(
            sequences,
            frame=with_previous.where(f"NOT ({sort_key} <=> _last)").drop("_last"),
        )

    @classmethod
    def _cut_at(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], sample: _Sample
    ) -> Sequences:
        """Split the groups that appear more than once in the sample into chunks."""
        sort_key = f"struct({', '.join(order)})"
        chunked_df = sample.with_cuts(df, keys, sort_key)

        # Binary search for the number of boundaries at or before each row; null in unsplit groups.
        chunked_df = chunked_df.selectExpr("*", "IF(_cuts IS NULL, NULL, 0) AS _chunk")
        for bit in reversed(range(sample.limit.bit_length())):
            boundary_reached = f"get(_cuts, _chunk + {2**bit - 1}) <= {sort_key}"
            chunked_df = chunked_df.withColumn(
                "_chunk", F.expr(f"_chunk + IF({boundary_reached}, {2**bit}, 0)")
            )
        chunked_df = chunked_df.selectExpr(
            "* EXCEPT (_cuts)", "_cuts IS NOT NULL AS _is_cut"
        )
        return cls(
            chunked_df, keys, order, chunked=True, few_chunks=True, narrow=sample.narrow
        )

    @classmethod
    def in_chunks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        chunk_expr: str,
        null_keys: bool = True,
    ) -> Sequences:
        """Split every group into chunks by `chunk_expr`, which must be non-decreasing in `order`.

        Needs no sampling and suits dense values such as offsets. `keys` may be empty. Setting
        `null_keys=False` drops null keys so chunk summaries can be joined without another shuffle.
        """
        chunked_df = df.selectExpr("*", f"{chunk_expr} AS _chunk")
        if not null_keys:
            # Spark infers this filter for the summaries; adding it here lets both sides share a scan.
            chunked_df = chunked_df.where(
                " AND ".join(f"{key} IS NOT NULL" for key in [*keys, "_chunk"])
            )
        return cls(chunked_df, keys, order, chunked=True, null_keys=null_keys)

    def annotate(self, **columns: ChunkedWindowFunction) -> Sequences:
        """Add a column per window function."""
        window = self._window([*self.keys, *self._chunk_columns], self.order)
        within_exprs = {
            name: window_fn.within.format(value=window_fn.value, window=window)
            for name, window_fn in columns.items()
        }
        df = self.frame.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in within_exprs.items())
        )
        if not self.chunked:
            return replace(self, frame=df)

        cross_chunk_df = self._across_chunks(columns)
        join_keys = [*self.keys, "_chunk"]
        if self.null_keys:
            df = null_safe_join(df, cross_chunk_df, join_keys, "left")
        else:
            df = df.join(cross_chunk_df, join_keys, "left")
        merged_cols = {
            name: F.expr(window_fn.merged.format(within=name, across=f"_across_{name}"))
            for name, window_fn in columns.items()
        }
        df = df.withColumns(merged_cols).drop(*(f"_across_{name}" for name in columns))
        return replace(self, frame=df)

    def where(self, condition: str) -> Sequences:
        """Filter rows by `condition`. Subsequent window functions see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def rows(self) -> DataFrame:
        """Return the annotated DataFrame without the internal chunk columns."""
        return self.frame.drop(*self._chunk_columns) if self.chunked else self.frame

    @property
    def _chunk_columns(self) -> list[str]:
        # `_is_cut` is a window partition key so that filters on it are pushed below the window.
        if self.few_chunks:
            return ["_is_cut", "_chunk"]
        return ["_chunk"] if self.chunked else []

    def _across_chunks(self, columns: dict[str, ChunkedWindowFunction]) -> DataFrame:
        """Return one row per chunk with the rest of its group's contribution to each column."""
        sort_key = f"struct({', '.join(self.order)})"
        summaries = summarize(
            self.frame.where("_is_cut") if self.few_chunks else self.frame,
            [*self.keys, "_chunk"],
            *(
                f"{window_fn.summary.format(value=window_fn.value, order=sort_key)} AS {name}"
                for name, window_fn in columns.items()
            ),
        )
        window = self._window(self.keys, ["_chunk"])
        cross_chunk_df = summaries.selectExpr(
            *self.keys,
            "_chunk",
            *(
                f"{window_fn.across.format(value=name, window=window)} AS _across_{name}"
                for name, window_fn in columns.items()
            ),
        )
        return F.broadcast(cross_chunk_df) if self.narrow else cross_chunk_df

    @staticmethod
    def _window(keys: Sequence[str], order: Sequence[str]) -> str:
        partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
        return f"{partition_clause}ORDER BY {', '.join(order)}"
