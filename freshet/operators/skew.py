"""Skew-resistant joins for inputs in which one key accounts for a large share of the rows.

Adaptive query execution only splits a skewed join when both sides come straight from a shuffle.
A typical lookup against a per-key aggregate doesn't qualify, so hot keys are salted here.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
)

from freshet.functions.numbers import in_hash_sample
from freshet.functions.text import quoted
from freshet.operators.grouping import summarize
from freshet.runtime import cached, materialize

# Inputs up to this many rows fit in one task regardless of skew, so they skip skew handling.
SMALL_INPUT_SETTING = "spark.freshet.smallInputRows"
SMALL_INPUT_ROWS = 250_000

# Approximate maximum number of rows per slice when splitting a hot key.
SLICE_ROWS = 500_000

# Hard limit on the number of hot keys or split points, which bounds their broadcast size.
MAX_SLICES = 100_000

# Variable-width rows are broadcast only if their total size is known to be within this limit.
BROADCAST_BYTES = 128 << 20

_FIELD_BYTES = 16
_SLICES_PER_CORE = 16
_SAMPLES_PER_SLICE = 16
_FIXED_WIDTH = (NumericType, BooleanType)


def is_small(spark: SparkSession, rows: int) -> bool:
    return rows <= int(spark.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_ROWS)))


def row_count_bound(rows: DataFrame, at_most: int) -> AbstractContextManager[int]:
    """Return a context that yields `at_most` if small, or caches `rows` and yields their count."""
    return (
        nullcontext(at_most) if is_small(rows.sparkSession, at_most) else cached(rows)
    )


def checkpoint_if_large(rows: DataFrame, at_most: int) -> DataFrame:
    """Checkpoint `rows` for reuse, unless the input is small and cheaper to recompute."""
    return rows if is_small(rows.sparkSession, at_most) else materialize(rows)


def target_rows_per_task(spark: SparkSession, total_rows: int) -> int | None:
    """Return the target rows per task for a single key, or None if the input is small."""
    if is_small(spark, total_rows):
        return None
    balanced_size = total_rows // (
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return max(min(balanced_size, SLICE_ROWS), 2 * total_rows // MAX_SLICES, 1)


def can_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` rows fit in BROADCAST_BYTES, based on the widest of `rows`."""
    length_exprs = []
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            length_exprs.append(f"octet_length({quoted(field.name)})")
        elif not isinstance(field.dataType, AtomicType):
            length_exprs.append(f"octet_length(to_json({quoted(field.name)}))")
    max_row_bytes = _FIELD_BYTES * len(rows.columns)
    if length_exprs:
        variable_bytes_expr = " + ".join(
            f"coalesce({expr}, 0L)" for expr in length_exprs
        )
        max_row_bytes += rows.selectExpr(f"max({variable_bytes_expr})").first()[0] or 0
    return row_count * max_row_bytes <= BROADCAST_BYTES


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `keys` using null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], at_most: int
) -> DataFrame | None:
    """Detect hot keys by sampling, and return each key's hash (`_hot`) and salt count (`_salts`).

    The result has two numeric columns and at most MAX_SLICES rows. Returns None for small inputs.
    """
    rows_per_slice = target_rows_per_task(rows.sparkSession, at_most)
    if rows_per_slice is None:
        return None
    key_cols = [quoted(key) for key in keys]
    fraction = min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)
    sample_df = rows.where(
        in_hash_sample([*key_cols, *map(quoted, spread_by)], fraction)
    )
    salt_count_expr = f"CAST(count(*) / {fraction * rows_per_slice}D AS INT) AS _salts"
    salt_counts_df = summarize(
        sample_df, [f"{_key_hash(rows, keys)} AS _hot"], salt_count_expr
    )
    return (
        salt_counts_df.where("_salts > 1")
        .orderBy(F.desc("_salts"), "_hot")
        .limit(MAX_SLICES)
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    cast_exprs = (
        f"CAST({quoted(key)} AS {rows.schema[key].dataType.simpleString()})"
        for key in keys
    )
    return f"xxhash64({', '.join(cast_exprs)})"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    at_most: int,
    lookup_at_most: int | None = None,
    match_nulls: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to `lookup`, which has few rows per key.

    Hot keys are detected from a hash sample. Their rows are distributed over as many salts as
    needed by hashing the `spread_by` columns, and only their `lookup` rows are replicated. Salts
    depend only on column values, so a retried task partitions its rows the same way.

    `how` is inner, left, left_semi or left_anti. `at_most` is an upper bound on the number of
    `rows`; the source table's row count is sufficient. A `lookup` with only numeric and boolean
    columns is broadcast if `lookup_at_most` shows that it is small, which avoids shuffling `rows`.
    Pass precomputed `hot` keys when joining the same `rows` repeatedly.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if match_nulls
            else left.join(right, on, how)
        )

    if is_small(rows.sparkSession, at_most):
        return join(rows, lookup, list(keys))
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in lookup.schema
    )
    if (
        is_fixed_width
        and lookup_at_most is not None
        and is_small(rows.sparkSession, lookup_at_most)
    ):
        return join(rows, F.broadcast(lookup), list(keys))

    spread_cols = [quoted(name) for name in spread_by]
    hot = F.broadcast(
        detect_hot_keys(rows, keys, spread_by, at_most) if hot is None else hot
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        annotated_df = df.join(hot, F.expr(f"{_key_hash(rows, keys)} = _hot"), "left")
        return annotated_df.selectExpr(
            "* EXCEPT (_hot, _salts)", f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(
        rows, f"pmod(hash({', '.join(spread_cols)}), coalesce(_salts, 1))"
    )
    replicated_df = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")
