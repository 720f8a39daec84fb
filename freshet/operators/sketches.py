"""Probabilistic summaries: a table-backed Bloom filter, HyperLogLog sketches and heavy hitters."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.text import literal, quoted
from freshet.operators.grouping import summarize
from freshet.runtime import create_small_df
from freshet.schemas import LONG, STRING, build_schema

# A split-block Bloom filter (Putze, Sanders and Singler, 2007). Sixteen keys share four 64-bit
# words and set two bits in each: two bytes per key, and about 2 false positives in 1000.
_KEYS_PER_BLOCK = 16
_WORDS = tuple(f"word_{i}" for i in range(4))

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _bloom_probes(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Return each non-null key with its block index and a bit mask for each word."""

    def bit_mask_expr(index: int) -> str:
        return f"shiftleft(1L, CAST(shiftright(_bits, {6 * index}) & 63 AS INT))"

    key_col = quoted(key)
    hashed_df = df.where(f"{key_col} IS NOT NULL").selectExpr(
        key_col, f"xxhash64(1, {key_col}) AS _bits"
    )
    return hashed_df.selectExpr(
        key_col,
        f"pmod(xxhash64(0, {key_col}), {num_blocks}L) AS block",
        *(
            f"{bit_mask_expr(2 * i)} | {bit_mask_expr(2 * i + 1)} AS {word}_mask"
            for i, word in enumerate(_WORDS)
        ),
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null values of `key`, with one row per block.

    The filter is built by an aggregation and probed by a join, so it need not fit on one machine.
    """
    num_blocks = max(math.ceil(df.count() / _KEYS_PER_BLOCK), 1)
    word_exprs = (f"bit_or({word}_mask) AS {word}" for word in _WORDS)
    return summarize(
        _bloom_probes(df, key, num_blocks),
        ["block"],
        *word_exprs,
        f"{num_blocks}L AS blocks",
    )


def might_contain(
    bloom_df: DataFrame, df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Probe the filter per distinct non-null `key`; `output_col` is false if definitely absent."""
    metadata = bloom_df.selectExpr("blocks").first()
    keys_df = df.selectExpr(quoted(key)).distinct()
    probes_df = _bloom_probes(keys_df, key, metadata.blocks if metadata else 1)
    all_bits_set = " AND ".join(
        f"({word} & {word}_mask) <=> {word}_mask" for word in _WORDS
    )
    return probes_df.join(bloom_df, "block", "left").selectExpr(
        quoted(key), f"{all_bits_set} AS {output_col}"
    )


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Build a HyperLogLog sketch per group over the non-null values of each named expression."""
    # Hash the values first, because the sketch would ignore empty strings.
    sketch_exprs = (
        f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS}) AS {name}"
        for name, expr in value_exprs.items()
    )
    return summarize(df, keys, *sketch_exprs)


def estimate_distinct(
    sketches_df: DataFrame, keys: Sequence[str], sketch_cols: Sequence[str]
) -> DataFrame:
    """Merge the sketches by `keys` and estimate the distinct counts for each group."""
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in sketch_cols
    )
    return summarize(sketches_df, keys, *estimate_exprs)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values of string `columns` that occur in at least `min_support` of the rows.

    A first pass with a fixed number of counters (Misra and Gries, 1982) finds at most 2/min_support
    candidates per column, and a second counts only those. The other values are never shuffled.
    Candidates are collected and broadcast as hashes, so their size is independent of value length.
    """
    hashed_df = df.selectExpr(
        *(f"xxhash64({name}) AS {name}" for name in map(quoted, columns))
    )
    frequent_hashes = hashed_df.stat.freqItems(list(columns), min_support / 2).first()
    candidates_df = create_small_df(
        df.sparkSession,
        [
            (column, key_hash)
            for column, hashes in zip(columns, frequent_hashes)
            for key_hash in hashes
        ],
        build_schema(field_name=STRING, key_hash=LONG),
    )
    stack_args = ", ".join(f"{literal(column)}, {quoted(column)}" for column in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (field_name, key_value)"
    )
    unpivoted_df = unpivoted_df.dropna().withColumn("key_hash", F.xxhash64("key_value"))
    counts_df = summarize(
        unpivoted_df.join(
            F.broadcast(candidates_df), candidates_df.columns, "left_semi"
        ),
        ["field_name", "key_value"],
        "count(*) AS estimated_rows",
    )
    return counts_df.where(f"estimated_rows / {max(df.count(), 1)} >= {min_support}D")
