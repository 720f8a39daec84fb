"""Mix sources by temperature sampling, weighting each by a power of its share of the corpus.

An exponent of 1 preserves the original distribution, and 0 weights all sources equally. Each
source's documents are hashed into blocks, which are reshuffled every epoch and read until the token
quota is reached. No document repeats until every document in its source has been sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.corpus import prevent_broadcast, stored, temporary_store, text_or_empty
from freshet.operators.grouping import summarize
from freshet.operators.skew import lookup_join, null_safe_join

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target balance and size of a source mixture.

    `evenness` is the entropy of the source weights divided by the maximum possible entropy. The
    distribution is flattened just enough to reach it, or until the smallest source would exceed
    `max_epochs` epochs. `budget` is the mixture size as a multiple of the corpus size.
    """

    evenness: float = 0.98
    max_epochs: float = 4.0
    budget: float = 0.8
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.evenness <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(f"no mixture can meet {self}")


def choose_exponent(
    shares: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Find the exponent for `target`, given `source_counts[i]` sources of token share `shares[i]`."""

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (source_counts @ shares**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target.evenness * np.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return (
        max(
            _bisect_min_exponent(is_below_target_entropy),
            _bisect_min_exponent(is_within_epoch_limit),
        )
        if len(shares)
        else 1.0
    )


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic `predicate`, or 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def build_mixture_schedule(
    docs: DataFrame, target: MixTarget, token_count: Column | None = None
) -> DataFrame:
    """Return one row per document draw: `doc_id`, `source`, `n_tokens` and a zero-based `epoch`.

    `token_offset` is the offset in the source's token stream, and `progress` is that offset as a
    fraction of the source's `quota`. Ordering by `progress` interleaves sources by `weight`. Each
    source meets its quota to within half a document. `row_key` identifies the row in `docs`.

    `token_count` gives the document size and defaults to the word count plus an end-of-document
    token. It is clamped to at least 1, so null and empty texts are sampled too. A null source is
    treated as a separate source. Duplicate rows are sampled together as one document of their
    combined size. Documents are never truncated, sources of equal size get equal weights, other
    columns are ignored, and an empty corpus produces an empty schedule.
    """
    if token_count is None:
        token_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1
    n_tokens = F.greatest(token_count.cast("long"), F.lit(1)).alias("n_tokens")
    doc_sizes = docs.select(_row_key(), "source", "doc_id", n_tokens)
    with temporary_store(docs.sparkSession) as materialize:
        doc_aggs = "min(doc_id) AS doc_id", "sum(n_tokens) AS n_tokens"
        unique_docs = materialize(
            summarize(doc_sizes, ["row_key", "source"], *doc_aggs)
        )
        source_aggs = "sum(n_tokens) AS tokens", "count(*) AS units"
        source_stats = materialize(summarize(unique_docs, ["source"], *source_aggs))
        join_options = {
            "spread_by": ["row_key"],
            "at_most": unique_docs.count(),
            "match_nulls": True,
        }
        docs_with_quotas = lookup_join(
            unique_docs,
            _compute_quotas(source_stats, target),
            ["source"],
            **join_options,
        )
        return stored(_sample_to_quotas(docs_with_quotas, target.seed))


def mix_sources(
    docs: DataFrame, target: MixTarget, token_count: Column | None = None
) -> DataFrame:
    """Resample `docs` according to `build_mixture_schedule`, preserving all columns."""
    sampled_keys = build_mixture_schedule(docs, target, token_count).select(
        "row_key", "source"
    )
    keyed_docs = docs.select(_row_key(), "source", F.struct("*").alias("row"))
    return null_safe_join(
        keyed_docs, prevent_broadcast(sampled_keys), ["row_key", "source"]
    ).select("row.*")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _compute_quotas(source_stats: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's sampling `weight` and token `quota`.

    Only distinct source sizes are collected to the driver. There are fewer than
    sqrt(2 * total tokens) of them, regardless of the number of sources.
    """
    size_histogram = source_stats.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens = size_histogram["tokens"].to_numpy()
    counts = size_histogram["count"].to_numpy()
    total = max(int(tokens @ counts), 1)
    exponent = choose_exponent(tokens / total, counts, target)
    weight = F.pow(F.col("tokens") / total, exponent) / float(
        counts @ (tokens / total) ** exponent
    )
    quota = F.greatest(F.round(weight * (target.budget * total)).cast("long"), F.lit(1))
    return source_stats.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _sample_to_quotas(docs: DataFrame, seed: int) -> DataFrame:
    """Sample documents from randomly ordered blocks until each source reaches its quota.

    A source of n documents has about sqrt(n) blocks of sqrt(n) documents, which limits each window
    partition to about sqrt(n) rows.
    """
    docs = docs.selectExpr(
        "*", f"pmod(xxhash64(row_key, {seed}), ceil(sqrt(units))) AS block"
    )

    def build_offset_sql(size_col: str, partition_by: str, key_col: str) -> str:
        order_by = f"xxhash64({key_col}, source, epoch, {seed}), {key_col}"
        return f"sum({size_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - {size_col}"

    blocks = (
        summarize(docs, ["source", "block", "tokens", "quota"], "sum(n_tokens) AS size")
        .selectExpr(
            "*", "explode(sequence(0, CAST((quota - 1) DIV tokens AS INT))) AS epoch"
        )
        .selectExpr(
            "*",
            f"epoch * tokens + {build_offset_sql('size', 'source, epoch', 'block')} AS start",
        )
        .where("start < quota")
        .select("source", "block", "epoch", "start")
    )
    quota_cols = "quota", "weight", "exponent"
    offset_expr = f"start + {build_offset_sql('n_tokens', 'source, block, epoch', 'row_key')} AS token_offset"
    return (
        null_safe_join(docs, blocks, ["source", "block"])
        .selectExpr(
            "doc_id", "source", "n_tokens", "epoch", offset_expr, *quota_cols, "row_key"
        )
        .where("2 * token_offset + n_tokens <= 2 * quota")
        .withColumn("progress", F.col("token_offset") / F.col("quota"))
    )
