"""Near-duplicate clustering with ProbMinHash LSH, exact verification and connected components.

Identical texts are deduplicated before banding. Documents that share a band form a bucket. A task
verifies a bucket's candidate pairs exactly and returns a spanning forest instead of all matches.

A bucket too large for one task is partitioned. Each band partitions its documents differently, so a
large cluster of near-duplicates is connected at linear cost. Documents outside the bucket's largest
cluster are then compared against its other partitions, unless they have too much unique content to
reach the similarity threshold. No candidate is dropped unchecked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    chunk_slices,
    run_bounds,
    to_lists,
)
from freshet.llm.corpus import (
    Materializer,
    map_groups,
    map_chunks,
    prevent_broadcast,
    stored,
    temporary_store,
    text_or_empty,
    texts,
)
from freshet.llm.probminhash import ShingleSets
from freshet.llm.words import CHUNK_BYTES, text_bytes
from freshet.operators.graphs import connected_components
from freshet.operators.grouping import latest, summarize
from freshet.operators.skew import lookup_join

# When sizing bucket partitions, a text counts as one document per this many bytes (minimum one).
_BYTES_PER_SLOT = 4096

_ROUNDING_TOLERANCE = 1e-9
_UPPER_BOUND_TOLERANCE = 1e-4

_salted_join = partial(lookup_join, spread_by=["doc_id"])


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose probability Jaccard similarity is at least `threshold`.

    Each LSH band has `band_size` registers. The band count is chosen so that the false negative
    rate at the threshold is at most `miss`. `part_documents` affects task size but not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    miss: float = 1e-5
    part_documents: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                f"the threshold and the chance of a miss are shares: {self}"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_size
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    Null, empty and blank texts form one cluster. Rows that share an id are treated as one document,
    using the text with the greatest digest. Rows with a null id get a null `class_id`. The
    threshold is inclusive. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    assignments = (
        texts(docs)
        .select("doc_id")
        .join(_find_duplicates(docs, rule), "doc_id", "left")
    )
    return assignments.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster, plus all rows with a null id.

    Clusters are defined by `cluster_near_duplicates`. Rows that share an id are deduplicated.
    """
    digest = F.sha2(text_or_empty(), 256).alias("digest")
    keyed_docs = docs.select("doc_id", digest, F.struct("*").alias("row"))
    duplicates = prevent_broadcast(_find_duplicates(docs, rule))
    canonical_docs = keyed_docs.dropna(subset="doc_id").join(
        duplicates, "doc_id", "left_anti"
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("digest"))
    )
    deduplicated = (
        canonical_docs.withColumn("copy", row_num).where("copy = 1").select("row.*")
    )
    return deduplicated.union(docs.where("doc_id IS NULL"))


def _find_duplicates(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `class_id` for all documents except the smallest id in each cluster."""
    corpus = (
        texts(docs)
        .dropna()
        .selectExpr(
            "doc_id",
            "make_valid_utf8(text) AS text",
            "unhex(sha2(text, 256)) AS digest",
            f"greatest(octet_length(text) DIV {_BYTES_PER_SLOT}, 1) AS places",
        )
    )
    with temporary_store(docs.sparkSession) as materialize:
        schema = "doc_id long, digest binary, places long, buckets array<long>"
        sketches = map_chunks(corpus, partial(_compute_lsh_buckets, rule), schema)
        sketches = materialize(latest(sketches, ["doc_id"], ["digest"]))
        num_docs = sketches.count()
        unique_sketches = materialize(latest(sketches, ["digest"], ["~doc_id"]))
        canonical_ids = unique_sketches.selectExpr("digest", "doc_id AS first_id")
        id_mapping = _salted_join(sketches, canonical_ids, ["digest"], at_most=num_docs)

        clusters = _cluster_texts(
            corpus,
            _bucket_members(unique_sketches, num_docs, rule, materialize),
            rule,
            materialize,
        )
        clusters = clusters.selectExpr("node AS first_id", "component")
        assignments = _salted_join(
            id_mapping, clusters, ["first_id"], "left", at_most=num_docs
        )
        assignments = assignments.selectExpr(
            "doc_id", "coalesce(component, first_id) AS class_id"
        )
        return stored(assignments.where("class_id != doc_id"))


def _compute_lsh_buckets(
    rule: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    num_registers = rule.bands * rule.band_size
    signatures = ShingleSets(rows["text"], rule.shingle_words).signatures(num_registers)
    register_hashes = mix64(
        signatures + np.arange(num_registers, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    buckets = register_hashes.reshape(-1, rule.band_size).sum(axis=1).view(np.int64)
    bucket_lists = to_lists(buckets, np.full(len(rows), rule.bands))
    return rows.drop_columns("text").append_column("buckets", bucket_lists)


def _bucket_members(
    sketches: DataFrame,
    num_docs: int,
    rule: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the members of each multi-document `bucket`, with its partition count as `parts`.

    Single-partition buckets with identical members are deduplicated.
    """
    memberships = sketches.selectExpr("doc_id", "places", "explode(buckets) AS bucket")
    buckets = summarize(
        memberships,
        ["bucket"],
        "count(*) AS size",
        f"ceil(sum(places) / {rule.part_documents}) AS parts",
        "bit_xor(xxhash64(doc_id)) AS roster",
    ).where("size > 1")
    dedup_keys = ["size", "parts", "IF(parts = 1, roster, bucket)"]
    buckets = materialize(
        summarize(buckets, dedup_keys, "min(bucket) AS bucket").select(
            "bucket", "parts"
        )
    )
    return materialize(
        _salted_join(memberships, buckets, ["bucket"], at_most=num_docs * rule.bands)
    )


def _cluster_texts(
    corpus: DataFrame,
    members: DataFrame,
    rule: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the `component` of each matched `node`, omitting each component's smallest node."""
    candidates = corpus.select("doc_id", "text").join(
        prevent_broadcast(members), "doc_id", "left_semi"
    )
    candidates = materialize(latest(candidates, ["doc_id"], ["sha2(text, 256)"]))

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = summarize(tiles, ["doc_id", "class_id"], "collect_list(tile) AS tiles")
        tile_texts = candidates.join(prevent_broadcast(tiles), "doc_id")
        tile_texts = tile_texts.selectExpr("explode(tiles) AS tile", "class_id", "text")
        edges = map_groups(
            tile_texts,
            "tile",
            partial(_verify_candidate_edges, rule),
            "node long, other long",
        )
        return materialize(edges)

    def find_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges, at_most=edges.count())

    tile_expr = "xxhash64(bucket, pmod(xxhash64(doc_id, bucket), parts)) AS tile"
    clusters = find_components(
        verify_tiles(members.selectExpr("doc_id", "doc_id AS class_id", tile_expr))
    )
    split_members = members.where("parts > 1")
    if split_members.isEmpty():
        return clusters

    isolated_docs = _find_isolated_docs(
        candidates.join(split_members, "doc_id", "left_semi"), rule
    )
    split_members = split_members.join(isolated_docs, "doc_id", "left_anti")
    split_members = split_members.join(
        clusters.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    split_members = materialize(
        split_members.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    edges = verify_tiles(_remaining_tiles(split_members, rule, materialize))
    return clusters if edges.isEmpty() else find_components(edges.union(clusters))


def _find_isolated_docs(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the `doc_id`s with too much weight in unique shingles to match any other document."""

    def explode_shingles(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingles = ShingleSets(rows["text"], rule.shingle_words)
        shares = shingles.weights / shingles.totals[shingles.texts]
        columns = [
            shingles.hashes.view(np.int64),
            rows["doc_id"].take(shingles.texts),
            shares,
        ]
        return pa.record_batch(columns, ["shingle", "doc_id", "share"])

    shingle_stats = summarize(
        map_chunks(docs, explode_shingles, "shingle long, doc_id long, share double"),
        ["shingle"],
        "count(*) AS holders",
        "min(doc_id) AS doc_id",
        "min(share) AS share",
    )
    unique_shares = summarize(
        shingle_stats.where("holders = 1"), ["doc_id"], "sum(share) AS share"
    )
    return unique_shares.where(
        F.col("share") > 1 - rule.threshold + _UPPER_BOUND_TOLERANCE
    ).select("doc_id")


def _remaining_tiles(
    members: DataFrame, rule: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Pair each partition outside a bucket's largest cluster with every partition of the bucket."""
    cluster_sizes = summarize(members, ["bucket", "class_id"], "sum(places) AS places")
    split_plans = summarize(
        cluster_sizes,
        ["bucket"],
        "max_by(class_id, struct(places, class_id)) AS main_class",
        f"ceil(max(places) / {rule.part_documents}) AS main_parts",
        f"ceil((sum(places) - max(places)) / {rule.part_documents}) AS stray_parts",
    )
    split_plans = materialize(split_plans.where("stray_parts > 0"))
    members = lookup_join(
        members, split_plans, ["bucket"], spread_by=["doc_id"], at_most=members.count()
    )
    is_main = "class_id = main_class"
    doc_hash = "xxhash64(doc_id)"
    partition_pairs = members.selectExpr(
        "*",
        f"IF({is_main}, stray_parts + pmod({doc_hash}, main_parts), pmod({doc_hash}, stray_parts)) AS own",
        f"explode(sequence(0L, stray_parts + IF({is_main}, 0, main_parts) - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    return partition_pairs.selectExpr("doc_id", "class_id", tile_expr)


def _verify_candidate_edges(
    rule: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Verify each tile and yield an edge from every merged cluster to its component's lowest id."""
    bounds = run_bounds(tiles["tile"].to_numpy())
    for chunk in chunk_slices(
        np.diff(text_bytes(tiles["text"])[1][bounds]), CHUNK_BYTES
    ):
        rows = tiles[bounds[chunk.start] : bounds[chunk.stop]]
        shingles = ShingleSets(rows["text"], rule.shingle_words)
        original_ids = rows["class_id"].to_numpy()
        merged_ids = original_ids.copy()
        for start, stop in pairwise(
            bounds[chunk.start : chunk.stop + 1] - bounds[chunk.start]
        ):
            _merge_clusters(shingles, start, merged_ids[start:stop], rule.threshold)
        edges = np.unique(
            np.column_stack([original_ids, merged_ids])[original_ids != merged_ids],
            axis=0,
        )
        yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})


def _merge_clusters(
    shingles: ShingleSets, start: int, cluster_ids: np.ndarray, threshold: float
) -> None:
    """Merge the `cluster_ids` of matching texts in place. `start` is the first text's index."""
    upper_bounds = shingles.similarity_ceilings(start, start + len(cluster_ids))
    is_candidate = np.triu(upper_bounds >= threshold - _UPPER_BOUND_TOLERANCE, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            if (
                low < high
                and shingles.similarity(start + i, start + j)
                >= threshold - _ROUNDING_TOLERANCE
            ):
                cluster_ids[cluster_ids == high] = low
