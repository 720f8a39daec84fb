"""Exact top-k search by integer inner product, over a bit-sliced index stored as a DataFrame.

Index rows and queries are both hashed by id into blocks, so duplicate vectors cause no skew and
neither side is broadcast. A task scores one query block against one index block at a time and
emits only `k` rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import from_lists, sizes_to_group_ids, concat_ranges
from freshet.llm.bit_sliced import SlicedBlock
from freshet.llm.corpus import prevent_broadcast, stored

_TILES_PER_TASK = 32


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each x in `embedding` to floor(`scale` * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A component
    is treated as infinite if it needs more than 61 bits. Other columns are ignored.
    """
    scaled = f"transform(embedding, x -> CAST(x AS DOUBLE) * {scale})"
    in_range = f"forall({scaled}, x -> abs(x) < {2.0**61}D)"
    return embeddings.where(f"vec_id IS NOT NULL AND {in_range}").selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"transform({scaled}, x -> floor(x)) AS vector",
    )


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build an index with one row per block of about `block_rows` quantised vectors.

    Each row holds the block's `ids`, `floor` and `slices`. The index is an ordinary table that can
    be saved and searched again later.
    """

    def build_block(rows: pa.Table) -> pa.Table:
        block = SlicedBlock.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
        )
        return pa.table(
            {
                "block": rows["block"][:1],
                "ids": [block.ids],
                "floor": [block.floor],
                "slices": [block.slices.tobytes()],
            }
        )

    schema = "block long, ids array<long>, floor array<long>, slices binary"
    blocks, _ = _assign_blocks(vectors, block_rows, "block")
    return stored(blocks.groupBy("block").applyInArrow(build_block, schema))


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Find the `k` highest inner products for each quantised query.

    Returns `query_id`, `rank`, `vec_id` and `score`, with ties broken by ascending `vec_id`. With
    `exclude_self`, a query never matches its own id. Shorter vectors are zero-padded. Queries are
    deduplicated, but duplicate index rows are ranked separately. The result is empty if either
    input is empty. Scores are clamped to the 64-bit range.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, floor, slices, query_block in zip(*batch.columns, strict=True):
                bitmaps = np.frombuffer(slices.as_py(), np.uint64)
                block = SlicedBlock(
                    ids.values.to_numpy(), floor.values.to_numpy(), bitmaps
                )
                query_ids, vectors = query_block.values.flatten()
                weights = _to_padded_matrix(vectors, len(block.floor))
                for matches in block.search(
                    query_ids.to_numpy(), weights, k, exclude_self
                ):
                    yield pa.record_batch(
                        list(matches), ["query_id", "vec_id", "score"]
                    )

    query_blocks, num_query_blocks = _assign_blocks(queries, block_rows, "query_block")
    num_index_blocks = 1 + (index.agg(F.max("block")).first()[0] or 0)
    tile_keys = ["block", "query_block"]
    num_tiles = num_index_blocks * num_query_blocks
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_tiles, 2 * parallelism), num_tiles // _TILES_PER_TASK)

    def replicate_blocks(
        blocks: DataFrame, other_block_col: str, num_copies: int
    ) -> DataFrame:
        other_block_ids = F.expr(f"explode(sequence(0L, {num_copies - 1}L))")
        return blocks.withColumn(other_block_col, other_block_ids).repartition(
            num_partitions, *tile_keys
        )

    query_set = F.collect_set(F.struct("vec_id", "vector")).alias("asked")
    query_blocks = replicate_blocks(
        query_blocks.groupBy("query_block").agg(query_set), "block", num_index_blocks
    )
    tiles = replicate_blocks(index, "query_block", num_query_blocks).join(
        prevent_broadcast(query_blocks), tile_keys
    )
    candidates = tiles.select("ids", "floor", "slices", "asked").mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_rows: int, block_col: str
) -> tuple[DataFrame, int]:
    num_blocks = max(-(-vectors.count() // block_rows), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias(block_col)
    return vectors.select(block, "vec_id", "vector"), num_blocks


def _to_padded_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as zero-padded rows.

    Components beyond `width` are truncated, since they would only be multiplied by zero.
    """
    values, sizes = from_lists(vectors)
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 1)), np.int64)
    matrix[sizes_to_group_ids(sizes), concat_ranges(0, sizes)] = values
    return matrix[:, :width]
