import math

import numpy as np
import pytest

from freshet.llm.bit_sliced import SlicedBlock
from freshet.llm.vector_search import build_index, quantise, top_k

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "count, width, spread", [(1, 1, 3), (64, 3, 1), (333, 7, 200), (90, 4, 2**30)]
)
def test_block_search_matches_brute_force(count, width, spread):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count)
    vectors = rng.integers(-spread, spread + 1, (count, width))
    vectors[0] = 0
    batches = SlicedBlock.build(ids, vectors).search(ids, vectors, 5, skip_own=True)
    actual = [row for batch in batches for row in zip(*batch, strict=True)]
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(rows, rows, 5)
    ]
    assert sorted(actual) == sorted(expected)


def test_multi_block_search_handles_edge_case_rows(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        (n, rng.normal(0, 0.2, 6).astype(np.float32).tolist()) for n in range(120)
    ]
    valid_rows += [(n, valid_rows[0][1]) for n in range(120, 180)]
    valid_rows += [
        valid_rows[10],
        (190, []),
        (200, [0.5]),
        (210, [1e6] * 9),
        (211, [1e9, -1e9]),
    ]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (340, [1e30]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, (None, [1.0])], EMBEDDING_SCHEMA
    )
    vectors = quantise(df.selectExpr("*", "1 AS vector", "2 AS block", "3 AS x"))
    index = build_index(vectors, block_rows=50)
    neighbours_df = top_k(index, vectors.where("vec_id % 10 = 0"), 5, block_rows=8)

    rows = [(n, tuple(math.floor(256 * x) for x in vector)) for n, vector in valid_rows]
    queries = {row for row in rows if row[0] % 10 == 0}
    assert index.count() == 4
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force(rows, queries, 5)


def test_scores_saturate_on_int64_overflow():
    block = SlicedBlock.build(np.arange(3), np.array([[2**60], [-(2**60)], [3]]))
    [(_, vec_ids, scores)] = block.search(
        np.array([9]), np.array([[2**60]]), 5, skip_own=True
    )
    assert dict(zip(vec_ids, scores, strict=True)) == {
        0: 2**63 - 1,
        1: -(2**63),
        2: 3 * 2**60,
    }


@pytest.mark.parametrize("count", [0, 1, 3])
def test_top_k_handles_fewer_than_k_rows(spark, count):
    vectors = quantise(
        spark.createDataFrame([(n, [1.0]) for n in range(count)], EMBEDDING_SCHEMA)
    )
    assert top_k(build_index(vectors), vectors, 5).count() == count * (count - 1)
