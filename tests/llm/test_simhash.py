import random
from collections import defaultdict

import pytest

from freshet.llm.simhash import (
    compute_fingerprints,
    find_similar_fingerprints,
    extract_weighted_terms,
)
from tests.llm.corpora import (
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_bits_match_weighted_majority_of_term_hashes(spark):
    docs = make_edge_case_documents(spark)
    bit_sums = defaultdict(lambda: [0] * 64)
    terms_df = extract_weighted_terms(docs).selectExpr(
        "doc_id", "xxhash64(term)", "weight"
    )
    for doc_id, bits, weight in terms_df.collect():
        for bit in range(64):
            bit_sums[doc_id][bit] += weight if bits >> bit & 1 else -weight
    expected = {
        doc_id: sum(1 << bit for bit, total in enumerate(totals) if total > 0)
        for doc_id, totals in bit_sums.items()
    }
    assert {
        doc_id: bits % 2**64 for doc_id, bits in compute_fingerprints(docs).collect()
    } == expected
    assert expected[1] == expected[2] == expected[3] == 0


def test_hamming_distance_increases_with_edit_count(spark):
    rng = random.Random(5)
    text = " ".join(f"word{n}" for n in range(600))
    texts = [
        text,
        text.upper(),
        mutate_text(rng, text, 3),
        mutate_text(rng, text, 200),
        generate_text(rng, 600),
    ]
    fingerprints = dict(compute_fingerprints(documents(spark, texts)).collect())
    case_only, few_edits, many_edits, unrelated = (
        hamming_distance(fingerprints[0], fingerprints[n]) for n in range(1, 5)
    )
    assert case_only == 0 and few_edits <= 6 < many_edits < unrelated


@pytest.mark.parametrize(
    "radius, key_blocks, part_rows", [(3, 3, 512), (3, 1, 8), (6, 2, 32)]
)
def test_finds_all_fingerprints_within_hamming_radius(
    spark, radius, key_blocks, part_rows
):
    rng = random.Random(6)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    perturbed = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    ]
    fingerprints = [(bits + 2**63) % 2**64 - 2**63 for bits in perturbed]
    df = spark.createDataFrame(
        [(bits,) for bits in [*fingerprints, None]], "fingerprint long"
    )
    expected = {
        query: sorted(
            {fp for fp in fingerprints if 0 < hamming_distance(query, fp) <= radius}
        )
        for query in fingerprints
    }
    actual = dict(
        find_similar_fingerprints(df, radius, key_blocks, part_rows).collect()
    )
    assert actual == {
        query: neighbours for query, neighbours in expected.items() if neighbours
    }


def test_handles_empty_input(spark):
    assert (
        find_similar_fingerprints(compute_fingerprints(documents(spark, []))).collect()
        == []
    )
