import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from freshet.llm.probminhash import ShingleSets
from tests.llm.corpora import (
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)

TEXT = st.lists(st.sampled_from("aBc"), max_size=25).map(" ".join)


def shingles(text, size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in weight_pairs.items())
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )


def brute_force(texts):
    shingle_sets, cluster_ids = list(map(shingles, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if probability_jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8 - 1e-9:
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@settings(deadline=None)
@given(TEXT, TEXT)
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(left, right):
    shingle_sets = ShingleSets(pa.array(["unrelated", left, right]), 2)
    expected = probability_jaccard(shingles(left, 2), shingles(right, 2))
    assert shingle_sets.similarity(1, 2) == pytest.approx(expected)
    assert shingle_sets.similarity_ceilings(1, 3)[0, 1] >= expected - 1e-6


@pytest.mark.parametrize(
    "left, right",
    [("a b c d", "c d e"), ("a a a a a a b c", "a b b c c c"), ("a", "a a")],
)
def test_signature_collision_rate_approximates_similarity(left, right):
    left_signature, right_signature = ShingleSets(
        pa.array([left, right]), 1
    ).signatures(8192)
    expected = probability_jaccard(shingles(left, 1), shingles(right, 1))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    rng = random.Random(3)
    texts = [generate_text(rng, count) for count in (3, 40, 30_000, 500)]
    batch_signatures = ShingleSets(pa.array(texts), 5).signatures(145)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (ShingleSets(pa.array([text]), 5).signatures(145)[0] == signature).all()


@pytest.mark.parametrize("part_documents", [512, 2])
def test_clusters_match_brute_force(spark, part_documents):
    rng = random.Random(4)
    article = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(10):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 2))
    numbered = " ".join(f"w{n}" for n in range(104))
    texts = (
        edit_chain
        + [mutate_text(rng, article, n % 7) for n in range(50)]
        + [article.upper()]
    )
    texts += [f"{passage} {generate_text(rng, n)}" for n in range(5, 45, 2)]
    texts += [numbered, numbered.partition(" w84")[0], numbered.partition("w20 ")[2]]
    texts += [f"{'spam eggs ham ' * 100} {generate_text(rng, 12)}" for _ in range(3)]
    texts += [generate_text(rng, n) for n in range(20)] + [None, " "]
    rng.shuffle(texts)
    config = SimilarityConfig(part_documents=part_documents)
    clusters_df = cluster_near_duplicates(documents(spark, texts), config)
    assert [
        row.class_id for row in clusters_df.orderBy("doc_id").collect()
    ] == brute_force(texts)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assignments = Counter(map(tuple, cluster_near_duplicates(docs).collect()))
    canonical_ids = [1, 4, 4, 5, 5, 6, None, -(2**63), 2**63 - 1]
    assert assignments == Counter(
        [(2, 1), (3, 1), *zip(canonical_ids, canonical_ids, strict=True)]
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.select("doc_id", "row").collect()) == {
        (n, "own"): 1 for n in canonical_ids
    }


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
