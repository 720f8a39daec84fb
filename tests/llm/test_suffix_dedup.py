import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.suffix_dedup import find_repeats, remove_repeats
from freshet.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    documents,
    mutate_text,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    starts = ((data, n) for _, data in encoded for n in range(len(data) - length + 1))
    window_counts = Counter(data[start : start + length] for data, start in starts)
    results = Counter()
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removed[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.item)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[
            doc_id, len(data), spans, np.frombuffer(data, np.uint8)[~removed].tobytes()
        ] += 1
    return results


def outcome(repeats_df):
    rows = repeats_df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 11, b"\x00", b"\xff", b"b", b"c"]),
        max_size=25,
    ),
    st.integers(1, 60),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(chunks, depth, bucket_count):
    data = b"".join(chunks)
    starts = np.arange(max(len(data) - depth + 1, 0))
    keys = [(start % bucket_count, data[start : start + depth]) for start in starts]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % bucket_count, depth
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize(
    "length, bucket_excerpts", [(400, 1024), (400, 2), (37, 3), (1, 1)]
)
def test_repeats_match_brute_force(spark, length, bucket_excerpts):
    rng = random.Random(1)
    passage = generate_text(rng, 90, "cc")
    article = generate_text(rng, 400)
    short_passage = generate_text(rng, 200)[:399]
    texts = [
        f"{generate_text(rng, rng.randrange(60))} {passage} {generate_text(rng, n)}"
        for n in range(30)
    ]
    texts += [mutate_text(rng, article, 3) for _ in range(20)]
    texts += [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"{short_passage.upper()}!?",
        f"?{short_passage.upper()}!",
    ]
    texts += [
        "x" * 399,
        "y" * 400,
        "z" * 401,
        "uv" * 201,
        generate_text(rng, 100, "bb") * 2,
    ]
    texts += [
        article[:200],
        article[200:400],
        f"{generate_text(rng, 9000)} {article} {generate_text(rng, 9000)}",
    ]
    repeats_df = find_repeats(documents(spark, texts), length, bucket_excerpts)
    assert outcome(repeats_df) == brute_force(enumerate(texts), length)


def test_handles_edge_case_rows(spark):
    expected = brute_force([row[:2] for row in make_edge_case_rows()], 400)
    assert outcome(find_repeats(make_edge_case_documents(spark))) == expected


def test_remove_repeats_preserves_columns_nulls_and_utf8_boundaries(spark):
    shared = "a passage that both texts have"
    docs = documents(spark, [f"1é{shared}ä2", f"3©{shared}ö4", None, "", "other"])
    docs = docs.selectExpr("'own' AS spans", "*", "7 AS row", "8 AS variant")
    deduped_df = remove_repeats(docs, 20)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["12", "34", None, "", "other"]
    assert {(row.spans, row.row, row.variant) for row in rows} == {("own", 7, 8)}


def test_downstream_filter_does_not_reevaluate_udf(spark, capsys):
    remove_repeats(documents(spark, ["text"])).where("length(text) > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
