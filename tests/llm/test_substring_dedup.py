import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.substring_dedup import Block, Factor, factorise, find_copied_spans
from tests.llm.corpora import (
    documents,
    mutate_text,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

WORDS = st.lists(st.sampled_from([b"a", b"b"]), max_size=30)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def get_covered_positions(words, is_duplicate, size):
    starts = [
        start
        for start, window in enumerate(windows(words, size))
        if is_duplicate(window)
    ]
    return {start + offset for start in starts for offset in range(size)}


def brute_force(rows, size):
    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_id |= dict.fromkeys(windows(split(text), size), doc_id)

    def deduplicate(doc_id, words):
        removed = get_covered_positions(
            words,
            lambda window: doc_id is not None and min_doc_id[window] < doc_id,
            size,
        )
        retained_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        return doc_id, len(words), len(removed), retained_text

    return Counter(deduplicate(doc_id, split(text)) for doc_id, text in rows)


def outcome(rows):
    return Counter(
        (r.doc_id, r.n_words, sum(stop - start for start, stop in r.spans), r.kept)
        for r in rows
    )


@settings(deadline=None)
@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 5))
def test_factors_cover_exactly_the_windows_found_in_reference(words, blocks, size):
    factors = factorise(
        words, [Block(n, 0, block) for n, block in enumerate(blocks)], size
    )
    reference_windows = {window for block in blocks for window in windows(block, size)}
    covered = {
        position for factor in factors for position in range(factor.start, factor.stop)
    }
    assert covered == get_covered_positions(words, reference_windows.__contains__, size)


def test_finds_match_crossing_factor_boundary():
    reference = [Block(1, 0, b"a b c d".split()), Block(2, 64, b"x c d e".split())]
    factors = factorise(b"a b c d e f".split(), reference, 3)
    assert factors == [Factor(0, 4, 1, 0), Factor(2, 5, 2, 65)]


@pytest.mark.parametrize(
    "size, shard_text_bytes", [(13, 1 << 22), (13, 300), (2, 5000)]
)
def test_spans_match_brute_force(spark, size, shard_text_bytes):
    rng = random.Random(2)
    passage = generate_text(rng, 13, "cc")
    article = generate_text(rng, 300)
    short_passage = generate_text(rng, 12, "bb")
    texts = [
        f"{generate_text(rng, rng.randrange(150))}\n{passage}\t {generate_text(rng, n)}"
        for n in range(40)
    ]
    texts += [mutate_text(rng, article, 8) for _ in range(20)] + [article, article]
    texts += [
        f"< {short_passage} >",
        f"[ {short_passage} ]",
        f"{generate_text(rng, 20)} " * 3,
    ]
    texts.append(passage.replace(" ", "\N{NO-BREAK SPACE}"))
    texts += [
        f"{generate_text(rng, 20_000)} {article}",
        "la " * 500,
        "la " * 14,
        passage.upper(),
    ]
    rng.shuffle(texts)
    rows = find_copied_spans(documents(spark, texts), size, shard_text_bytes).collect()
    assert outcome(rows) == brute_force(list(enumerate(texts)), size)

    words = list(map(split, texts))
    for row in rows:
        for start, stop, source_id, source_start in row.factors:
            assert source_id < row.doc_id
            assert (
                words[row.doc_id][start:stop]
                == words[source_id][source_start : source_start + stop - start]
            )


def test_handles_edge_case_rows(spark):
    duplicates_df = make_edge_case_documents(spark).where(
        "doc_id IS NULL OR doc_id BETWEEN 4 AND 5"
    )
    docs = make_edge_case_documents(spark).unionByName(
        duplicates_df.drop("doc_id").selectExpr("*", "9L AS doc_id")
    )
    rows = [row[:2] for row in make_edge_case_rows()]
    rows += [(9, text) for doc_id, text in rows if doc_id in (None, 4, 5)]
    assert outcome(find_copied_spans(docs).collect()) == brute_force(rows, 13)


@pytest.mark.parametrize("texts", [[], [None, "", "too short"]])
def test_handles_input_without_full_windows(spark, texts):
    rows = find_copied_spans(documents(spark, texts)).collect()
    assert outcome(rows) == brute_force(list(enumerate(texts)), 13)
