import os
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from freshet.llm.automaton import NO_MATCH, AhoCorasickAutomaton
from freshet.llm.pieces import (
    SPACE_MARK,
    decode,
    encode,
    encode_and_verify,
    load_piece_model,
)
from freshet.llm.queries import VOCABULARY_FILE, load_default_vocabulary
from tests.compare import run_duckdb_query
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

LETTERS = st.lists(st.sampled_from([0, 63, 64, 255]), min_size=1, max_size=5).map(bytes)
PIECE = st.integers(259, 31_999) | st.integers(259, 400)
EDGE_CASE_TEXT = st.sampled_from(["<s>", "<0x41>", " ▁ a▁", "é" * 200])


@pytest.fixture(scope="module")
def model():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@settings(deadline=None)
@given(
    st.lists(LETTERS, unique=True, max_size=8),
    st.lists(LETTERS, max_size=8).map(b"".join),
)
def test_output_links_list_all_patterns_ending_at_each_position(patterns, text):
    automaton = AhoCorasickAutomaton({pattern: n for n, pattern in enumerate(patterns)})
    for end, state in enumerate(automaton.walk(text), 1):
        matches, match = [], automaton.longest[state]
        while match != NO_MATCH:
            matches.append(patterns[match])
            match = automaton.shorter[match]
        assert matches == sorted(
            filter(text[:end].endswith, patterns), key=len, reverse=True
        )


def test_unigram_segmentation_maximises_total_score(model_file, library):
    model = load_piece_model(model_file, merging=False)
    scores = {
        library.id_to_piece(n): library.get_score(n) for n in range(259, len(library))
    }

    @cache
    def compute_best_score(text):
        prefixes = [text[:size] for size in range(1, min(len(text), 16) + 1)]
        totals = (
            scores[prefix] + compute_best_score(text[len(prefix) :])
            for prefix in prefixes
            if prefix in scores
        )
        return max(totals, default=0)

    rng = random.Random(7)
    texts = [
        generate_text(rng, 12, lang) for lang in ("aa", "bb", "cc") for _ in range(20)
    ]
    texts += [
        "internationalisation",
        "two  spaces   and more    ",
        "in" * 90,
        "-" * 150,
    ]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist(), strict=True):
        assert sum(map(library.get_score, ids)) == compute_best_score(
            f" {text}".replace(" ", SPACE_MARK)
        )


@settings(deadline=None)
@given(texts=st.lists(st.text() | EDGE_CASE_TEXT, max_size=5))
def test_encode_decode_round_trips_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert model.decode(ids).to_pylist() == texts
    assert [library.decode(row) if row else "" for row in ids.to_pylist()] == texts


@settings(deadline=None, max_examples=50)
@given(parts=st.lists(st.tuples(PIECE, st.integers(1, 40))))
def test_encode_matches_sentencepiece_on_arbitrary_piece_sequences(
    model, library, parts
):
    text = "".join(
        library.id_to_piece(piece_id) * repeats for piece_id, repeats in parts
    )
    texts = [
        text.replace(SPACE_MARK, separator) for separator in (" ", "", "\n\U000e0041")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_sample_documents(model, library, shop_dir):
    texts = [
        row["text"] for row in run_duckdb_query(shop_dir, "SELECT text FROM documents")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decodes_sentencepiece_token_ids(model, library):
    texts = ["Hello, wörld!\n\t語 🙂", "  indented"]
    ids = library.encode(texts, add_bos=True, add_eos=True)
    assert model.decode(pa.array(ids)).to_pylist() == texts


def test_decodes_edge_case_token_ids(model, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = pa.array(
        [None, [], [lead_byte_id], [None], [-1], [10**6], [0]], pa.list_(pa.int32())
    )
    assert model.decode(ids).to_pylist() == ["", "", "�", *["⁇ "] * 4]


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = encode_and_verify(docs, model).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in make_edge_case_rows()]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert rows[0].token_ids == rows[1].token_ids == []
    decoded = docs.select(decode(model, encode(model))).collect()
    assert [row[0] for row in decoded] == [
        row[1] or "" for row in make_edge_case_rows()
    ]


def test_handles_empty_input(spark, model):
    assert encode_and_verify(documents(spark, []), model).collect() == []
