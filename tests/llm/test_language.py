import random
from itertools import pairwise, product

import numpy as np
import pytest

from freshet.llm.crf import forward_backward
from freshet.llm.language import (
    fit_language_model,
    detect_text_language,
    detect_word_languages,
)
from freshet.llm.training import SampleBound
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a heavily imbalanced corpus in which every language uses the word "ok"."""
    rng = random.Random(9)
    langs = ["aa"] * 2000 + ["bb", "cc"] * 15
    rows = [
        (
            doc_id,
            " ok ".join(generate_text(rng, 8, lang) for _ in range(6)),
            lang,
            "web",
        )
        for doc_id, lang in enumerate(langs)
    ]
    return fit_language_model(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), SampleBound(40, 1 << 20)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    emissions = rng.normal(0, 2, (3, lengths.sum()))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in filter(len, np.split(np.arange(lengths.sum()), lengths.cumsum())):
        paths = list(product(range(3), repeat=len(positions)))
        transition_scores = [
            sum(map(transitions.item, pairwise(path))) for path in paths
        ]
        path_weights = np.exp(
            emissions[paths, positions].sum(axis=1) + transition_scores
        )
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(emissions, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_word_languages_in_code_switched_text(spark, model):
    rng = random.Random(10)
    expected = [
        lang
        for lang in rng.choices(list(SYLLABLES), k=200)
        for _ in range(rng.randint(2, 9))
    ]
    tokens = [words(rng, 1, lang)[0] for lang in expected]
    docs = documents(spark, [", ".join(tokens).upper()])
    labelled = docs.select(detect_word_languages(model)).first()[0]
    assert [word.word for word in labelled] == tokens
    assert (
        np.mean(
            [word.lang == lang for word, lang in zip(labelled, expected, strict=True)]
        )
        > 0.99
    )


def test_context_disambiguates_word_shared_by_all_languages(spark, model):
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 3, lang)} ok {generate_text(rng, 3, lang)}"
        for lang in SYLLABLES
    ]
    labelled = documents(spark, texts).select(detect_word_languages(model)).collect()
    assert [row[0][3].lang for row in labelled] == list(SYLLABLES)


def test_detects_majority_language_of_full_text(spark, model):
    rng = random.Random(12)
    text = f"{generate_text(rng, 4000, 'aa')} {generate_text(rng, 6000, 'bb')}"
    lang, score = (
        documents(spark, [text]).select(detect_text_language(model)).first()[0]
    )
    assert lang == "bb" and score == pytest.approx(0.6, abs=0.01)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_model(docs)
    actual = docs.select(
        detect_text_language(model), detect_word_languages(model)
    ).collect()
    expected = ["und", "und", "und", "aa", "aa", "bb", "bb"]
    assert [prediction.lang for prediction, _ in actual[:7]] == expected and tuple(
        actual[-1][0]
    ) == ("und", 0)
    assert (
        all(0 <= prediction.score <= 1 for prediction, _ in actual)
        and actual[0][1] == actual[1][1] == []
    )


@pytest.mark.parametrize("texts", [[], [None, "123"]])
def test_language_is_undetermined_without_usable_training_data(spark, texts):
    model = fit_language_model(documents(spark, texts))
    actual = (
        documents(spark, ["words", *texts])
        .select(detect_text_language(model).lang)
        .collect()
    )
    assert {row[0] for row in actual} == {"und"}
