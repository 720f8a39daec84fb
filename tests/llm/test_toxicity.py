"""Tests for the positive-unlabelled toxicity classifier. The "slurs" are made-up nonsense words."""

import random

import numpy as np
import pytest

from freshet.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    risk_gradients,
    toxicity_score,
)
from freshet.llm.training import sigmoid
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

SLURS = ["zorp", "blatchy", "quuxface", "quuxhead", "grimble"]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def scores(docs, model):
    return [row[0] for row in docs.select(toxicity_score(model)).collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus that is 20% toxic, with only a quarter of the positives labelled."""
    rng = random.Random(14)
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(SLURS) if n % 5 == 0 else ''} {generate_text(rng, 30)}"
        for n in range(2000)
    ]
    return fit_toxicity_model(
        documents(spark, texts), ids(spark, range(0, 2000, 20)), prior=0.2
    )


@pytest.mark.parametrize("unlabelled_mean, overfitted", [(0.0, False), (-6.0, True)])
def test_non_negative_pu_risk_gradients_match_finite_differences(
    unlabelled_mean, overfitted
):
    rng = np.random.default_rng(0)
    margins = np.append(rng.normal(2, 1, 5), rng.normal(unlabelled_mean, 1, 9))

    def objective(margins):
        positive_scores = sigmoid(margins[:5])
        unlabelled_scores = sigmoid(margins[5:])
        negative_class_risk = unlabelled_scores.mean() - 0.3 * positive_scores.mean()
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else 0.3 * (1 - positive_scores).mean() + negative_class_risk
        )

    deltas = 1e-6 * np.eye(len(margins))
    expected = [
        (objective(margins + delta) - objective(margins - delta)) / 2e-6
        for delta in deltas
    ]
    assert np.allclose(
        np.append(*risk_gradients(margins[:5], margins[5:], 0.3)), expected
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    rng = random.Random(15)
    toxic = [
        f"{generate_text(rng, n)} {slur.upper()}!"
        for slur in SLURS
        for n in (0, 50, 30_000)
    ]
    non_toxic = [generate_text(rng, n) for n in (*range(100), 30_000)]
    assert min(scores(documents(spark, toxic), model)) > 0.7
    assert max(scores(documents(spark, non_toxic), model)) < 0.3
    filtered_df = drop_toxic(documents(spark, toxic + non_toxic), model, 0.3)
    assert [row.text for row in filtered_df.collect()] == non_toxic


@pytest.mark.parametrize("text, is_slur", [("zorp blat", False), ("blat", True)])
def test_rare_word_is_toxic_unless_common_word_covers_all_positives(
    spark, text, is_slur
):
    positives = ["zorp"] * 18 + [text] * 4
    docs = documents(spark, positives + ["zorp"] * 7 + ["blat"] + ["words"] * 270)
    model = fit_toxicity_model(docs, ids(spark, range(len(positives))), prior=0.1)
    common_score, rare_score, empty_score = scores(
        documents(spark, ["zorp", "blat", ""]), model
    )
    assert common_score > 0.7
    assert (rare_score > 0.7) if is_slur else (rare_score == empty_score < 0.3)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    assert drop_toxic(docs, model, 0.3).collect() == docs.collect()
    edge_case_model = fit_toxicity_model(
        docs, ids(spark, [1, 4, 4, 5, None, 99]), prior=0.4
    )
    assert all(0 <= score <= 1 for score in scores(docs, edge_case_model))


@pytest.mark.parametrize("texts, confirmed", [([], []), (["words"], []), ([], [0])])
def test_score_equals_prior_without_positive_examples(spark, texts, confirmed):
    model = fit_toxicity_model(
        documents(spark, texts), ids(spark, confirmed), prior=0.1
    )
    assert scores(documents(spark, ["words", None]), model) == pytest.approx([0.1, 0.1])
    assert scores(documents(spark, []), model) == []
