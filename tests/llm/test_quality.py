import random

import numpy as np
import pytest

from freshet.llm.quality import (
    NUM_FEATURES,
    PASSAGE_WORDS,
    ForwardPass,
    QualityModel,
    fit_quality_model,
    passage_attention,
    quality_score,
)
from freshet.llm.training import SampleBound, bounded_sample
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 1.0])
    features = rng.random((7, NUM_FEATURES))
    model = QualityModel(np.zeros(NUM_FEATURES), 0.5, rng)
    model.parameters["scorer"] += rng.normal(size=model.parameters["scorer"].shape)

    def compute_loss(name, delta):
        model.parameters[name] += delta
        scores = ForwardPass(model, features, bag_sizes).scores
        model.parameters[name] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(model, features, bag_sizes).gradients(labels).items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_identifies_low_quality_passage(spark):
    rng = random.Random(13)
    texts = []
    corrupted_index = {}
    for i in range(300):
        passages = [
            generate_text(rng, PASSAGE_WORDS) for _ in range(rng.randint(2, 12))
        ]
        if i % 2:
            corrupted_index[i] = rng.randrange(len(passages))
            passages[corrupted_index[i]] = (
                passages[corrupted_index[i]].upper().replace(" ", "!! ")
            )
        texts.append("\n".join(passages))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA)
    model = fit_quality_model(docs, labels)
    held_out_df = docs.where("doc_id >= 200")
    scored_df = held_out_df.select(
        "doc_id", quality_score(model), passage_attention(model)
    )
    for doc_id, score, weights in scored_df.collect():
        assert (score < 0.3) == (doc_id in corrupted_index) and sum(
            weights
        ) == pytest.approx(1)
        assert (
            doc_id not in corrupted_index
            or np.argmax(weights) == corrupted_index[doc_id]
        )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    label_rows = [
        (1, 0),
        (2, 0),
        (3, None),
        (4, 1),
        (4, 1),
        (5, 1),
        (6, 0),
        (None, 1),
        (99, 1),
    ]
    model = fit_quality_model(docs, spark.createDataFrame(label_rows, LABEL_SCHEMA))
    scores = [row[0] for row in docs.select(quality_score(model)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[1] < 0.3 < scores[3]


def test_score_is_neutral_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert documents(spark, ["words"]).select(quality_score(model)).first()[0] == 0.5
    assert documents(spark, []).select(quality_score(model)).collect() == []


@pytest.mark.parametrize(
    "bound, size", [(SampleBound(7, 10**6), 7), (SampleBound(99, 250), 25)]
)
def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(
    spark, bound, size
):
    docs = documents(spark, ["ten bytes."] * 200)
    sample = sorted(bounded_sample(docs, bound).collect())
    assert len(sample) == size
    assert sample == sorted(
        bounded_sample(docs.union(docs).repartition(5), bound).collect()
    )
