"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderators confirm toxic documents but rarely label non-toxic ones. Given the class prior (the
fraction of toxic documents), the negative-class risk can still be estimated as the risk on
unlabelled text minus the contribution of its toxic documents. Overfitting drives this estimate
below zero, so training applies a non-negative correction (Kiryo et al., 2017).

The model is linear in binary word and word-prefix features. Features aren't normalised by length,
so a few slurs count as much in a long document as in a short one.
"""

from copy import copy
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    from_lists,
    sizes_to_group_ids,
    run_bounds,
    hash_features,
    to_lists,
)
from freshet.llm.corpus import apply_text_udf, temporary_store
from freshet.llm.training import Adam, SampleBound, bounded_sample, sigmoid
from freshet.llm.words import Words

POSITIVE_SAMPLE = SampleBound(rows=8_000, text_bytes=32 << 20)
UNLABELLED_SAMPLE = SampleBound(rows=24_000, text_bytes=96 << 20)

_FEATURE_BITS = 24
_STEM_BYTES = (4, 5, 6, 7, 8)

# A feature is significant if it is overrepresented in toxic text by this many standard errors.
_EVIDENCE_THRESHOLD = 4.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_SPARSITY_PENALTY = 0.05

# Fraction of features dropped per step, so a slur is learned even alongside more common ones.
_DROPOUT = 0.3


class ToxicityModel:
    """Linear model with a `bias` and `weights` for the sorted feature hashes in `features`."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features = features
        self.weights = weights
        self.bias = bias

    def scores(self, batch: pa.Array) -> pa.Array:
        row, feature = _extract_features(batch, self.features)
        weights = self.weights[np.searchsorted(self.features, feature)]
        return pa.array(sigmoid(self.bias + np.bincount(row, weights, len(batch))))


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    positive_sample: SampleBound = POSITIVE_SAMPLE,
    unlabelled_sample: SampleBound = UNLABELLED_SAMPLE,
) -> ToxicityModel:
    """Fit on bounded samples of `confirmed` toxic `doc_id`s (positive) and all `docs` (unlabelled).

    `prior` is the fraction of `docs` that is toxic. Null texts are treated as empty. If either
    sample is empty, or no feature distinguishes them, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share between 0 and 1, not {prior}")
    with temporary_store(docs.sparkSession) as store:
        samples = [
            store(
                bounded_sample(
                    docs, positive_sample, confirmed.select("doc_id").distinct()
                )
            ),
            store(bounded_sample(docs, unlabelled_sample)),
        ]
        features = _select_features(*samples, prior)
        positive, unlabelled = (
            _SparseFeatureMatrix(sample, features) for sample in samples
        )
    return _fit_minimal_model(features, positive, unlabelled, prior)


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column with the toxicity score of the full `text`, from 0 to 1.

    The score depends only on the text, whatever its length, so identical texts and duplicate rows
    get the same score. Null and empty texts get the lowest score.
    """
    return apply_text_udf(model.scores, "double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    return docs.where(toxicity_score(model) < threshold)


def risk_gradients(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the PU risk with respect to each example's margin.

    Uses the sigmoid loss. While the estimated negative-class risk is below zero, a step along these
    gradients raises that estimate instead of lowering the total risk.
    """
    positive_probs = sigmoid(positive_margins)
    unlabelled_probs = sigmoid(unlabelled_margins)
    positive_grads = prior * positive_probs * (1 - positive_probs) / len(positive_probs)
    unlabelled_grads = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_probs)
    if unlabelled_probs.mean() - prior * positive_probs.mean() < 0:
        return positive_grads, -unlabelled_grads
    return -2 * positive_grads, unlabelled_grads


def _extract_features(
    batch: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, feature hash) pairs for a batch of texts."""
    words = Words.of_letters(batch)
    rows = sizes_to_group_ids(words.counts) << _FEATURE_BITS
    pairs = [rows | hash_features(words.hashes(), 0, _FEATURE_BITS)]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.sizes > size)
        stems = words.packed(words.starts[long_words], size)
        pairs.append(rows[long_words] | hash_features(stems, size, _FEATURE_BITS))
    keys = np.concatenate(pairs)
    feature_mask = (1 << _FEATURE_BITS) - 1
    if vocabulary is not None:
        keys = keys[np.isin(keys & feature_mask, vocabulary, kind="table")]
    keys.sort()
    keys = keys[run_bounds(keys)[:-1]]
    return keys >> _FEATURE_BITS, keys & feature_mask


def _feature_lists(vocabulary: np.ndarray | None = None) -> Column:
    def extract_batch(batch: pa.Array) -> pa.Array:
        row, feature = _extract_features(batch, vocabulary)
        return to_lists(
            feature.astype(np.int32), np.bincount(row, minlength=len(batch))
        )

    return apply_text_udf(extract_batch, "array<int>")


def _select_features(
    positives: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Return the sorted hashes of significant features that occur mostly in toxic text."""
    num_positive = positives.count()
    num_unlabelled = unlabelled.count()
    if not (num_positive and num_unlabelled and prior):
        return np.zeros(0, np.int64)
    base_rate = num_positive / (num_positive + num_unlabelled)
    combined = positives.withColumn("toxic", F.lit(1)).union(
        unlabelled.withColumn("toxic", F.lit(0))
    )
    counts = (
        combined.select("toxic", F.explode_outer(_feature_lists()).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.count("feature").alias("seen"))
    )
    excess = F.col("toxic") - base_rate * F.col("seen")
    significant = counts.where(
        excess
        > _EVIDENCE_THRESHOLD * F.sqrt(base_rate * (1 - base_rate) * F.col("seen"))
    )
    mostly_toxic = f"toxic > 1 AND toxic * {2 * prior * num_unlabelled / num_positive}D > seen - toxic"
    selected = significant.where(mostly_toxic).select("feature").toArrow()["feature"]
    return np.sort(selected.to_numpy().astype(np.int64))


class _SparseFeatureMatrix:
    """Sparse binary document-feature matrix of a sample, restricted to the selected features."""

    def __init__(self, sample: DataFrame, features: np.ndarray):
        table = sample.select(
            "doc_id", _feature_lists(features).alias("features")
        ).toArrow()
        hashes, sizes = from_lists(table.sort_by("doc_id")["features"])
        self.count, self.width = len(sizes), len(features)
        self._rows = sizes_to_group_ids(sizes)
        self._columns = np.searchsorted(features, hashes)
        self._shown = np.ones(len(hashes), bool)

    def feature_counts(self) -> np.ndarray:
        return np.bincount(self._columns, minlength=self.width)

    def only(self, feature_mask: np.ndarray) -> Self:
        """Return a copy with the same documents and only the features in `feature_mask`."""
        subset = copy(self)
        entry_mask = feature_mask[self._columns]
        column_map = np.cumsum(feature_mask) - 1
        subset._rows, subset._columns = (
            self._rows[entry_mask],
            column_map[self._columns[entry_mask]],
        )
        subset.width, subset._shown = feature_mask.sum(), self._shown[entry_mask]
        return subset

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each document, without dropout."""
        return np.bincount(self._rows, weights[self._columns], self.count)

    def margins(self, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample a new dropout mask and sum the remaining feature weights of each document."""
        self._shown = rng.random(len(self._rows)) >= _DROPOUT
        return np.bincount(self._rows, self._shown * weights[self._columns], self.count)

    def weight_slopes(self, margin_grads: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._shown * margin_grads[self._rows], self.width
        )


def _fit_minimal_model(
    features: np.ndarray,
    positive: _SparseFeatureMatrix,
    unlabelled: _SparseFeatureMatrix,
    prior: float,
) -> ToxicityModel:
    """Fit on the strong features, falling back to all features if any positive is missed.

    A strong feature stays significant after a continuity correction. The others are rare slurs or
    harmless words that are significant by chance, and dropout trains both as proxies for
    co-occurring slurs. That risk is worth taking only if the strong features miss a toxic document.
    """
    toxic_counts = positive.feature_counts()
    base_rate = positive.count / max(positive.count + unlabelled.count, 1)
    doc_freq = toxic_counts + unlabelled.feature_counts()
    is_strong = (
        toxic_counts - 0.5 - base_rate * doc_freq
        > _EVIDENCE_THRESHOLD * np.sqrt(base_rate * (1 - base_rate) * doc_freq)
    )
    positive_subset = positive.only(is_strong)
    weights, bias = _minimise_risk(positive_subset, unlabelled.only(is_strong), prior)
    if np.all(positive_subset.totals(weights) > max(-bias, 0)):
        return ToxicityModel(features[is_strong], weights, bias)
    return ToxicityModel(features, *_minimise_risk(positive, unlabelled, prior))


def _minimise_risk(
    positive: _SparseFeatureMatrix, unlabelled: _SparseFeatureMatrix, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Weights should be non-negative so that padding can't hide a slur."""
    weights = np.zeros(positive.width)
    rng = np.random.default_rng(0)
    bias = np.array([np.log((prior + 1e-9) / (1 - prior + 1e-9))])
    optimiser = Adam({"weights": weights, "bias": bias})
    for step in range(_TRAINING_STEPS if positive.width else 0):
        positive_grads, unlabelled_grads = risk_gradients(
            bias + positive.margins(weights, rng),
            bias + unlabelled.margins(weights, rng),
            prior,
        )
        weight_grads = positive.weight_slopes(
            positive_grads
        ) + unlabelled.weight_slopes(unlabelled_grads)
        gradients = {
            "weights": weight_grads + _SPARSITY_PENALTY * prior / positive.count,
            "bias": positive_grads.sum() + unlabelled_grads.sum(),
        }
        optimiser.step(
            gradients, _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS))
        )
    return weights, float(bias[0])
