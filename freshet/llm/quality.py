"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

Labels are per document, but a single passage can determine them, so each document is modelled as a
bag of passages. Each passage is encoded, gated attention learns passage weights from the document
labels, and the weighted mean of the encodings is scored. Texts are never truncated.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    sizes_to_offsets,
    split_evenly,
    from_lists,
    sizes_to_group_ids,
    concat_ranges,
    to_lists,
)
from freshet.llm.corpus import apply_text_udf
from freshet.llm.training import Adam, SampleBound, bounded_sample, sigmoid
from freshet.llm.words import Words, text_bytes

TRAINING_SAMPLE = SampleBound(rows=8_000, text_bytes=24 << 20)
PASSAGE_WORDS = 64

_BYTE_CLASSES = [
    *(bytes([code]) for code in (string.punctuation + " \t\n").encode()),
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    bytes(range(0x80)),
]
_BYTE_TO_CLASS = np.argmax(
    [[code in byte_class for byte_class in _BYTE_CLASSES] for code in range(256)],
    axis=1,
)
_WORD_LENGTH_BINS = 16
NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTH_BINS + 5

_ENCODER_DIM = 32
_ATTENTION_DIM = 16
_TRAINING_STEPS = 800
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


def extract_passage_features(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the number of passages per text (at least one).

    Features capture form rather than topic or language: character classes, word lengths and
    repetition.
    """
    words = Words.between_spaces(batch)
    bag_sizes, passage_sizes = split_evenly(words.counts, PASSAGE_WORDS)
    passage_ids = sizes_to_group_ids(passage_sizes)
    hashes = words.hashes()

    byte_bounds = np.append(words.starts, len(words.data))[
        sizes_to_offsets(passage_sizes)
    ]
    byte_bounds[sizes_to_offsets(bag_sizes)] = text_bytes(batch)[1]
    byte_class_hist = _normalized_histograms(
        _BYTE_TO_CLASS[words.data], np.diff(byte_bounds), len(_BYTE_CLASSES)
    )
    word_length_hist = _normalized_histograms(
        np.minimum(words.sizes, _WORD_LENGTH_BINS) - 1, passage_sizes, _WORD_LENGTH_BINS
    )

    is_adjacent_repeat, is_repeated_trigram = np.zeros((2, len(hashes)), bool)
    is_adjacent_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        passage_ids[1:] == passage_ids[:-1]
    )
    trigram_hashes, counts = words.window_hashes(3)
    is_repeated_trigram[concat_ranges(sizes_to_offsets(words.counts)[:-1], counts)] = (
        _is_repeated_in_group(trigram_hashes, sizes_to_group_ids(counts))
    )
    repeat_masks = (
        is_adjacent_repeat,
        is_repeated_trigram,
        _is_repeated_in_group(hashes, passage_ids),
    )
    repeat_rates = [
        _normalized_histograms(mask, passage_sizes, 2)[:, 1] for mask in repeat_masks
    ]

    length_features = [
        passage_sizes / PASSAGE_WORDS,
        np.repeat(np.log1p(words.counts) / 10, bag_sizes),
    ]
    features = np.column_stack(
        [byte_class_hist, word_length_hist, *repeat_rates, *length_features]
    )
    return np.sqrt(features, dtype=np.float32), bag_sizes


def _normalized_histograms(
    bin_ids: np.ndarray, group_sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the fraction of each group's items that falls in each of `num_bins` bins."""
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * num_bins, group_sizes) + bin_ids
    )
    counts = np.bincount(flat_indices, minlength=len(group_sizes) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(group_sizes, 1)[:, None]


def _is_repeated_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their group."""
    codes = (
        pa.array(hashes + group_ids.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(codes)[codes] > 1


class QualityModel:
    """A passage encoder, gated attention and scoring layer, with named weights in `parameters`."""

    def __init__(
        self, feature_mean: np.ndarray, base_rate: float, rng: np.random.Generator
    ):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.centre = feature_mean
        self.parameters = {
            "encoder": init_weights(NUM_FEATURES, _ENCODER_DIM),
            "encoder_bias": np.zeros(_ENCODER_DIM),
            "content": init_weights(_ENCODER_DIM, _ATTENTION_DIM),
            "gate": init_weights(_ENCODER_DIM, _ATTENTION_DIM),
            "attention": init_weights(_ATTENTION_DIM),
            "scorer": np.zeros(_ENCODER_DIM),
            "scorer_bias": np.array([np.log(base_rate / (1 - base_rate))]),
        }

    def scores(self, batch: pa.Array) -> pa.Array:
        return pa.array(ForwardPass(self, *extract_passage_features(batch)).scores)

    def attention(self, batch: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(batch)
        return to_lists(ForwardPass(self, features, bag_sizes).weights, bag_sizes)


class ForwardPass:
    """A forward pass over bags of passages that caches activations for backpropagation."""

    def __init__(
        self, model: QualityModel, features: np.ndarray, bag_sizes: np.ndarray
    ):
        self._layers = params = model.parameters
        self._bag = sizes_to_group_ids(bag_sizes)
        bag_starts = sizes_to_offsets(bag_sizes)[:-1]
        self._inputs = features - model.centre
        self._encoded = np.tanh(
            self._inputs @ params["encoder"] + params["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ params["content"])
        self._gate = sigmoid(self._encoded @ params["gate"])
        attn_scores = (self._content * self._gate) @ params["attention"]
        attn_scores = np.exp(
            attn_scores - np.maximum.reduceat(attn_scores, bag_starts)[self._bag]
        )
        self.weights = attn_scores / np.add.reduceat(attn_scores, bag_starts)[self._bag]
        self._pooled = np.add.reduceat(
            self.weights[:, None] * self._encoded, bag_starts
        )
        self.scores = sigmoid(self._pooled @ params["scorer"] + params["scorer_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the bags' mean cross-entropy with respect to each parameter."""
        params, bag_ids = self._layers, self._bag
        grad_logits = (self.scores - labels) / len(labels)
        weighted_grad = grad_logits[bag_ids] * self.weights
        grad_attn = weighted_grad * (
            (self._encoded - self._pooled[bag_ids]) @ params["scorer"]
        )
        gated_grad = grad_attn[:, None] * params["attention"] * self._gate
        grad_content = gated_grad * (1 - self._content**2)
        grad_gate = gated_grad * self._content * (1 - self._gate)
        grad_encoding = weighted_grad[:, None] * params["scorer"]
        grad_encoding += (
            grad_content @ params["content"].T + grad_gate @ params["gate"].T
        )
        grad_encoding *= 1 - self._encoded**2
        return {
            "encoder": self._inputs.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "attention": grad_attn @ (self._content * self._gate),
            "scorer": grad_logits @ self._pooled,
            "scorer_bias": grad_logits.sum(keepdims=True),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = TRAINING_SAMPLE,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a bounded sample of the documents with a `label` of 0 or 1 in `labels`.

    Null labels are ignored, multiple labels for a document are averaged, and null text is treated
    as empty. If no documents are labelled, every text scores 0.5.
    """
    doc_labels = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )

    def extract_flat_features(batch: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(batch)
        return to_lists(features.ravel(), bag_sizes * NUM_FEATURES)

    sampled_docs = bounded_sample(docs, sample_bound, among=doc_labels)
    table = sampled_docs.select(
        "doc_id",
        "label",
        apply_text_udf(extract_flat_features, "array<float>").alias("bag"),
    )
    table = table.toArrow().sort_by("doc_id")
    values, sizes = from_lists(table["bag"])
    return _train(
        values.reshape(-1, NUM_FEATURES),
        sizes // NUM_FEATURES,
        table["label"].to_numpy(),
        seed,
    )


def _train(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
) -> QualityModel:
    rng = np.random.default_rng(seed)
    bag_starts = sizes_to_offsets(bag_sizes)
    feature_mean = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
    model = QualityModel(feature_mean, (labels.sum() + 1) / (len(labels) + 2), rng)
    optimiser = Adam(model.parameters)
    for step in range(_TRAINING_STEPS if len(bag_sizes) else 0):
        batch_idx = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        batch_features = features[
            concat_ranges(bag_starts[batch_idx], bag_sizes[batch_idx])
        ]
        gradients = ForwardPass(model, batch_features, bag_sizes[batch_idx]).gradients(
            labels[batch_idx]
        )
        for name in ("encoder", "scorer"):
            gradients[name] += _WEIGHT_DECAY * model.parameters[name]
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return model


def quality_score(model: QualityModel) -> Column:
    """Return the predicted probability that each `text` has label 1.

    The score uses the full text and no other column, so identical texts and duplicate rows get the
    same score. A null or empty text is treated as a single empty passage.
    """
    return apply_text_udf(model.scores, "double")


def passage_attention(model: QualityModel) -> Column:
    """Return the attention weight of each passage in `text`, in order. The weights sum to 1."""
    return apply_text_udf(model.attention, "array<double>")
