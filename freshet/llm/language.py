"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, byte trigrams and lexicon membership. Learned transitions
disambiguate words from their context while still allowing the language to change mid-sentence.
Labels exist only at the document level, so the CRF is trained on synthetic code-switched sequences
built from phrases of different documents. A document gets the majority language of its words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    sizes_to_offsets,
    split_evenly,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    run_bounds,
    hash_features,
    to_lists,
)
from freshet.llm.corpus import apply_text_udf
from freshet.llm.crf import forward_backward
from freshet.llm.training import Adam, SampleBound, bounded_sample
from freshet.llm.words import Words

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleBound(rows=4_000, text_bytes=4 << 20)

# Maximum CRF sequence length in words. Longer texts are split into consecutive sequences.
CHAIN_WORDS = 128

# Limits model size, since there is one weight per language and feature index.
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = 3
_MIN_LEXICON_COUNT = 3
_CHUNK_BYTES = 1 << 20

_TRAINING_STEPS = 200
_CHAINS_PER_STEP = 96
_PHRASES_PER_CHAIN = 3
_PHRASE_WORDS = 24
_LEARNING_RATE = 0.05


class LanguageModel:
    """A CRF with per-language feature `weights`, language `transitions` and lexicons.

    `lexicon` holds the sorted hashes of known words. `listings` holds a hash of each word's set of
    languages, plus a final entry for out-of-vocabulary words.
    """

    def __init__(self, languages: list[str], lexicon: np.ndarray, listings: np.ndarray):
        self.languages = languages
        self.lexicon = lexicon
        self.listings = listings
        self.weights = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))

    def features(
        self, words: Words, hashes: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' features as (position in `word_idx`, feature index) arrays."""
        starts = words.starts[word_idx]
        sizes = words.sizes[word_idx]
        hashes = hashes[word_idx]
        lexicon_idx = np.searchsorted(self.lexicon, hashes)
        lexicon_idx[np.append(self.lexicon, np.uint64(0))[lexicon_idx] != hashes] = -1
        values = [self.listings[lexicon_idx]]
        for size in _AFFIX_BYTES:
            size = np.minimum(sizes, size)
            values += [
                words.packed(starts, size),
                words.packed(starts + sizes - size, size),
            ]
        ngram_counts = np.maximum(sizes - _GRAM_BYTES + 1, 0)
        positions = np.append(
            np.tile(np.arange(len(word_idx)), len(values)),
            sizes_to_group_ids(ngram_counts),
        )
        values.append(words.packed(concat_ranges(starts, ngram_counts), _GRAM_BYTES))
        hashed = [
            hash_features(value, kind, _FEATURE_BITS)
            for kind, value in enumerate(values)
        ]
        return positions, np.concatenate(hashed)

    def emissions(self, positions: np.ndarray, features: np.ndarray) -> np.ndarray:
        scores = [np.bincount(positions, weights[features]) for weights in self.weights]
        return np.stack(scores, dtype=float)

    def marginals(self, words: Words) -> np.ndarray:
        """Return per-word language probabilities. Emissions are computed once per distinct word."""
        hashes = words.hashes()
        distinct = pa.array(hashes).dictionary_encode()
        codes = distinct.indices.to_numpy()
        word_idx = np.empty(len(distinct.dictionary), np.int64)
        word_idx[codes] = np.arange(len(codes))
        emissions = self.emissions(*self.features(words, hashes, word_idx)).take(
            codes, axis=1
        )
        _, seq_lengths = split_evenly(words.counts, CHAIN_WORDS)
        return forward_backward(emissions, self.transitions, seq_lengths)[0]

    def label_words(self, batch: pa.Array) -> pa.Array:
        words = Words.of_letters(batch)
        probs = self.marginals(words)
        predictions = pa.array(self.languages).take(probs.argmax(axis=0))
        fields = [words.strings(), predictions, probs.max(axis=0)]
        return to_lists(
            pa.StructArray.from_arrays(fields, ["word", "lang", "score"]), words.counts
        )

    def label_texts(self, batch: pa.Array) -> pa.Array:
        words = Words.of_letters(batch)
        text_idx = sizes_to_group_ids(words.counts)
        totals = np.stack(
            [
                np.bincount(text_idx, probs, len(batch))
                for probs in self.marginals(words)
            ]
        )
        scores = np.minimum(totals.max(axis=0) / np.maximum(words.counts, 1), 1.0)
        has_letters = pc.match_substring_regex(batch, r"\pL")
        predictions = pa.array(self.languages).take(totals.argmax(axis=0))
        fields = [
            pc.if_else(has_letters, predictions, UNDETERMINED),
            pc.if_else(has_letters, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])


def fit_language_model(
    docs: DataFrame, sample: SampleBound = TRAINING_SAMPLE, seed: int = 0
) -> LanguageModel:
    """Fit a model on a bounded sample of `text` and `lang`, weighting all languages equally.

    Rows with a null `lang` or no words are ignored. If no rows remain, the model's only language
    is `UNDETERMINED`.
    """
    labels_df = docs.select("doc_id", F.col("lang").cast("string")).dropna()
    counts = labels_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    frequency = F.create_map(
        *(F.lit(value) for row in counts or [("", 1)] for value in row)
    )
    table = bounded_sample(docs, sample, labels_df, frequency[F.col("lang")])
    table = (
        table.withColumn("text", F.make_valid_utf8("text")).toArrow().sort_by("doc_id")
    )
    table = table.filter(pc.match_substring_regex(table["text"], r"\pL"))

    words = Words.of_letters(table["text"].combine_chunks())
    languages, doc_labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    hashes = words.hashes()
    word_labels = np.repeat(doc_labels, words.counts)
    model = LanguageModel(
        list(languages) or [UNDETERMINED], *_build_lexicons(hashes, word_labels)
    )
    if len(word_labels):
        _train(model, words, hashes, word_labels, np.random.default_rng(seed))
    return model


def _build_lexicons(
    hashes: np.ndarray, word_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build lexicons of the words that occur at least `_MIN_LEXICON_COUNT` times in a language."""
    order = np.lexsort((word_labels, hashes))
    runs = run_bounds(hashes[order], word_labels[order])
    frequent_idx = order[runs[:-1][np.diff(runs) >= _MIN_LEXICON_COUNT]]
    lexicon, lexicon_idx = np.unique(hashes[frequent_idx], return_inverse=True)
    listings = np.zeros(len(lexicon) + 1, np.uint64)
    np.add.at(
        listings,
        lexicon_idx,
        mix64(word_labels[frequent_idx].astype(np.uint64) + np.uint64(1)),
    )
    return lexicon, listings


def _train(
    model: LanguageModel,
    words: Words,
    hashes: np.ndarray,
    word_labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Maximise the conditional likelihood. Gradients are expected minus observed feature counts."""
    optimiser = Adam({"weights": model.weights, "transitions": model.transitions})
    num_phrases = _CHAINS_PER_STEP * _PHRASES_PER_CHAIN
    for step in range(_TRAINING_STEPS):
        sizes = rng.integers(1, _PHRASE_WORDS, num_phrases, endpoint=True)
        word_idx = concat_ranges(
            rng.integers(len(word_labels), size=num_phrases), sizes
        ) % len(word_labels)
        seq_lengths = sizes.reshape(-1, _PHRASES_PER_CHAIN).sum(axis=1)
        labels = word_labels[word_idx]
        positions, features = model.features(words, hashes, word_idx)
        emissions = model.emissions(positions, features)
        errors, transition_grads = forward_backward(
            emissions, model.transitions, seq_lengths
        )
        errors[labels, np.arange(len(labels))] -= 1
        prev_idx = concat_ranges(sizes_to_offsets(seq_lengths)[:-1], seq_lengths - 1)
        np.subtract.at(transition_grads, (labels[prev_idx], labels[prev_idx + 1]), 1)
        weight_grads = [
            np.bincount(features, error[positions], 1 << _FEATURE_BITS)
            for error in errors
        ]
        gradients = {
            "weights": np.stack(weight_grads, dtype=np.float32),
            "transitions": transition_grads,
        }
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))


def detect_word_languages(model: LanguageModel) -> Column:
    """Return each lowercased `word` in `text` with its predicted `lang` and probability `score`.

    Null and empty texts produce an empty array.
    """
    return_type = "array<struct<word: string, lang: string, score: double>>"
    return apply_text_udf(model.label_words, return_type, _CHUNK_BYTES)


def detect_text_language(model: LanguageModel) -> Column:
    """Predict the `lang` of each `text`, with the expected fraction of words in it as `score`.

    Ties go to the language that sorts first. Null texts and texts without letters are
    `UNDETERMINED` with a score of 0. Long texts are not truncated, identical texts get identical
    results, and other columns are ignored.
    """
    return apply_text_udf(
        model.label_texts, "struct<lang: string, score: double>", _CHUNK_BYTES
    )
