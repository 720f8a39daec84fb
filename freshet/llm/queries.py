"""Jobs that run the corpus operators on a directory of `documents`, `labels` and `embeddings`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import vector_search
from freshet.llm.corpus import read, texts
from freshet.llm.language import fit_language_model, detect_text_language
from freshet.llm.mixing import MixTarget, build_mixture_schedule
from freshet.llm.near_dedup import cluster_near_duplicates
from freshet.llm.pieces import PieceModel, encode_and_verify, load_piece_model
from freshet.llm.quality import fit_quality_model, quality_score
from freshet.llm.substring_dedup import find_copied_spans
from freshet.llm.suffix_dedup import find_repeats
from freshet.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity_score

# Minimum classifier score for a positive prediction.
SCORE_THRESHOLD = 0.3

VOCABULARY_FILE = "piece_bpe_32k.model"

_REMOVED = (
    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
)
_KEPT_DIGEST = "sha2(kept, 256) AS kept_sha256"


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by quantised inner product for every 50th embedding."""
    vectors = vector_search.quantise(read(spark, sf_dir, "embeddings"))
    index = vector_search.build_index(vectors)
    return vector_search.top_k(index, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of them held out from training."""
    docs = texts(read(spark, sf_dir, "documents"))
    model = fit_toxicity_from_labels(docs, read(spark, sf_dir, "labels"))
    return _predict_held_out(docs, _in_fold(2, of=4), toxicity_score(model))


def fit_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all but the held-out quarter. Negative labels are only used to estimate the prior."""
    is_train = ~_in_fold(2, of=4)
    labels = labels.where(is_train).selectExpr("doc_id", "CAST(toxic AS INT) AS toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity_model(docs.where(is_train), labels.where("toxic = 1"), prior)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of them held out from training."""
    docs = texts(read(spark, sf_dir, "documents"))
    is_held_out = _in_fold(0, of=5)
    labels = read(spark, sf_dir, "labels").where(~is_held_out)
    model = fit_quality_model(
        docs, labels.selectExpr("doc_id", "CAST(quality AS INT) AS label")
    )
    return _predict_held_out(docs, is_held_out, quality_score(model))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.where(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        detect_text_language(model).alias("found"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    return encode_and_verify(
        read(spark, sf_dir, "documents"), load_default_vocabulary()
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return load_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated 400-byte substrings."""
    deduplicated = find_repeats(read(spark, sf_dir, "documents"), length=400)
    span_count_expr = "CAST(size(spans) AS BIGINT) AS n_spans"
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", _REMOVED, span_count_expr, _KEPT_DIGEST
    )


def copied_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of word 13-grams seen in earlier documents."""
    deduplicated = find_copied_spans(read(spark, sf_dir, "documents"), window=13)
    return deduplicated.selectExpr("doc_id", "n_words", _REMOVED, _KEPT_DIGEST)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity of at least 0.8."""
    return cluster_near_duplicates(read(spark, sf_dir, "documents"))


def temperature_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a training mixture schedule that rebalances sources, subject to a repetition cap."""
    return build_mixture_schedule(read(spark, sf_dir, "documents"), MixTarget()).drop(
        "row_key"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _predict_held_out(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
