"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage consumes the output of the previous one. Results are materialized as Parquet and read
back, so a failure never recomputes an earlier stage.

Every stage processes long texts without truncation and returns empty output for empty input. All
stages but the last pass their input columns through, regardless of column name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.corpus import read, stored, temporary_store
from freshet.llm.mixing import MixTarget, mix_sources
from freshet.llm.near_dedup import drop_near_duplicates
from freshet.llm.pieces import encode_and_verify
from freshet.llm.queries import (
    SCORE_THRESHOLD,
    load_default_vocabulary,
    fit_toxicity_from_labels,
)
from freshet.llm.suffix_dedup import remove_repeats
from freshet.llm.toxicity import drop_toxic

# Roughly fifty short words, which is longer than a licence line or a menu.
PASSAGE_BYTES = 200


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxic documents and drop the documents it flags.

    The threshold is inclusive. Null and empty texts get the lowest score, duplicate rows are kept
    or dropped together, and null labels are ignored in training.
    """
    model = fit_toxicity_from_labels(docs, read(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, SCORE_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Duplicate rows are kept once, and rows with a null id are
    always kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents with no text left.

    Null and empty texts are dropped too. Duplicate rows count as repeats. `n_chars` is recomputed.
    """
    deduped_df = remove_repeats(docs, PASSAGE_BYTES)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).where(
        "n_chars > 0"
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to match the target mixture weights.

    Null is treated as a separate source, a null or empty text counts as one token, and duplicate
    rows are sampled together.
    """
    return mix_sources(docs, MixTarget())


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them with a round-trip decode.

    Returns one row per input row. Null and empty texts produce no ids.
    """
    return encode_and_verify(docs, load_default_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_store(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
