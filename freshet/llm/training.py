"""Bounded training samples and the optimiser shared by the classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.corpus import texts
from freshet.runtime import create_small_df

_OVERSAMPLE_ROWS = 100


@dataclass(frozen=True)
class SampleBound:
    """Maximum number of documents and bytes of text in a training sample."""

    rows: int
    text_bytes: int


def bounded_sample(
    docs: DataFrame,
    bound: SampleBound,
    among: DataFrame | None = None,
    downsample_factor: Column | float = 1.0,
) -> DataFrame:
    """Sample whole documents by a hash of their id, up to the row and byte limits.

    If `among` is given, only its `doc_id`s are sampled and its other columns are included. Each
    document's sampling probability is divided by its `downsample_factor`. Null ids are excluded,
    and the sample is deduplicated by id. At most `bound.rows` ids are collected and broadcast; no
    text outside the sample is shuffled.
    """
    spark = docs.sparkSession
    docs = texts(docs).where("doc_id IS NOT NULL")
    sizes = docs.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    if among is not None:
        sizes = sizes.join(among, "doc_id")
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * downsample_factor

    # Prefilter rows unlikely to be sampled; otherwise every task would send `bound.rows` rows.
    count, max_factor = sizes.agg(F.count("*"), F.max(F.lit(downsample_factor))).first()
    candidates = sizes.where(
        sample_key * count < (2 * bound.rows + _OVERSAMPLE_ROWS) * (max_factor or 1)
    )
    selected, remaining_bytes = [], bound.text_bytes
    for row in (
        candidates.orderBy(sample_key, *sizes.columns).limit(bound.rows).collect()
    ):
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    sample = docs.join(
        F.broadcast(create_small_df(spark, selected, sizes.schema).drop("size")),
        "doc_id",
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sample.columns))
    return sample.withColumn("copy", row_num).where("copy = 1").drop("copy")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates named parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray], epsilon: float = 1e-8):
        self._parameters = parameters
        self._damping = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient * gradient - mean_square)
            self._parameters[name] -= (
                learning_rate * mean / (np.sqrt(mean_square) + self._damping)
            )
