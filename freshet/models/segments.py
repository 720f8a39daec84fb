"""K-means clustering on a small set of standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.runtime import run_concurrently, materialize

# About one initialisation in five converges to a poor local optimum, so keep the best of several.
_SEEDS = (1, 2, 3)


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a zero-based `segment` using k-means on `feature_cols`, each scaled to unit variance."""
    df = materialize(df)
    moments = df.selectExpr(
        *(f"array(avg({c}), stddev_pop({c}))" for c in feature_cols)
    ).first()
    scaled = [
        f"({column} - {mean!r}D) / {stddev!r}D"
        for column, (mean, stddev) in zip(feature_cols, moments, strict=True)
        if stddev
    ]
    if not scaled:
        return df.selectExpr("*", "0 AS segment")
    features_df = df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled)})"))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        df.sparkSession, lambda kmeans: kmeans.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
