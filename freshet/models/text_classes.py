"""Bag-of-words classification for short texts."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from freshet.functions.text import literal
from freshet.operators.grouping import summarize
from freshet.runtime import cached

_WORD_PATTERN = literal(r"[\p{L}\p{M}\p{N}]+")

WORD_SLOTS = 2**15


def predict_class(
    train_df: DataFrame,
    df: DataFrame,
    text_col: str,
    label_col: str,
    num_features: int = WORD_SLOTS,
) -> DataFrame:
    """Fit naive Bayes on `text_col` and add the most likely label to `df` as `prediction`.

    Words are hashed into `num_features` buckets, with one weight per bucket and label. Identical
    texts get the same prediction. The prediction is null if `train_df` is empty.
    """
    words_expr = f"regexp_extract_all(lower({text_col}), {_WORD_PATTERN}, 0) AS words"
    examples = summarize(train_df, [text_col, label_col], "double(count(*)) AS weight")
    with cached(examples):
        indexer = StringIndexer(inputCol=label_col, outputCol="class_no").fit(examples)
        labels = indexer.labels
        if not labels:
            return df.selectExpr("*", "string(NULL) AS prediction")
        hashing_tf = HashingTF(
            numFeatures=num_features,
            binary=True,
            inputCol="words",
            outputCol="features",
        )
        classifier = NaiveBayes(
            labelCol="class_no",
            weightCol="weight",
            predictionCol="predicted_no",
            rawPredictionCol="",
            probabilityCol="",
            smoothing=0.01,
        )
        model = classifier.fit(
            hashing_tf.transform(
                indexer.transform(examples).selectExpr("*", words_expr)
            )
        )
    label_decoder = IndexToString(
        inputCol="predicted_no", outputCol="prediction", labels=labels
    )
    scored = label_decoder.transform(
        model.transform(hashing_tf.transform(df.selectExpr("*", words_expr)))
    )
    return scored.drop("words", "features", "predicted_no")
