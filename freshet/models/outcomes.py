"""Order outcome prediction from features available when the order is placed."""

from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.orders import HAS_VALID_PRICE
from freshet.runtime import cached

FEATURE_SLOTS = 2**17

# Bucket prices and quantities on a log2 scale so that outliers can't distort the model.
_FEATURE_EXPRS = {
    "category": "lower(trim(category))",
    "weekday": "weekday(order_date)",
    "quantity": "ceil(log2(quantity))",
    "price": f"IF({HAS_VALID_PRICE}, floor(log2(price)), NULL)",
    "product": "product_id",
    "user": "user_id",
}

# L2 penalty relative to the loss summed over all orders, so rarer feature values are shrunk more.
_REGULARIZATION = {"gaussian": 2.0, "binomial": 5.0}


def predict_outcome(
    train_df: DataFrame,
    orders: DataFrame,
    label: str,
    family: Literal["gaussian", "binomial"],
    num_features: int = FEATURE_SLOTS,
) -> DataFrame:
    """Fit a model on `train_df` and add the expected `label` to `orders` as `prediction`.

    The model is additive in an order's category, weekday, quantity, price, product and user. Every
    value, however rare, is hashed to one of `num_features` weights, which L-BFGS fits on all
    training rows. Null is treated as a separate value.
    """
    token_exprs = (
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in _FEATURE_EXPRS.items()
    )
    tokens = f"array({', '.join(token_exprs)}) AS tokens"
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="features"
    )
    examples = hashing_tf.transform(
        train_df.selectExpr(f"double({label}) AS label", tokens)
    )
    with cached(examples) as num_examples:
        mean, stddev = examples.selectExpr("avg(label)", "stddev_pop(label)").first()
        if not stddev:
            return orders.withColumn("prediction", F.lit(mean or 0.0))
        params = {"standardization": False, "tol": 1e-4}
        if family == "binomial":
            model = LogisticRegression(
                regParam=_REGULARIZATION[family] / num_examples, **params
            ).fit(examples)
            prediction = vector_to_array(F.col("probability"))[1]
        else:
            # Spark divides this penalty by the standard deviation of the labels.
            penalty = _REGULARIZATION[family] * stddev / num_examples
            model = LinearRegression(regParam=penalty, solver="l-bfgs", **params).fit(
                examples
            )
            prediction = F.col("prediction")
    scored = model.transform(hashing_tf.transform(orders.selectExpr("*", tokens)))
    return scored.select(*orders.columns, prediction.alias("prediction"))
