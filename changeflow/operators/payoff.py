"""Predict a loan's payoff probability from its origination terms."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

LOAN_TERM_COLUMNS = ("amount", "interest_rate", "duration")
PRODUCT_HASH_BUCKETS = 64
REGULARIZATION = 1e-3
TOLERANCE = 1e-4


def score_payoff(history_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``history_df`` and predict ``payoff_probability`` for ``loans_df``.

    If the history has only one class, predict that class. If it is empty, predict 0.5.
    """
    training_df = history_df.withColumn("label", col("is_paid_off").cast("double"))
    payoff_rate = training_df.agg(avg("label")).first()[0]
    if payoff_rate in (None, 0.0, 1.0):
        fallback_probability = 0.5 if payoff_rate is None else payoff_rate
        return loans_df.select(
            "id", lit(fallback_probability).alias("payoff_probability")
        )

    estimator = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE)
    scored_df = estimator.fit(_with_features(training_df)).transform(
        _with_features(loans_df)
    )
    return scored_df.select(
        "id", vector_to_array("probability")[1].alias("payoff_probability")
    )


def _with_features(loans_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector.

    Product IDs are hashed so the model has a fixed size and handles unseen products.
    """
    hasher = FeatureHasher(
        inputCols=["product_id"],
        categoricalCols=["product_id"],
        numFeatures=PRODUCT_HASH_BUCKETS,
        outputCol="product",
    )
    assembler = VectorAssembler(
        inputCols=[*LOAN_TERM_COLUMNS, "product"], outputCol="features"
    )
    return assembler.transform(hasher.transform(loans_df))
