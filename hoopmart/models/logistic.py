"""Logistic regression on counted outcomes, saved with MLlib and applied as a plain expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# No prediction is surer than about 99.99%, whatever the features.
MAX_LOG_ODDS = 9.0

_L2_PENALTY = 1e-3


def train(
    examples: DataFrame, outcome: str, features: Sequence[Column], path: str
) -> None:
    """Fit the chance that ``outcome`` is 1 and save the model at a new ``path``.

    ``examples`` holds the outcome and the few discrete columns that the features are made from.
    Equal examples are counted first, so the iterations run over situations and not over events.
    One example of each outcome, with all features 0, is added as a prior: it makes a model
    without data say one half.
    """
    counted = examples.groupBy(*examples.columns).agg(F.count("*").alias("weight"))
    seen = counted.select(
        F.col(outcome).alias("label"), "weight", _assemble_features(features)
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"),
        F.lit(1).alias("weight"),
        _assemble_features([F.lit(0)] * len(features)),
    )
    # Every iteration is a job, so a few situations should not be spread over many partitions.
    weighted = seen.unionByName(prior).hint("rebalance")
    LogisticRegression(weightCol="weight", regParam=_L2_PENALTY, tol=1e-5).fit(
        weighted
    ).save(path)


def predict_probability(path: str, features: Sequence[Column]) -> Column:
    """The prediction of the model saved at ``path``, strictly between 0 and 1."""
    model = LogisticRegressionModel.load(path)
    terms = (
        f.cast("double") * float(w)
        for f, w in zip(features, model.coefficients, strict=True)
    )
    log_odds = clamp(sum(terms, F.lit(model.intercept)), MAX_LOG_ODDS)
    return 1 / (1 + F.exp(-log_odds))


def clamp(value: Column, limit: float) -> Column:
    """The value, held between -``limit`` and ``limit``."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )
