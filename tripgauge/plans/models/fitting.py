"""Linear models that are fitted with Spark ML and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    zeroifnull,
)

DEFAULT_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)

# Just enough regularization to keep a fit solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-4
_LOGISTIC_ITERATIONS = 15


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = estimator.fit(_prepare_training_data(train_df, features, label, weight))
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    Falls back to a smoothed base rate unless both classes appear in the training data.
    """
    positives, total = train_df.agg(count_if(label), count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    estimator = LogisticRegression(
        maxIter=_LOGISTIC_ITERATIONS, regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = estimator.fit(_prepare_training_data(train_df, features, label, weight))
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def smoothed_mean(sum_col: str, count_col: str, prior_count: float) -> Column:
    """Return the mean shrunk toward 0 by ``prior_count`` pseudo-observations, or 0 if null."""
    return zeroifnull(col(sum_col) / (col(count_col) + prior_count))


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> DataFrame:
    return train_df.select(
        array_to_vector(array(*(value.cast("double") for value in features))).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(intercept))
