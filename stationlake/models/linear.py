"""Linear and logistic models, fitted with MLlib and scored as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import DAY, micros

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score to a probability with the logistic function."""
        return 1 / (1 + F.exp(-self.score()))


def fit_linear(df: DataFrame, features: Sequence[str], label: Column) -> LinearModel:
    """Fit a least-squares model in one pass. If `df` is empty, the model always predicts 0."""
    return _fit(
        GeneralizedLinearRegression(regParam=_RIDGE_PENALTY), df, features, label
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: Column) -> LinearModel:
    """Fit a logistic regression on a boolean label. If `df` is empty, it always predicts 0.5."""
    return _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), df, features, label
    )


def to_feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to named double columns, replacing nulls with 0."""
    return [
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in features.items()
    ]


def daily_harmonics(time_col: str) -> dict[str, Column]:
    """Return sine and cosine features for the first two harmonics of the time of day."""
    angle = F.pmod(F.unix_micros(time_col), micros(DAY)) * (math.tau / micros(DAY))
    trig_funcs = {"sin": F.sin, "cos": F.cos}
    return {
        f"{name}_{n}": func(angle * n)
        for name, func in trig_funcs.items()
        for n in (1, 2)
    }


def clip(value: Column, low: float, high: float) -> Column:
    """Clip to [`low`, `high`] so that sensor spikes cannot distort a model. Nulls are preserved."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def mean_ignoring_nulls(values: Sequence[Column]) -> Column:
    """Return the mean of the non-null values, or null if all are null."""
    n_non_null = sum(value.isNotNull().cast("int") for value in values)
    return F.try_divide(sum(map(F.zeroifnull, values)), n_non_null)


def _fit(
    estimator: GeneralizedLinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
    label: Column,
) -> LinearModel:
    if df.isEmpty():
        return LinearModel(0.0, {})
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    model = estimator.fit(
        df.select(feature_vector, label.cast("double").alias("label"))
    )
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
