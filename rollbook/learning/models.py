"""Linear models that can be fitted to a training set of any size, including an empty one.

Examples have the columns ``features`` (a vector), ``label`` and ``weight``. A few pseudo-examples
act as a prior that shrinks the coefficients towards zero. The prior matters less as the data grows,
and it keeps the fit well defined when a feature is constant or only one class is present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = GeneralizedLinearRegressionModel


def with_features(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector built from SQL expressions. Include a constant 1 for an intercept."""
    features_sql = ", ".join(f"double({expression})" for expression in expressions)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def fit_logistic(examples: DataFrame, n_features: int) -> Model:
    """Fit a logistic regression. Labels may be binary outcomes or proportions."""
    return _fit_glm(
        examples, n_features, "binomial", neutral_label=0.5, prior_weight=1.0
    )


def fit_linear(examples: DataFrame, n_features: int, prior_weight: float) -> Model:
    """Fit a ridge regression with regularisation strength ``prior_weight``."""
    return _fit_glm(
        examples, n_features, "gaussian", neutral_label=0.0, prior_weight=prior_weight
    )


def _fit_glm(
    examples: DataFrame,
    n_features: int,
    family: str,
    neutral_label: float,
    prior_weight: float,
) -> Model:
    feature_indices = examples.sparkSession.range(0, n_features, numPartitions=1)
    prior = with_features(
        feature_indices, [f"id = {i}" for i in range(n_features)]
    ).selectExpr(
        "features",
        f"double({neutral_label}) AS label",
        f"double({prior_weight}) AS weight",
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", fitIntercept=False, regParam=1e-9, tol=1e-3
    )
    return estimator.fit(examples.select(prior.columns).union(prior))
