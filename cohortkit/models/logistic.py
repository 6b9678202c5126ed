"""Ridge logistic regression, fitted on Spark and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.vectors import (
    constant_vector,
    dot_product,
    sparse_dot_product,
    sparse_vector,
)
from cohortkit.models.newton import (
    Likelihood,
    maximise_likelihood,
    symmetric_from_upper_triangle,
)
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.store import SnapshotTable

_SCHEMA = "intercept double, names array<string>, slopes array<double>"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with a named coefficient for each element of the ``features`` array."""

    intercept: float
    names: list[str]
    slopes: list[float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = (
            dot_product("features", constant_vector(self.slopes)) + self.intercept
        )
        return 1 / (1 + F.exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` as a single-row table."""
        model_df = create_literal_df(
            spark, [(self.intercept, self.names, self.slopes)], _SCHEMA
        )
        SnapshotTable(spark, path, _SCHEMA).write(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the model most recently saved to ``path``."""
        row = SnapshotTable(spark, path, _SCHEMA).read().first()
        if row is None:
            raise FileNotFoundError(f"No model has been saved under {path}")
        return cls(*row)


def _compute_log_likelihood(rows: DataFrame, beta: np.ndarray) -> Likelihood:
    """Compute the log-likelihood and its derivatives at ``beta`` (intercept first) in one pass."""
    regressors = ["1", *(f"features[{i}]" for i in range(len(beta) - 1))]
    pairs = combinations_with_replacement(regressors, 2)
    value, gradient, information = (
        rows.withColumn(
            "z", dot_product(F.array_prepend("features", 1.0), constant_vector(beta))
        )
        .withColumn("p", F.expr("1 / (1 + exp(-z))"))
        .selectExpr(
            "sum(label * z - greatest(z, 0) - log1p(exp(-abs(z))))",
            f"array({', '.join(f'sum((label - p) * {x})' for x in regressors)})",
            f"array({', '.join(f'sum(p * (1 - p) * {x} * {y})' for x, y in pairs)})",
        )
        .first()
    )
    return Likelihood(
        value, np.array(gradient), symmetric_from_upper_triangle(information, len(beta))
    )


def _count_and_log_odds(rows: DataFrame) -> tuple[int, float]:
    """Return the row count and the log odds of ``label`` (infinite if there is only one class)."""
    num_rows, num_positives = rows.selectExpr("count(*)", "count_if(label = 1)").first()
    if 0 < num_positives < num_rows:
        return num_rows, math.log(num_positives / (num_rows - num_positives))
    return num_rows, 0.0 if num_rows == 0 else math.inf if num_positives else -math.inf


def fit_logistic(
    rows: DataFrame, feature_names: Sequence[str], label_col: str, penalty: float = 1.0
) -> LogisticModel:
    """Fit an L2-regularized logistic regression for the boolean column ``label_col``.

    The objective is the log-likelihood minus ``penalty / 2`` times the sum of squared slopes.
    ``feature_names`` names the elements of ``features``, which are not standardized. If there is
    only one class, the model predicts it with probability 1; on empty input it predicts 0.5.
    ``rows`` is scanned several times.

    Uses Newton's method, which typically reaches full precision in about five passes and raises if
    it does not converge. The cost of a pass is quadratic in the number of features; use
    :func:`fit_sparse_logistic` for high-dimensional data.
    """
    feature_names, zero_slopes = list(feature_names), [0.0] * len(feature_names)
    rows = rows.selectExpr("features", f"double({label_col}) AS label")
    num_rows, log_odds = _count_and_log_odds(rows)
    if num_rows == 0 or math.isinf(log_odds):
        return LogisticModel(log_odds, feature_names, zero_slopes)
    initial_beta = np.array([log_odds, *zero_slopes])
    penalties = np.array([0.0] + [penalty] * len(feature_names))
    intercept, *slopes = maximise_likelihood(
        partial(_compute_log_likelihood, rows), initial_beta, penalties
    ).tolist()
    return LogisticModel(intercept, feature_names, slopes)


@dataclass(frozen=True)
class SparseLogisticModel:
    """A logistic model with a coefficient for each ``index`` of the sparse ``features`` column."""

    intercept: float
    slopes: list[float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = (
            sparse_dot_product("features", constant_vector(self.slopes))
            + self.intercept
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_sparse_logistic(
    rows: DataFrame,
    num_features: int,
    label_col: str,
    penalty: float = 1.0,
    max_iterations: int = 1000,
) -> SparseLogisticModel:
    """Fit the same model as :func:`fit_logistic` on sparse features, using MLlib's L-BFGS.

    ``features`` is an array of ``(index, value)`` structs sorted by index; omitted entries are
    zero. Raises ``ArithmeticError`` if the fit has not converged after ``max_iterations``.
    """
    vector = sparse_vector(F.col("features"), num_features).alias("features")
    rows = rows.select(vector, F.col(label_col).cast("double").alias("label"))
    num_rows, log_odds = _count_and_log_odds(rows)
    if num_rows == 0 or math.isinf(log_odds):
        return SparseLogisticModel(log_odds, [0.0] * num_features)
    # MLlib minimises the mean loss, so the penalty on the summed loss is divided by the row count.
    estimator = LogisticRegression(
        regParam=penalty / num_rows, standardization=False, tol=1e-8
    )
    model = estimator.setMaxIter(max_iterations).fit(rows)
    if model.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"The model did not converge in {max_iterations} iterations"
        )
    return SparseLogisticModel(model.intercept, model.coefficients.toArray().tolist())
