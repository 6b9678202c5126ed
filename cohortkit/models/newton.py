"""Newton's method for likelihoods whose derivatives are aggregated in a single Spark pass."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
# Convergence is quadratic, so further iterations gain nothing after a step this small.
_STEP_TOLERANCE = 1e-6


class Likelihood(NamedTuple):
    """A log-likelihood value with its gradient and observed information (negative Hessian)."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def symmetric_from_upper_triangle(
    upper_triangle: np.ndarray | list[float], size: int
) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in ``np.triu_indices`` order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def maximise_likelihood(
    likelihood_fn: Callable[[np.ndarray], Likelihood],
    initial_beta: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the coefficients that maximise a concave log-likelihood with a ridge penalty.

    The penalty on coefficient ``i`` is ``penalties[i] * beta[i] ** 2 / 2``. Uses step halving when
    a Newton step overshoots.
    """

    def compute_objective_and_step(beta: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient, information = likelihood_fn(beta)
        step = np.linalg.solve(
            information + np.diag(penalties), gradient - penalties * beta
        )
        return value - penalties @ beta**2 / 2, step

    beta = initial_beta
    objective, step = compute_objective_and_step(beta)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return beta + step
        next_objective, next_step = compute_objective_and_step(beta + step)
        # Rounding error in the sum masks gains near the optimum, so also accept shrinking steps.
        if (
            next_objective >= objective
            or np.abs(next_step).max() < np.abs(step).max() / 100
        ):
            beta, objective, step = beta + step, next_objective, next_step
        else:
            step = step / 2
    raise ArithmeticError(f"The model did not converge in {_MAX_ITERATIONS} passes")
