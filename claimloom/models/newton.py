"""Newton's method for likelihoods aggregated with Spark.

Each iteration costs one pass over the data. About six reach machine precision, compared with dozens
for a first-order method, and the last iteration also yields the standard errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

MAX_PASSES = 100


class TaylorExpansion(NamedTuple):
    """The loss, gradient and Hessian evaluated at one point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


class FitResult(NamedTuple):
    """Fitted coefficients and their covariance, the inverse Hessian of the objective."""

    coefficients: np.ndarray
    covariance: np.ndarray


def minimize(
    evaluate_loss: Callable[[np.ndarray], TaylorExpansion],
    penalty: Sequence[float],
    tolerance: float = 1e-8,
) -> FitResult:
    """Minimize a convex loss plus half the ``penalty``-weighted sum of squared coefficients."""
    ridge = np.diag(np.asarray(penalty, dtype=float))
    coefficients = step = np.zeros(len(ridge))
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        candidate = coefficients - step
        loss, gradient, hessian = evaluate_loss(candidate)
        objective = loss + candidate @ ridge @ candidate / 2
        if not np.isfinite(objective) or objective > best_objective + 1e-9 * abs(
            best_objective
        ):
            step = step / 2
            continue
        coefficients = candidate
        best_objective = objective
        covariance = np.linalg.pinv(hessian + ridge, hermitian=True)
        step = covariance @ (gradient + ridge @ coefficients)
        if np.abs(step).max() < tolerance:
            return FitResult(coefficients - step, covariance)
    raise ArithmeticError(f"no convergence within {MAX_PASSES} passes")


def linear_predictor(coefficients: Sequence[float], terms: Sequence[str]) -> str:
    """Build the SQL expression for the dot product of the coefficients and terms."""
    pairs = zip(coefficients, terms, strict=True)
    return (
        "(" + " + ".join(f"{float(value)!r}D * {term}" for value, term in pairs) + ")"
    )


def outer_product_terms(terms: Sequence[str]) -> list[str]:
    """Build SQL expressions for the upper triangle of the outer product, in row-major order."""
    return [f"{a} * {b}" for a, b in combinations_with_replacement(terms, 2)]


def symmetric_from_triangle(triangle: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, ordered as in ``outer_product_terms``."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T


def sum_expressions(frame: DataFrame, expressions: Sequence[str]) -> np.ndarray:
    """Sum each SQL expression over a DataFrame in a single pass."""
    sums_sql = ", ".join(f"coalesce(sum({expr}), 0D)" for expr in expressions)
    return np.array(frame.selectExpr(f"array({sums_sql}) as sums").first().sums)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context for repeated passes; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
