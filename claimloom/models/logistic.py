"""Low-dimensional logistic regression with an exact ridge penalty and robust standard errors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from claimloom.models.newton import (
    TaylorExpansion,
    cached,
    linear_predictor,
    minimize,
    outer_product_terms,
    symmetric_from_triangle,
    sum_expressions,
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model.

    Features, label and weight are SQL expressions. The first coefficient is the intercept.
    """

    features: tuple[str, ...]
    label: str
    weight: str
    coefficients: np.ndarray
    covariance: np.ndarray

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = linear_predictor(self.coefficients, _build_terms(self.features))
        return expr(f"1 / (1 + exp(-{log_odds}))")

    def clustered_covariance(self, data: DataFrame, cluster_col: str) -> np.ndarray:
        """Compute the sandwich covariance, accounting for weights and intra-cluster correlation."""
        terms = {f"u{n}": term for n, term in enumerate(_build_terms(self.features))}
        residual = expr(self.weight) * (
            expr(f"double({self.label})") - self.probability()
        )
        scores = (
            data.withColumn("_residual", residual)
            .groupBy(cluster_col)
            .agg(
                *[
                    expr(f"sum(_residual * {term}) as {name}")
                    for name, term in terms.items()
                ]
            )
        )
        score_products = sum_expressions(scores, outer_product_terms(list(terms)))
        return (
            self.covariance
            @ symmetric_from_triangle(score_products, len(terms))
            @ self.covariance
        )


def fit_logistic(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1D",
    penalty: float = 1.0,
    intercept_penalty: float = 0.0,
) -> LogisticModel:
    """Minimize the summed negative log-likelihood plus ``penalty`` / 2 times the squared slopes.

    If the label is constant, no minimum exists unless the intercept is also penalized.
    """
    terms = _build_terms(features)
    names = [f"x{n}" for n in range(len(terms))]
    columns = [f"{term} as {name}" for term, name in zip(terms, names)]
    sum_exprs = [
        "w * (greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
        *[f"residual * {name}" for name in names],
        *[f"curvature * {product}" for product in outer_product_terms(names)],
    ]

    with cached(
        data.selectExpr(*columns, f"double({label}) as y", f"{weight} as w")
    ) as training:

        def evaluate_loss(coefficients: np.ndarray) -> TaylorExpansion:
            scored = training.selectExpr(
                "*",
                f"{linear_predictor(coefficients, names)} as z",
                "1 / (1 + exp(-z)) as p",
                "w * (p - y) as residual",
                "w * p * (1 - p) as curvature",
            )
            loss, gradient, hessian_triangle = np.split(
                sum_expressions(scored, sum_exprs), [1, 1 + len(names)]
            )
            return TaylorExpansion(
                loss[0], gradient, symmetric_from_triangle(hessian_triangle, len(names))
            )

        fit = minimize(evaluate_loss, [intercept_penalty] + [penalty] * len(features))
    return LogisticModel(tuple(features), label, weight, *fit)


def _build_terms(features: Sequence[str]) -> list[str]:
    return ["1D", *[f"double({feature})" for feature in features]]
