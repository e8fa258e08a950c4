"""Cox proportional-hazards regression on whole days, with Breslow's method for ties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.rows import explode_records
from claimloom.models.newton import (
    TaylorExpansion,
    FitResult,
    cached,
    linear_predictor,
    minimize,
    outer_product_terms,
    symmetric_from_triangle,
)


def fit_cox(
    data: DataFrame,
    features: Sequence[str],
    duration: str,
    event: str,
    penalty: float = 1.0,
) -> FitResult:
    """Minimize the negative log partial likelihood plus ``penalty`` / 2 times the squared L2 norm.

    No person-level sort is needed. Each iteration aggregates risk scores by last day of follow-up,
    then computes the risk-set totals as cumulative sums over those daily aggregates.
    """
    names = [f"x{n}" for n in range(len(features))]
    columns = [f"double({feature}) as {name}" for feature, name in zip(features, names)]
    columns += [f"int({duration}) as day", f"double({event}) as event"]
    sum_exprs = [
        "event",
        *[f"event * {name}" for name in names],
        "risk",
        *[f"risk * {term}" for term in (*names, *outer_product_terms(names))],
    ]
    sums = F.expr(f"array({', '.join(f'sum({expr})' for expr in sum_exprs)}) as sums")

    with cached(data.selectExpr(*columns)) as training:

        def evaluate_loss(coefficients: np.ndarray) -> TaylorExpansion:
            scored = training.selectExpr(
                "*", f"exp({linear_predictor(coefficients, names)}) as risk"
            )
            rows_by_day_desc = sorted(
                scored.groupBy("day").agg(sums).collect(), reverse=True
            )
            daily_sums = np.array([row.sums for row in rows_by_day_desc]).reshape(
                -1, len(sum_exprs)
            )
            return _partial_likelihood(daily_sums, coefficients)

        return minimize(evaluate_loss, [penalty] * len(names))


def hazard_ratios(
    data: DataFrame,
    terms: Mapping[str, str],
    duration: str = "days_followed",
    event: str = "admitted",
) -> DataFrame:
    """Estimate the ``hazard_ratio`` and the coefficient's ``std_error`` for each named SQL term."""
    fit = fit_cox(data, list(terms.values()), duration, event)
    estimates = zip(terms, np.exp(fit.coefficients), np.sqrt(np.diag(fit.covariance)))
    records = explode_records(
        {"term": term, "hazard_ratio": float(ratio), "std_error": float(std_error)}
        for term, ratio, std_error in estimates
    )
    return data.selectExpr(f"count_if({event}) as n_events").select(records, "n_events")


def _partial_likelihood(
    daily_sums: np.ndarray, coefficients: np.ndarray
) -> TaylorExpansion:
    """Compute the loss, gradient and Hessian from daily sums sorted by day descending."""
    n_features = len(coefficients)
    events = daily_sums[:, 0]
    event_features = daily_sums[:, 1 : 1 + n_features].sum(axis=0)
    risk_sets = np.cumsum(daily_sums[:, 1 + n_features :], axis=0)[events > 0]
    events = events[events > 0]
    moments = risk_sets[:, 1:] / risk_sets[:, :1]
    means = moments[:, :n_features]
    mean_products = moments[:, n_features:]
    return TaylorExpansion(
        loss=events @ np.log(risk_sets[:, 0]) - event_features @ coefficients,
        gradient=events @ means - event_features,
        hessian=symmetric_from_triangle(events @ mean_products, n_features)
        - (means.T * events) @ means,
    )
