"""Column expressions for 95% confidence intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

Z_95 = 1.959964


def ratio_confidence_interval(ratio: str, log_ratio_se: str) -> dict[str, Column]:
    """Compute ``ci_low`` and ``ci_high`` for a ratio from the standard error of its logarithm."""
    return {
        "ci_low": expr(f"{ratio} * exp(-{Z_95}D * {log_ratio_se})"),
        "ci_high": expr(f"{ratio} * exp({Z_95}D * {log_ratio_se})"),
    }


def poisson_confidence_interval(count: str) -> tuple[Column, Column]:
    """Compute the lower and upper bounds for an observed count using Byar's approximation."""

    def byar_bound(n: str, z: float) -> str:
        return f"{n} * pow(1 - 1 / (9 * {n}) + {z}D / (3 * sqrt({n})), 3)"

    lower = byar_bound(count, -Z_95)
    upper = byar_bound(f"({count} + 1)", Z_95)
    return expr(f"if({count} = 0, 0, {lower})"), expr(upper)
