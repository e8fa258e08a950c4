"""The exact sign test, for counts of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_EXACT_FACTORIAL = 20


def binomial_upper_tail(successes: str, failures: str) -> Column:
    """Return ``P(X >= successes)`` for ``X ~ Binomial(successes + failures, 0.5)``.

    The smaller tail is summed relative to its largest term. Terms more than ``5 * sqrt(trials)``
    positions beyond it are omitted because they are below double precision.
    """
    trials = f"({successes} + {failures})"
    start = f"if({successes} > {failures}, {successes}, {failures} + 1)"
    log_binomial = " - ".join(
        map(_log_factorial, (trials, start, f"({trials} - {start})"))
    )
    term_indices = (
        f"sequence(least({trials}, {start} + ceil(5 * sqrt({trials}))), {start}, -1)"
    )
    scaled_sum = f"aggregate({term_indices}, 0D, (rest, k) -> 1 + rest * ({trials} - k) / (k + 1))"
    tail = f"exp({log_binomial} - {trials} * ln(2)) * {scaled_sum}"
    return expr(
        f"case when {successes} = 0 then 1D when {successes} > {failures} then {tail} else 1 - {tail} end"
    )


def _log_factorial(n: str) -> str:
    """Return a SQL expression for ``ln(n!)``.

    Uses the exact factorial if it fits in 64 bits, otherwise Stirling's series (accurate to 1e-12).
    """
    series = f"1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    stirling = f"{n} * ln({n}) - {n} + ln(2 * pi() * {n}) / 2 + {series}"
    return f"if({n} <= {_MAX_EXACT_FACTORIAL}, ln(factorial(int({n}))), {stirling})"
