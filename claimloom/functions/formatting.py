"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_number,
    format_string,
    lit,
    translate,
)


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a double to fixed decimal places, rounding half to even; ``nan`` if undefined.

    ``format_string`` is avoided because it rounds the double's shortest decimal representation,
    so it differs from C and Python for values just below a tie.
    """
    return coalesce(translate(format_number(value, decimals), ",", ""), lit("nan"))


def format_percent(proportion: Column) -> Column:
    """Format a proportion between 0 and 1 as a percentage, e.g. ``62.5%``."""
    return concat(format_fixed(proportion * 100, 1), lit("%"))


def format_mean_sd(mean: Column, sd: Column, decimals: int) -> Column:
    """Format a mean and standard deviation, e.g. ``71.2 (6.0)``."""
    return format_string(
        "%s (%s)", format_fixed(mean, decimals), format_fixed(sd, decimals)
    )


def percent_of(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded half up to three decimals; null if ``denominator`` is 0.

    Integer division keeps ties exact, which floating-point division would not.
    """
    thousandths = f"(200000 * cast({numerator} as decimal(20)) + {denominator}) div nullif(2 * {denominator}, 0)"
    return expr(f"({thousandths}) / 1000D")
