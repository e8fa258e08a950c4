"""Date arithmetic. Arguments are column names or SQL expressions, and bounds may be integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAYS_PER_YEAR = 365.25


def years_between(start: str, end: str) -> Column:
    """Return elapsed time in years of 365.25 days, which can differ slightly from calendar age."""
    return expr(f"datediff({end}, {start}) / {DAYS_PER_YEAR}D")


def in_days_after(
    date: str, anchor_date: str, last: int | str, first: int = 1
) -> Column:
    """Check whether ``date`` is ``first`` to ``last`` days after ``anchor_date``, inclusive."""
    return expr(f"datediff({date}, {anchor_date}) between {first} and {last}")


def in_year_window(
    date: str, year: int, days_before: int = 0, days_after: int = 0
) -> Column:
    """Check whether ``date`` is in ``year``, extended by ``days_before`` and ``days_after``.

    Expressed as a range filter to allow predicate pushdown.
    """
    return expr(
        f"{date} between date_sub(make_date({year}, 1, 1), {days_before})"
        f" and date_add(make_date({year}, 12, 31), {days_after})"
    )
