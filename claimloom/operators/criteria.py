"""Cohort criteria, each defined once as a predicate and exposed as a chainable filter.

The filters work with ``DataFrame.transform`` and can be combined freely. ``funnel`` evaluates the
same predicates together, in fewer passes, to track attrition for every exclusion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from claimloom.design import COVERAGE_COLUMNS
from claimloom.functions.dates import in_year_window, years_between
from claimloom.operators.events import get_lookback_events
from claimloom.operators.skew import join_lookup

ENTRY_COLUMNS = ("bene_id", "birth_dt", "sex", "race_cd", "death_dt")


def meets_min_age(year: int | str, min_age: int | str) -> Column:
    """Check that age on 1 January of ``year`` is at least ``min_age``; false if it is unknown."""
    age = years_between("birth_dt", f"make_date({year}, 1, 1)")
    return coalesce(age >= expr(str(min_age)), lit(False))


def is_alive_at_index() -> Column:
    """Check that a row has an index date and no death date before it."""
    return expr("index_dt is not null and (death_dt is null or death_dt >= index_dt)")


def is_fully_covered(parts: Sequence[str], months: int = 12) -> Column:
    """Check that a summary row has exactly ``months`` months of coverage for each of ``parts``."""
    return expr(
        " and ".join(f"{COVERAGE_COLUMNS[part]} <=> {months}" for part in parts)
    )


def compute_enrollment_status(
    beneficiaries: DataFrame,
    years: Sequence[int] = (2008, 2009),
    parts: Sequence[str] = ("A", "B", "D"),
    months: int = 12,
) -> DataFrame:
    """Flag whether each person is ``enrolled`` and ``fee_for_service`` throughout ``years``.

    Enrolled: every year has a fully covered row. Fee-for-service: every year has a row and the
    maximum non-null number of managed-care months is 0, since such plans generate no claims.
    """
    distinct_years = sorted(set(years))
    year_bit_cases = " ".join(
        f"when {year} then {1 << i}L" for i, year in enumerate(distinct_years)
    )
    all_years_mask = (1 << len(distinct_years)) - 1
    return (
        beneficiaries.filter(col("year").isin(distinct_years))
        .withColumns(
            {
                "_year": expr(f"case year {year_bit_cases} end"),
                "_full": is_fully_covered(parts, months),
            }
        )
        .groupBy("bene_id")
        .agg(
            expr(f"bit_or(if(_full, _year, 0)) = {all_years_mask} as enrolled"),
            expr(
                f"bit_or(_year) = {all_years_mask} and max(hmo_months) <=> 0 as fee_for_service"
            ),
        )
    )


def select_base_population(
    beneficiaries: DataFrame, year: int = 2009, columns: Sequence[str] = ENTRY_COLUMNS
) -> DataFrame:
    """Select the beneficiary summary rows for ``year``, including duplicates."""
    return beneficiaries.filter(f"year = {year}").select(*columns)


def require_min_age(
    population: DataFrame, year: int = 2009, min_age: int = 65
) -> DataFrame:
    """Keep rows whose age on 1 January of ``year`` is at least ``min_age``."""
    return population.filter(meets_min_age(year, min_age))


def require_continuous_enrollment(
    population: DataFrame,
    beneficiaries: DataFrame,
    years: Sequence[int] = (2008, 2009),
    parts: Sequence[str] = ("A", "B", "D"),
    months: int = 12,
) -> DataFrame:
    """Keep people with a fully covered summary row in each of ``years``."""
    enrolled = compute_enrollment_status(beneficiaries, years, parts, months).filter(
        "enrolled"
    )
    return join_lookup(population, enrolled, "bene_id", "left_semi")


def require_fee_for_service(
    population: DataFrame, beneficiaries: DataFrame, years: Sequence[int] = (2008, 2009)
) -> DataFrame:
    """Keep people with a summary row in each of ``years`` and no managed-care months."""
    fee_for_service = compute_enrollment_status(beneficiaries, years).filter(
        "fee_for_service"
    )
    return join_lookup(population, fee_for_service, "bene_id", "left_semi")


def assign_index_date(
    population: DataFrame, events: DataFrame, year: int = 2009, day: str = "dx_dt"
) -> DataFrame:
    """Add each person's first event date in ``year`` as ``index_dt``; drop people without one."""
    index_dates = (
        events.filter(in_year_window(day, year))
        .groupBy("bene_id")
        .agg(F.min(day).alias("index_dt"))
    )
    return join_lookup(population, index_dates, "bene_id")


def apply_washout(
    population: DataFrame, events: DataFrame, days: int = 365, day: str = "dx_dt"
) -> DataFrame:
    """Drop rows whose person has an event 1 to ``days`` days before the index date."""
    join_keys = ["bene_id", "index_dt"]
    members = population.select(*join_keys).distinct()
    prior_events = get_lookback_events(
        members, events.select("bene_id", day), days, day
    )
    eligible = join_lookup(
        population, prior_events.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return eligible.select(*population.columns)


def require_alive_at_index(population: DataFrame) -> DataFrame:
    """Keep rows with no death before the index date; deaths on the index date are retained."""
    return population.filter(is_alive_at_index())
