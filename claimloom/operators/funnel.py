"""Cohort selection and attrition counts based on one flag per eligibility criterion.

Counting seven nested filters would recompute each step's joins for every later step. Evaluating
all criteria once per row produces the cohort and all seven counts in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.rows import explode_records
from claimloom.operators.criteria import (
    ENTRY_COLUMNS,
    select_base_population,
    compute_enrollment_status,
    is_alive_at_index,
    meets_min_age,
    require_min_age,
)
from claimloom.operators.persons import get_earliest_death
from claimloom.operators.skew import join_lookup

# Flag column for each selection step. Step 1 (has a row in the index year) needs no flag.
STEP_FLAGS = {
    2: "old_enough",
    3: "enrolled",
    4: "fee_for_service",
    5: "diagnosed",
    6: "newly_diagnosed",
    7: "alive",
}
STEPS = (1, *STEP_FLAGS)


def find_index_events(
    events: DataFrame, year: int, date_col: str = "dx_dt"
) -> DataFrame:
    """Find each person's first event in ``year`` (``index_dt``) and the previous one (``prior_dt``).

    The index event is the first of its year, so the latest event from earlier years is enough to
    evaluate any washout. This avoids a second join against the events.
    """
    return (
        events.filter(f"{date_col} <= make_date({year}, 12, 31)")
        .groupBy("bene_id")
        .agg(
            expr(f"min(if(year({date_col}) = {year}, {date_col}, null)) as index_dt"),
            expr(f"max(if(year({date_col}) < {year}, {date_col}, null)) as prior_dt"),
        )
        .filter("index_dt is not null")
    )


def passes_washout(days: int | str) -> Column:
    """Check that a ``find_index_events`` row has no event in the ``days`` days before ``index_dt``."""
    no_recent_event = f"prior_dt is null or datediff(index_dt, prior_dt) > {days}"
    return expr(f"index_dt is not null and ({no_recent_event})")


def evaluate_criteria(
    df: DataFrame, year: int | str, min_age: int | str, washout: int | str
) -> DataFrame:
    """Add step flags and ``first_failed_step`` to summary rows with enrollment and event data.

    ``year``, ``min_age`` and ``washout`` are constants, or column names if the study varies by row.
    """
    flags = {
        "old_enough": meets_min_age(year, min_age),
        "enrolled": expr("coalesce(enrolled, false)"),
        "fee_for_service": expr("coalesce(fee_for_service, false)"),
        "diagnosed": expr("index_dt is not null"),
        "newly_diagnosed": passes_washout(washout),
        "alive": is_alive_at_index(),
    }
    when_clauses = " ".join(
        f"when not {flag} then {step}" for step, flag in STEP_FLAGS.items()
    )
    return df.withColumns(flags).selectExpr(
        "*", f"case {when_clauses} end as first_failed_step"
    )


def build_eligibility_flags(
    beneficiaries: DataFrame, events: DataFrame, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return every index-year summary row with its ``index_dt``, flags and first failed step.

    ``events`` holds the entry diagnoses as ``bene_id`` and ``dx_dt``; duplicates have no effect.
    """
    population = select_base_population(beneficiaries, design.index_year)
    person_attrs = compute_enrollment_status(
        beneficiaries, design.enrollment_years, design.coverage_parts
    )
    person_attrs = person_attrs.join(
        find_index_events(events, design.index_year), "bene_id", "left"
    )
    if design.death_source == "any_year":
        population = population.drop("death_dt")
        person_attrs = person_attrs.join(
            get_earliest_death(beneficiaries), "bene_id", "left"
        )
    joined = join_lookup(population, person_attrs, "bene_id", "left")
    return evaluate_criteria(
        joined, design.index_year, design.min_age, design.washout_days
    ).select(*ENTRY_COLUMNS, "index_dt", *STEP_FLAGS.values(), "first_failed_step")


def filter_eligible_rows(flags: DataFrame) -> DataFrame:
    """Keep the rows that meet every criterion.

    Filtering on each flag instead of ``first_failed_step`` allows predicate pushdown through joins.
    """
    return flags.filter(" and ".join(STEP_FLAGS.values()))


def select_cohort_entries(flags: DataFrame) -> DataFrame:
    """Return the summary rows that enter the cohort, with their index date."""
    return filter_eligible_rows(flags).select(*ENTRY_COLUMNS, "index_dt")


def select_observable_population(
    beneficiaries: DataFrame,
    design: StudyDesign = DEPRESSION_STUDY,
    columns: Sequence[str] = ENTRY_COLUMNS,
) -> DataFrame:
    """Return the rows that pass steps 1 to 4: index year, age, enrollment and fee-for-service."""
    population = select_base_population(beneficiaries, design.index_year, columns)
    enrollment = compute_enrollment_status(
        beneficiaries, design.enrollment_years, design.coverage_parts
    )
    return join_lookup(
        require_min_age(population, design.index_year, design.min_age),
        enrollment.filter("enrolled and fee_for_service"),
        "bene_id",
        "left_semi",
    )


def count_attrition(
    flags: DataFrame, criteria: Sequence[str] = DEPRESSION_STUDY.criteria
) -> DataFrame:
    """Compute ``n_remaining`` and ``excluded`` per ``step`` and ``criterion`` in one aggregation."""
    step_records = (
        {
            "step": step,
            "criterion": criterion,
            "n_remaining": expr(f"count(*) - count_if(first_failed_step <= {step})"),
            "excluded": expr(f"count_if(first_failed_step = {step})"),
        }
        for step, criterion in zip(STEPS, criteria, strict=True)
    )
    return flags.select(explode_records(step_records))


def with_excluded_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``excluded``, the drop in ``n_remaining`` from the previous step per ``keys`` group."""
    prev_remaining = lag("n_remaining").over(Window.partitionBy(*keys).orderBy("step"))
    return counts.withColumn(
        "excluded", coalesce(prev_remaining - col("n_remaining"), lit(0))
    )


def build_attrition_report(
    flags: DataFrame, criteria: Sequence[str] = DEPRESSION_STUDY.criteria
) -> DataFrame:
    """Return the remaining and excluded row counts, ordered by step."""
    return count_attrition(flags, criteria).orderBy("step")
