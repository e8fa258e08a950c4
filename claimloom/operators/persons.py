"""Deduplicate possibly conflicting beneficiary summary rows by person or by person and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from claimloom.design import COVERAGE_COLUMNS
from claimloom.operators.intervals import merge_intervals

PERSON_YEAR = ["bene_id", "year"]


def get_earliest_death(beneficiaries: DataFrame) -> DataFrame:
    """Return the earliest ``death_dt`` for each person with a recorded death."""
    deaths = beneficiaries.filter("death_dt is not null")
    return deaths.groupBy("bene_id").agg(F.min("death_dt").alias("death_dt"))


def person_years(beneficiaries: DataFrame) -> DataFrame:
    """Return the distinct ``bene_id`` and ``year`` pairs, excluding null ids."""
    return beneficiaries.filter("bene_id is not null").select(*PERSON_YEAR).distinct()


def get_latest_records(
    df: DataFrame,
    key: str = "bene_id",
    order_by: str = "year",
    columns: Sequence[str] | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return ``columns`` from each key's latest row by ``order_by``, breaking ties on ``columns``.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row and any
    additional ``aggregates`` share the same shuffle.
    """
    columns = columns or [name for name in df.columns if name not in (key, order_by)]
    latest = df.groupBy(key).agg(
        F.max(struct(order_by, *columns)).alias("_row"), *aggregates
    )
    return latest.selectExpr(key, "_row.*", f"* except ({key}, _row)")


def build_person_records(beneficiaries: DataFrame) -> DataFrame:
    """Summarize each person's latest demographics, years on file and recorded death dates."""
    # Sets of years and dates stay small, and two distinct counts would shuffle every row three
    # times.
    history_aggs = [
        expr("min(year) as first_year"),
        expr("bigint(size(collect_set(year))) as n_years"),
        expr("min(death_dt) as earliest_death_dt"),
        expr("bigint(size(collect_set(death_dt))) as n_death_dates"),
    ]
    demographics = ["birth_dt", "sex", "race_cd", "state_cd"]
    return get_latest_records(
        beneficiaries, columns=demographics, aggregates=history_aggs
    )


def build_enrollment_spans(beneficiaries: DataFrame) -> DataFrame:
    """Merge consecutive fully covered years without managed care into spans truncated at death."""
    covered = " and ".join(f"{column} = 12" for column in COVERAGE_COLUMNS.values())
    years = beneficiaries.filter(
        f"bene_id is not null and hmo_months = 0 and {covered}"
    ).selectExpr(
        "bene_id",
        "make_date(year, 1, 1) as start_dt",
        "make_date(year, 12, 31) as end_dt",
    )
    return (
        merge_intervals(years, ["bene_id"])
        .join(get_earliest_death(beneficiaries), "bene_id", "left")
        .selectExpr("bene_id", "start_dt", "least(end_dt, death_dt) as end_dt")
        .filter("start_dt <= end_dt")
        .selectExpr("*", "datediff(end_dt, start_dt) + 1 as n_days")
    )


def with_observed_follow_up(cohort: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Add each member's ``last_day`` of covered follow-up and an ``ends_admitted`` flag.

    Cohort entry implies coverage for the rest of the index year. After that, follow-up is censored
    at the end of continuous enrollment.
    """
    next_jan1 = "make_date(year(index_dt) + 1, 1, 1)"
    spans = build_enrollment_spans(beneficiaries).selectExpr(
        "bene_id as _id", "start_dt", "end_dt"
    )
    still_enrolled = expr(f"bene_id = _id and {next_jan1} between start_dt and end_dt")
    return cohort.join(spans, still_enrolled, "left").selectExpr(
        *cohort.columns,
        f"least(days_followed, datediff(coalesce(end_dt, {next_jan1} - 1), index_dt)) as last_day",
        "outcome = 'admitted' and last_day = days_followed as ends_admitted",
    )
