"""Time-to-admission estimates.

Members are first aggregated by group and follow-up day. All window functions then run over the
resulting life table, which has at most one row per group and day regardless of cohort size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit, product

from claimloom.functions.dates import DAYS_PER_YEAR


def build_life_table(
    cohort: DataFrame, keys: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute weighted at-risk and outcome counts per group and ``day`` on which follow-up ends."""
    at_risk_window = Window.partitionBy(*keys).orderBy(desc("day"))
    outcome_counts = [
        expr(f"sum(if(outcome = '{outcome}', {weight}, 0)) as n_{outcome}")
        for outcome in ("admitted", "died", "censored")
    ]
    at_risk = F.sum(expr("n_admitted + n_died + n_censored")).over(at_risk_window)
    return (
        cohort.groupBy(*keys, col("days_followed").alias("day"))
        .agg(*outcome_counts)
        .select(
            *keys,
            "day",
            at_risk.alias("n_at_risk"),
            "n_admitted",
            "n_died",
            "n_censored",
        )
    )


def estimate_survival_curves(
    cohort: DataFrame, keys: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Return the life table with survival and cumulative incidence of first admission.

    ``survival`` is the Kaplan-Meier estimate, which treats death as censoring.
    ``cumulative_incidence`` is the Aalen-Johansen estimate, which treats death as a competing risk.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("day")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    hazard = expr("n_admitted / n_at_risk")
    event_free = product(expr("1 - (n_admitted + n_died) / n_at_risk")).over(
        preceding_window
    )
    return (
        build_life_table(cohort, keys, weight)
        .withColumns(
            {
                "survival": product(1 - hazard).over(cumulative_window),
                "_step": hazard * coalesce(event_free, lit(1.0)),
            }
        )
        .withColumn("cumulative_incidence", F.sum("_step").over(cumulative_window))
        .drop("_step")
    )


def compute_admission_rates(cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute admissions per 1,000 person-years and the log-rank expected count for each group."""
    previous_day = lag("day", default=-1).over(Window.partitionBy(*keys).orderBy("day"))
    # Backfill the at-risk count, which applies to every day since the group's previous row.
    daily_counts = (
        build_life_table(cohort, keys)
        .withColumn("_previous", previous_day)
        .selectExpr("*", "explode(sequence(_previous + 1, day)) as _day")
        .selectExpr(
            *keys, "_day", "n_at_risk", "if(_day = day, n_admitted, 0) as n_admitted"
        )
    )
    day_window = Window.partitionBy("_day")
    pooled_hazard = F.sum("n_admitted").over(day_window) / F.sum("n_at_risk").over(
        day_window
    )
    return (
        daily_counts.withColumn("expected", col("n_at_risk") * pooled_hazard)
        .groupBy(*keys)
        .agg(
            expr("max(n_at_risk) as n_people"),
            expr("sum(n_admitted) as n_admitted"),
            expr(f"sum(if(_day > 0, n_at_risk, 0)) / {DAYS_PER_YEAR}D as person_years"),
            expr("sum(expected) as expected_admitted"),
        )
        .selectExpr(
            "* except (expected_admitted)",
            "try_divide(1000 * n_admitted, person_years) as rate_per_1000",
            "expected_admitted",
        )
    )
