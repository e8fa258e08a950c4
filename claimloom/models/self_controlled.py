"""Self-controlled drug safety designs, in which each person serves as their own control.

Time-invariant confounders, measured or not, cancel out. These designs therefore provide a check on
the cohort comparison, which can adjust only for covariates recorded in claims.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from claimloom.functions.confidence import ratio_confidence_interval
from claimloom.functions.rows import explode_records
from claimloom.models.newton import (
    TaylorExpansion,
    FitResult,
    minimize,
    outer_product_terms,
    symmetric_from_triangle,
    sum_expressions,
)
from claimloom.operators.exposure import ERA_GAP_DAYS
from claimloom.operators.intervals import merge_intervals
from claimloom.sources.frames import union_by_name
from claimloom.sources.scratch import materialize

# Exposure periods for observed days. The first is the reference period.
PERIODS = ("unexposed", "before_start", "early_use", "later_use")


def person_time_by_period(
    spans: DataFrame, fills: DataFrame, stays: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count each person's ``days_<period>`` and ``events_<period>`` within enrollment ``spans``.

    Exposure is any drug era built from ``fills``, across all ingredients. Its first ``window_days``
    days are early use. The same number of days before an era form a separate pre-exposure period,
    because an admission often prompts the prescription. Events are the start dates of ``stays``.
    To avoid exploding to one row per day, all boundaries are unioned into one timeline per person,
    and a running window carries the state forward to the next boundary.
    """
    eras = merge_intervals(fills, ["bene_id"], max(ERA_GAP_DAYS, window_days))
    later_use_start = (
        f"if(start_dt + {window_days} <= end_dt, start_dt + {window_days}, null)"
    )
    boundaries = f"stack(4, start_dt - {window_days}, 1, start_dt, 2, {later_use_start}, 3, end_dt + 1, 0)"
    timeline = union_by_name(
        [
            eras.selectExpr("bene_id", f"{boundaries} as (day, period)").filter(
                "day is not null"
            ),
            spans.selectExpr(
                "bene_id", "stack(2, start_dt, 1, end_dt + 1, -1) as (day, enrolls)"
            ),
            stays.selectExpr("bene_id", "start_dt as day", "1 as event"),
        ]
    )
    person_window = "over (partition by bene_id order by day)"
    period_totals = [
        expr(f"sum(if(period = {index}, {measure}, 0)) as {measure}_{name}")
        for index, name in enumerate(PERIODS)
        for measure in ("days", "events")
    ]
    return (
        timeline.repartition("bene_id")
        .selectExpr(
            "bene_id",
            "coalesce(event, 0) as events",
            f"coalesce(last(period, true) {person_window}, 0) as period",
            f"sum(enrolls) {person_window} > 0 as observed",
            f"datediff(lead(day) {person_window}, day) as days",
        )
        .filter("observed")
        .groupBy("bene_id")
        .agg(*period_totals)
    )


def fit_case_series(person_time: DataFrame) -> DataFrame:
    """Estimate the within-person event ``rate_ratio`` of each ``period`` versus unexposed time.

    Fits the self-controlled case series of Farrington (1995) to the output of
    ``person_time_by_period``. Only people with an event and some exposure contribute. A period
    without events has no estimate.
    """
    total_events = " + ".join(f"events_{name}" for name in PERIODS)
    cases = person_time.withColumn("n", expr(total_events))
    cases = materialize(
        cases.filter("n > 0 and days_early_use + days_later_use > 0"), "cases"
    )
    fit = _fit_conditional_poisson(cases)
    log_ratios = [0.0, *fit.coefficients]
    std_errors = [0.0, *np.sqrt(np.diag(fit.covariance))]
    report_rows = explode_records(
        {
            "period": name,
            "n_people": expr(f"count_if(days_{name} > 0)"),
            "n_days": expr(f"coalesce(sum(days_{name}), 0)"),
            "n_events": expr(f"coalesce(sum(events_{name}), 0)"),
            "rate_ratio": when(
                expr(f"least(sum(events_{name}), sum(events_unexposed)) > 0"),
                float(np.exp(log_ratio)),
            ),
            "error": float(std_error),
        }
        for name, log_ratio, std_error in zip(PERIODS, log_ratios, std_errors)
    )
    return (
        cases.select(report_rows)
        .withColumns(ratio_confidence_interval("rate_ratio", "error"))
        .drop("error")
    )


def sequence_symmetry(
    spans: DataFrame,
    fills: DataFrame,
    drug_class: str,
    days: int = 180,
    run_in_days: int = 180,
) -> DataFrame:
    """Count the people who started each other ingredient before and after starting ``drug_class``.

    Without a causal link both orders are about equally likely (Hallas, 1996), so a ratio well above
    1 suggests a drug prescribed for a side effect. Both first fills must be within ``days`` days of
    each other. The person must be enrolled for that long on either side of the index date, and for
    ``run_in_days`` before that, to exclude prevalent users. The ratio is not adjusted for
    prescribing trends.
    """
    other_ingredient = when(col("drug_class") != drug_class, col("ingredient")).alias(
        "ingredient"
    )
    first_fills = fills.groupBy("bene_id", other_ingredient).agg(
        F.min("start_dt").alias("first_dt")
    )
    first_fills = materialize(first_fills, "first-fills")
    index_dates = (
        first_fills.filter("ingredient is null")
        .join(spans, "bene_id")
        .filter(f"first_dt between start_dt + {days + run_in_days} and end_dt - {days}")
        .selectExpr("bene_id", "first_dt as index_dt")
    )
    return (
        first_fills.join(index_dates, "bene_id")
        .filter(f"abs(datediff(first_dt, index_dt)) between 1 and {days}")
        .groupBy("ingredient")
        .agg(
            expr("count_if(first_dt < index_dt) as n_before"),
            expr("count_if(first_dt > index_dt) as n_after"),
        )
        .selectExpr("*", "(n_after + 0.5D) / (n_before + 0.5D) as sequence_ratio")
        .withColumns(
            ratio_confidence_interval(
                "sequence_ratio", "sqrt(1 / (n_after + 0.5D) + 1 / (n_before + 0.5D))"
            )
        )
    )


def _fit_conditional_poisson(cases: DataFrame) -> FitResult:
    """Fit log rate ratios by conditional Poisson regression.

    Within a person, the probability of an event falling in a period is proportional to the period's
    days times its rate.
    """
    share_cols = [f"share_{name}" for name in PERIODS[1:]]

    def evaluate_loss(log_ratios: np.ndarray) -> TaylorExpansion:
        rates = dict(zip(PERIODS, [1.0, *np.exp(log_ratios.clip(max=100)).tolist()]))
        scored = cases.selectExpr(
            "*",
            " + ".join(f"{rate!r}D * days_{name}" for name, rate in rates.items())
            + " as whole",
            *[
                f"{rates[name]!r}D * days_{name} / whole as share_{name}"
                for name in PERIODS[1:]
            ],
        )
        expressions = ["n * ln(whole)", *[f"events_{name}" for name in PERIODS[1:]]]
        expressions += [
            f"n * {term}" for term in (*share_cols, *outer_product_terms(share_cols))
        ]
        n_params = len(share_cols)
        sums = sum_expressions(scored, expressions)
        (loss,), observed, expected, cross_products = np.split(
            sums, [1, 1 + n_params, 1 + 2 * n_params]
        )
        hessian = np.diag(expected) - symmetric_from_triangle(cross_products, n_params)
        return TaylorExpansion(
            loss - observed @ log_ratios, expected - observed, hessian
        )

    # The weak ridge penalty only keeps the coefficients finite when a period has no events.
    return minimize(evaluate_loss, [1e-3] * len(share_cols))
