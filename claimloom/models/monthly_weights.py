"""Stabilized inverse-probability weights for each member and month of follow-up.

The weights can be used as input to a custom marginal structural model. Unlike
``marginal_structural``, this module includes people who were treated before their index date.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lit, product, when

from claimloom.models.logistic import fit_logistic
from claimloom.models.marginal_structural import MONTH_DAYS, count_follow_up_months
from claimloom.operators.comorbidity import compute_scores_as_of
from claimloom.operators.exposure import build_exposure_intervals
from claimloom.operators.persons import with_observed_follow_up
from claimloom.operators.staging import StagedClaims
from claimloom.session import run_concurrently
from claimloom.sources.scratch import materialize

_HEALTH_TERMS = ["(age_at_index - 75) / 10", "female", "charlson_index"]
_OUTPUT_COLUMNS = [
    "bene_id",
    "month",
    "treated",
    "charlson_index",
    "admitted",
    "censored",
]


def follow_up_months(
    cohort: DataFrame, staged: StagedClaims, fills: DataFrame, days: int = 365
) -> DataFrame:
    """Build one row per member and 30-day ``month`` of follow-up, including partial months.

    Treatment and Charlson score are as of the month's first day. A member's last month is flagged
    ``admitted`` if follow-up ends in an admission, or else ``censored`` if it ends before day
    ``days``.
    """
    follow_up = materialize(
        with_observed_follow_up(cohort, staged.beneficiaries), "observed"
    )
    is_last_month = f"month * {MONTH_DAYS} >= last_day"
    months = (
        follow_up.filter("last_day > 0")
        .selectExpr("*", f"explode(sequence(1, last_day, {MONTH_DAYS})) as day")
        .withColumn("month", expr(f"int(day div {MONTH_DAYS}) + 1"))
        .selectExpr(
            "bene_id",
            "month",
            "day",
            "index_dt + day as first_dt",
            "age_at_index",
            "female",
            f"{is_last_month} and ends_admitted as admitted",
            f"{is_last_month} and not ends_admitted and last_day < {days} as censored",
        )
    )
    return (
        months.join(
            build_exposure_intervals(follow_up, fills).drop("admitted"), "bene_id"
        )
        .filter("day between first_day and last_day")
        .withColumnRenamed("exposed", "treated")
        .join(
            compute_scores_as_of(months, staged.diagnoses, "first_dt"),
            ["bene_id", "first_dt"],
        )
        .select(*_OUTPUT_COLUMNS, "age_at_index", "female")
    )


def with_monthly_weights(months: DataFrame, days: int = 365) -> DataFrame:
    """Add the cumulative inverse probability of treatment and censoring ``weight``.

    Each factor is the probability of the observed status given month and treatment, divided by the
    probability given the member's health as well. Treatment factors include the current month;
    censoring factors cover prior months only. The models are fitted on distinct rows, with row
    counts as frequency weights.
    """
    member_window = Window.partitionBy("bene_id").orderBy("month")
    months = months.withColumn(
        "was_treated", lag("treated", 1, False).over(member_window)
    )
    months = materialize(months, "months")
    cells = materialize(
        months.groupBy(*months.drop("bene_id").columns).count(), "month-cells"
    )
    month_terms = [
        f"month = {month}" for month in range(1, count_follow_up_months(days) + 1)
    ]
    treatment_factor, censoring_factor = run_concurrently(
        months.sparkSession,
        partial(
            _stabilized_weight_factor, cells, [*month_terms, "was_treated"], "treated"
        ),
        partial(
            _stabilized_weight_factor,
            cells.filter("not admitted"),
            [*month_terms, "treated"],
            "censored",
        ),
    )
    prior_months_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
    censoring_weight = coalesce(
        product(censoring_factor).over(prior_months_window), lit(1.0)
    )
    return months.select(
        *_OUTPUT_COLUMNS,
        (product(treatment_factor).over(member_window) * censoring_weight).alias(
            "weight"
        ),
    )


def _stabilized_weight_factor(cells: DataFrame, terms: list[str], label: str) -> Column:
    if cells.select(label).distinct().count() < 2:
        return lit(1.0)
    fit_tasks = [
        partial(fit_logistic, cells, model_terms, label, "count")
        for model_terms in (terms, terms + _HEALTH_TERMS)
    ]
    p_reduced, p_full = (
        model.probability()
        for model in run_concurrently(cells.sparkSession, *fit_tasks)
    )
    return when(col(label), p_reduced / p_full).otherwise(
        (1 - p_reduced) / (1 - p_full)
    )
