"""Estimate the effect of sustained treatment with a marginal structural model (Robins et al., 2000).

Health status is a time-varying confounder: it affects treatment and may be affected by it.
Adjusting for current health in a regression would remove part of the effect. Instead, each
person-month is weighted by the inverse probability of the treatment received, and of remaining
uncensored, up to that month.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, product

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.charlson import charlson_score
from claimloom.functions.confidence import Z_95
from claimloom.models.logistic import LogisticModel, fit_logistic
from claimloom.operators.comorbidity import match_condition_events
from claimloom.operators.events import get_events_around_index
from claimloom.operators.persons import with_observed_follow_up
from claimloom.operators.staging import StagedClaims
from claimloom.session import run_concurrently
from claimloom.sources.frames import create_constant_table, union_by_name
from claimloom.sources.scratch import materialize

MONTH_DAYS = 30

_HEALTH_TERMS = [
    "(age_at_index - 75) / 10",
    "female",
    "ln(1 + charlson_index)",
    "ln(1 + visit_days)",
]
# Interaction terms let health affect treatment initiation and discontinuation differently.
_TREATMENT_TERMS = [
    "ln(usually_treated / (1 - usually_treated))",
    "was_treated",
    *_HEALTH_TERMS,
    "if(was_treated, ln(1 + charlson_index), 0)",
    "if(was_treated, ln(1 + visit_days), 0)",
]
_CENSORING_TERMS = [
    "ln(usually_censored / (1 - usually_censored))",
    "treated",
    *_HEALTH_TERMS,
]
_OUTCOME_TERMS = [
    "treated",
    "earlier_months_treated / 12",
    "month / 12",
    "pow(month / 12, 2)",
]

_MEMBER_MONTH_WINDOW = "over (partition by bene_id order by month)"


def count_follow_up_months(days: int) -> int:
    """Return the number of months that start within ``days`` days of follow-up, at least 1."""
    return max(math.ceil(days / MONTH_DAYS), 1)


def person_months(
    cohort: DataFrame,
    staged: StagedClaims,
    fills: DataFrame,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Build one row per member and 30-day ``month`` at risk, for members without baseline ``fills``.

    Covariates are computed as of the day before the month starts and use no later data.
    ``treated``: the member has drug supply, including the grace period. ``charlson_index``: based
    on all diagnoses since the start of baseline. ``visit_days``: outpatient days in the previous
    month. During the month the member may be ``admitted``, or else ``censored`` by death or by the
    end of full fee-for-service coverage. The last month is truncated at the end of follow-up, for
    example to days 361 to 365 of a year.
    """
    follow_up = with_observed_follow_up(cohort, staged.beneficiaries).select(
        "bene_id", "age_at_index", "female", "last_day", "ends_admitted"
    )
    month_end = f"least(month * {MONTH_DAYS}, {design.followup_days})"
    prev_month_end = f"(month - 1) * {MONTH_DAYS}"
    return (
        _monthly_covariate_updates(
            cohort.select("bene_id", "index_dt"), staged, fills, design
        )
        .selectExpr(
            "bene_id",
            "month",
            "visit_days",
            f"bit_or(bits) {_MEMBER_MONTH_WINDOW} as conditions",
            f"bool_or(prior_use) {_MEMBER_MONTH_WINDOW} as prior_user",
            f"coalesce(max(supplied_to) {_MEMBER_MONTH_WINDOW} >= {prev_month_end}, false) as treated",
        )
        .join(follow_up, "bene_id")
        .filter(
            f"prior_user is not true and last_day - int(ends_admitted) >= {prev_month_end}"
        )
        .withColumn("charlson_index", charlson_score("conditions"))
        .selectExpr(
            "bene_id",
            "month",
            "treated",
            "age_at_index",
            "female",
            "charlson_index",
            "visit_days",
            f"ends_admitted and last_day <= {month_end} as admitted",
            f"not ends_admitted and last_day < {month_end} as censored",
        )
    )


def weighted_months(months: DataFrame) -> DataFrame:
    """Return the uncensored rows of ``person_months`` with their cumulative stabilized ``weight``.

    Each factor is a ratio of probabilities of the observed treatment and censoring status. The
    numerator is an empirical proportion given only time and treatment history. The denominator is
    modelled and also conditions on current health.
    """
    months = materialize(
        months.selectExpr(
            "*",
            f"lag(treated, 1, false) {_MEMBER_MONTH_WINDOW} as was_treated",
            f"count_if(treated) {_MEMBER_MONTH_WINDOW} - int(treated) as earlier_months_treated",
        ),
        "person-months",
    )
    base_rates = months.groupBy("month", "was_treated").agg(
        expr("(count_if(treated) + 0.5D) / (count(*) + 1) as usually_treated"),
        expr("(count_if(censored) + 0.5D) / (count(*) + 1) as usually_censored"),
    )
    months = months.join(broadcast(base_rates), ["month", "was_treated"])
    treatment_model, censoring_model = run_concurrently(
        months.sparkSession,
        lambda: _fit_logistic(months, _TREATMENT_TERMS, "treated"),
        lambda: _fit_logistic(months, _CENSORING_TERMS, "censored"),
    )
    weight_factor = expr(
        "if(treated, usually_treated / p_treated, (1 - usually_treated) / (1 - p_treated))"
        " * (1 - usually_censored) / (1 - p_censored)"
    )
    member_window = Window.partitionBy("bene_id").orderBy("month")
    return (
        months.filter("not censored")
        .withColumns(
            {
                "p_treated": treatment_model.probability(),
                "p_censored": censoring_model.probability(),
            }
        )
        .withColumn("weight", product(weight_factor).over(member_window))
    )


def estimate_sustained_effect(months: DataFrame, days: int = 365) -> DataFrame:
    """Compare the always-treated and never-treated strategies over ``days`` days.

    ``hazard_ratio`` has a 95% confidence interval that accounts for the weights and for clustering
    by person. ``risk_sustained`` and ``risk_never`` are the cumulative risks of admission. The
    estimates are null unless both treated and untreated months and an admission were observed.
    A ``mean_weight`` far from 1, or a large ``max_weight``, indicates unreliable estimates.
    """
    weighted = materialize(weighted_months(months), "weighted-months")
    # A partial final month gets its own hazard term.
    n_months = count_follow_up_months(days)
    is_partial_month = f"month * {MONTH_DAYS} > {days}"
    model = _fit_logistic(
        weighted, [*_OUTCOME_TERMS, is_partial_month], "admitted", "weight"
    )
    curves = _strategy_curves(
        model, model.clustered_covariance(weighted, "bene_id"), days
    )
    estimates = create_constant_table(
        months.sparkSession,
        zip(range(1, n_months + 1), *curves.values()),
        "month int, " + ", ".join(f"{name} double" for name in curves),
    )
    is_estimable = weighted.selectExpr(
        "any(treated) and any(not treated) and any(admitted)"
    )
    monthly_stats = weighted.groupBy("month").agg(
        expr("count(*) as n_people"),
        expr("count_if(treated) as n_treated"),
        expr("count_if(admitted) as n_admitted"),
        expr("avg(weight) as mean_weight"),
        expr("max(weight) as max_weight"),
    )
    return (
        estimates.select("month")
        .join(monthly_stats, "month", "left")
        .fillna(0, ["n_people", "n_treated", "n_admitted"])
        .join(estimates.filter(is_estimable.scalar()), "month", "left")
    )


def _monthly_covariate_updates(
    members: DataFrame, staged: StagedClaims, fills: DataFrame, design: StudyDesign
) -> DataFrame:
    """Aggregate fills, diagnoses and visits into covariate updates per member and month.

    Each event is assigned to the first month that starts after it, so all baseline events go to
    month 1.
    """
    n_months = count_follow_up_months(design.followup_days)
    events = union_by_name(
        [
            fills.selectExpr("bene_id", "start_dt as day", "end_dt"),
            match_condition_events(staged.diagnoses).withColumnRenamed("dx_dt", "day"),
            staged.outpatient.selectExpr(
                "bene_id", "from_dt as day", "from_dt as visit_dt"
            ),
        ]
    )
    cutoff_day = (n_months - 1) * MONTH_DAYS
    updates = get_events_around_index(
        members, events, "day", -design.baseline_days, cutoff_day
    ).selectExpr(
        "bene_id",
        f"int(greatest(ceil(datediff(day, index_dt) / {MONTH_DAYS}), 0)) + 1 as month",
        "bit",
        f"if(datediff(index_dt, day) < {MONTH_DAYS}, visit_dt, null) as visit_dt",
        f"datediff(end_dt, index_dt) + {design.grace_days} as supplied_to",
        "end_dt is not null and day < index_dt as prior_use",
    )
    month_spine = members.selectExpr(
        "bene_id", f"explode(sequence(1, {n_months})) as month"
    )
    return (
        union_by_name([updates, month_spine])
        .groupBy("bene_id", "month")
        .agg(
            expr("bit_or(bit) as bits"),
            expr("count(distinct visit_dt) as visit_days"),
            expr("max(supplied_to) as supplied_to"),
            expr("bool_or(prior_use) as prior_use"),
        )
    )


def _fit_logistic(
    months: DataFrame, terms: list[str], label: str, weight: str = "1D"
) -> LogisticModel:
    """Fit a logistic model with a weak penalty that only matters if a small cohort would diverge."""
    return fit_logistic(
        months, terms, label, weight, penalty=0.1, intercept_penalty=0.01
    )


def _strategy_curves(
    model: LogisticModel, covariance: np.ndarray, days: int
) -> dict[str, np.ndarray]:
    """Predict monthly hazard ratios and cumulative risks for always versus never treated."""
    month = np.arange(1, count_follow_up_months(days) + 1)
    ones = np.ones(len(month))
    time_terms = [month / 12, (month / 12) ** 2, month * MONTH_DAYS > days]
    x_sustained, x_never = (
        np.column_stack([ones, treated * ones, treated * (month - 1) / 12, *time_terms])
        for treated in (1, 0)
    )
    risk_sustained, risk_never = (
        1 - np.cumprod(1 / (1 + np.exp(x @ model.coefficients)))
        for x in (x_sustained, x_never)
    )
    contrast = x_sustained - x_never
    log_ratio = contrast @ model.coefficients
    margin = Z_95 * np.sqrt(
        np.einsum("ij,jk,ik->i", contrast, covariance, contrast).clip(min=0)
    )
    return {
        "hazard_ratio": np.exp(log_ratio),
        "ci_low": np.exp(log_ratio - margin),
        "ci_high": np.exp(log_ratio + margin),
        "risk_sustained": risk_sustained,
        "risk_never": risk_never,
        "risk_ratio": risk_sustained / risk_never,
    }
