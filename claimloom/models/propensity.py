"""Propensity scores and propensity-based comparisons of treated and untreated members.

``members`` is the output of ``operators.covariates.treatment_covariates``. ``weightings`` maps the
name of each weighting scheme to the SQL expression for its weight.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from claimloom.functions.rows import explode_records, explode_values
from claimloom.models.logistic import fit_logistic
from claimloom.operators.covariates import COVARIATES
from claimloom.operators.matching import match_within_caliper
from claimloom.sources.frames import fill_missing_report_rows

# Model term for each baseline covariate: age is in decades from 75 and counts are log-transformed.
MODEL_TERMS = {
    "age_at_index": "(age_at_index - 75) / 10",
    "female": "female",
    "charlson_index": "charlson_index",
    "prior_admission": "prior_admission",
    "visit_days": "ln(1 + visit_days)",
    "n_drugs": "ln(1 + n_drugs)",
}

CRUDE_AND_WEIGHTED = {"crude": "1D", "weighted": "weight"}


def with_stabilized_weights(
    members: DataFrame, add_propensity: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a model's ``propensity`` and the stabilized inverse-probability ``weight``.

    If all or no members are treated, no model is fitted: propensity is null and weight is 1.
    """
    p_treated = members.selectExpr("avg(double(treated))").first()[0]
    if p_treated in (None, 0, 1):
        return members.selectExpr("*", "double(null) as propensity", "1D as weight")
    return add_propensity(members).selectExpr(
        "*",
        f"if(treated, {p_treated!r}D / propensity, (1 - {p_treated!r}D) / (1 - propensity)) as weight",
    )


def propensity_scores(members: DataFrame) -> DataFrame:
    """Weight members using a ridge logistic model of treatment on the baseline covariates."""

    def add_propensity(df: DataFrame) -> DataFrame:
        model = fit_logistic(df, list(MODEL_TERMS.values()), "treated")
        return df.withColumn("propensity", model.probability())

    return with_stabilized_weights(members, add_propensity)


def explode_weightings(members: DataFrame, weightings: Mapping[str, str]) -> DataFrame:
    """Return one row per member and ``weighting``, with the weight in column ``w``."""
    weights = explode_records(
        {"weighting": name, "w": expr(sql)} for name, sql in weightings.items()
    )
    return members.select("*", weights)


def covariate_balance(
    members: DataFrame,
    weightings: Mapping[str, str] = CRUDE_AND_WEIGHTED,
    covariates: Sequence[str] = COVARIATES,
) -> DataFrame:
    """Compute group means and the standardized mean difference (``smd``) per weighting and covariate.

    The standard deviation is always unweighted, so that weighting cannot improve the balance merely
    by adding variance.
    """
    covariate_values = explode_records(
        {"covariate": name, "x": expr(f"double({name})")} for name in covariates
    )
    mean_template = "sum(w * x) filter (where {0}) / sum(w) filter (where {0})"
    variance_sum = (
        "var_pop(x) filter (where treated) + var_pop(x) filter (where not treated)"
    )
    balance = (
        explode_weightings(members, weightings)
        .select("weighting", "w", "treated", covariate_values)
        .groupBy("weighting", "covariate")
        .agg(
            expr(f"{mean_template.format('treated')} as mean_treated"),
            expr(f"{mean_template.format('not treated')} as mean_untreated"),
            expr(f"sqrt(({variance_sum}) / 2) as pooled_sd"),
        )
        .selectExpr("*", "try_divide(mean_treated - mean_untreated, pooled_sd) as smd")
    )
    report_keys = product(weightings, covariates)
    return fill_missing_report_rows(
        balance, report_keys, "weighting string, covariate string"
    )


def admission_risks(
    members: DataFrame,
    weightings: Mapping[str, str] = CRUDE_AND_WEIGHTED,
    days: Sequence[int] = (90, 180, 365),
) -> DataFrame:
    """Compute weighted Kaplan-Meier admission risks and their ratio at each ``day``.

    ``log_ratio_se`` is the standard error of the log risk ratio. Following Xie and Liu (2005), it
    uses the effective number at risk in Greenwood's formula and treats the weights as fixed.
    """
    risk_set_window = Window.partitionBy("weighting", "treated").orderBy(
        desc("days_followed")
    )
    hazards = (
        explode_weightings(members, weightings)
        .groupBy("weighting", "treated", "days_followed")
        .agg(
            expr("sum(w) as ending"),
            expr("sum(w * w) as ending_squares"),
            expr("sum(if(admitted, w, 0)) as events"),
        )
        .withColumns(
            {
                "at_risk": F.sum("ending").over(risk_set_window),
                "squares": F.sum("ending_squares").over(risk_set_window),
            }
        )
        .withColumn("day", explode_values(days))
        .selectExpr("*", "if(days_followed <= day, events / at_risk, 0) as hazard")
    )
    group_risks = hazards.groupBy("weighting", "treated", "day").agg(
        (1 - F.product(expr("1 - hazard"))).alias("risk"),
        expr(
            "sum(try_divide(hazard, 1 - hazard) * squares / pow(at_risk, 2)) as greenwood"
        ),
    )
    risk_ratios = (
        group_risks.groupBy("weighting", "day")
        .agg(
            expr("max(if(treated, risk, null)) as risk_treated"),
            expr("max(if(treated, null, risk)) as risk_untreated"),
            expr("sqrt(sum(greenwood * pow(try_divide(1 - risk, risk), 2))) as error"),
        )
        .selectExpr(
            "* except (error)",
            "try_divide(risk_treated, risk_untreated) as risk_ratio",
            "if(risk_ratio > 0, error, null) as log_ratio_se",
        )
    )
    return fill_missing_report_rows(
        risk_ratios, product(weightings, days), "weighting string, day int"
    )


def matched_pairs(scored_members: DataFrame, caliper_sds: float = 0.2) -> DataFrame:
    """Match treated to untreated members on the log-odds of their propensity.

    The caliper is ``caliper_sds`` standard deviations of the log-odds over all members.
    """
    logit_scores = scored_members.selectExpr(
        "bene_id",
        "treated",
        "propensity",
        "ln(propensity) - log1p(-propensity) as score",
    )
    score_stddev = logit_scores.selectExpr("coalesce(stddev_pop(score), 0)").first()[0]
    return match_within_caliper(logit_scores, caliper_sds * score_stddev).selectExpr(
        "bene_id as treated_id", "propensity", "control_id", "distance"
    )
