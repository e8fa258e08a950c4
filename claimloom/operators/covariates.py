"""Treatment, baseline covariates and code histories for comparing treated and untreated members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.codes import code_category
from claimloom.operators.events import get_events_around_index, get_lookback_events
from claimloom.operators.staging import StagedClaims
from claimloom.sources.frames import union_by_name, union_tagged

COVARIATES = (
    "age_at_index",
    "female",
    "charlson_index",
    "prior_admission",
    "visit_days",
    "n_drugs",
)


def build_member_history(
    members: DataFrame,
    staged: StagedClaims,
    fills: DataFrame,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Summarize each member's baseline utilization and exposure to the study's drug class.

    ``fills`` must contain only valid fills. All three sources share one join and one aggregation.
    """
    in_drug_class = col("drug_class") == design.drug_class
    history = union_tagged(
        {
            "fill": fills.select(
                "bene_id", "start_dt", "ingredient", in_drug_class.alias("in_class")
            ),
            "admission": staged.inpatient.selectExpr("bene_id", "from_dt as start_dt"),
            "visit": staged.outpatient.selectExpr("bene_id", "from_dt as start_dt"),
        },
        "kind",
    )
    return (
        get_events_around_index(
            members, history, "start_dt", -design.baseline_days, design.grace_days
        )
        .filter("start_dt < index_dt or in_class")
        .selectExpr(
            "bene_id",
            "kind",
            "ingredient",
            "in_class",
            "start_dt < index_dt as in_baseline",
            "if(kind = 'visit', start_dt, null) as visit_dt",
        )
        .distinct()
        .groupBy("bene_id")
        .agg(
            expr("bool_or(in_class and in_baseline) as prior_user"),
            expr("bool_or(not in_baseline) as treated"),
            expr("bool_or(kind = 'admission') as prior_admission"),
            expr("count(visit_dt) as visit_days"),
            expr("count_if(kind = 'fill' and in_baseline) as n_drugs"),
        )
    )


def treatment_covariates(
    members: DataFrame, history: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Return one row per eligible member with ``index_dt``, ``treated``, covariates and outcome.

    This is a landmark design. To avoid immortal time bias, members must be followed beyond the
    grace period in which treatment is determined. Members whose ``history`` (from
    ``build_member_history``) shows baseline use of the drug class are excluded.
    """
    return (
        members.filter(f"days_followed > {grace_days}")
        .join(history, "bene_id", "left")
        .filter("prior_user is not true")
        .fillna(
            {"treated": False, "prior_admission": False, "visit_days": 0, "n_drugs": 0}
        )
        .selectExpr(
            "bene_id",
            "index_dt",
            "treated",
            *COVARIATES,
            "days_followed",
            "outcome = 'admitted' as admitted",
        )
    )


def baseline_codes(
    members: DataFrame, diagnoses: DataFrame, fills: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Return members' baseline diagnosis categories and ingredients as ``source`` and ``code``.

    ``n_days`` counts a member's distinct days with the code. ``treated`` and ``admitted`` are
    passed through from the output of ``treatment_covariates``.
    """
    categories = diagnoses.withColumn("code", code_category("icd9"))
    drugs = fills.withColumnsRenamed({"start_dt": "dx_dt", "ingredient": "code"})
    codes = union_by_name(
        [
            categories.selectExpr("bene_id", "dx_dt", "setting as source", "code"),
            drugs.selectExpr("bene_id", "dx_dt", "'drug' as source", "code"),
        ]
    )
    return (
        get_lookback_events(
            members.select("bene_id", "index_dt", "treated", "admitted"),
            codes,
            lookback_days,
        )
        .groupBy("bene_id", "treated", "admitted", "source", "code")
        .agg(count_distinct("dx_dt").alias("n_days"))
    )


def screen_confounders(
    member_codes: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate the confounding bias from not adjusting for each code (Bross, 1966).

    ``member_codes`` has one row per member and code, where ``keys`` identify the code. Every
    proportion gets a 0.5 continuity correction, so that rare codes give finite ratios.
    """
    totals = members.selectExpr(
        "(count(*) as people, count_if(treated) as treated, count_if(admitted) as admitted)"
    )

    def smoothed_proportion(count: str, size: str) -> str:
        return f"(({count} + 0.5D) / ({size} + 1))"

    risk_with_code = smoothed_proportion("n_admitted", "n_people")
    risk_without_code = smoothed_proportion(
        "total.admitted - n_admitted", "total.people - n_people"
    )
    treated_prevalence = smoothed_proportion("n_treated", "total.treated")
    untreated_prevalence = smoothed_proportion(
        "n_people - n_treated", "total.people - total.treated"
    )
    return (
        member_codes.groupBy(*keys)
        .agg(
            expr("count(*) as n_people"),
            expr("count_if(treated) as n_treated"),
            expr("count_if(admitted) as n_admitted"),
        )
        .withColumn("total", totals.scalar())
        .selectExpr("*", f"{risk_with_code} / {risk_without_code} as risk_ratio")
        .selectExpr(
            "* except (total)",
            f"({treated_prevalence} * (risk_ratio - 1) + 1)"
            f" / ({untreated_prevalence} * (risk_ratio - 1) + 1) as bias",
        )
    )
