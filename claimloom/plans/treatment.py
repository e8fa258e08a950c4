"""Jobs that compare members treated with an antidepressant to untreated members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.models import (
    high_dimensional,
    marginal_structural,
    monthly_weights,
    propensity,
)
from claimloom.models.cox import hazard_ratios
from claimloom.operators import covariates
from claimloom.plans.inputs import open_diagnoses, open_study, open_usable_fills
from claimloom.sources.scratch import materialize
from claimloom.study import Study


def treatment_covariates(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return each member's treatment status within 30 days, baseline covariates and outcome."""
    return _build_covariates(*_open_study_and_fills(spark, data_dir, design)).drop(
        "index_dt"
    )


def baseline_code_screen(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Screen every baseline diagnosis category and drug as a potential confounder."""
    study, fills = _open_study_and_fills(spark, data_dir, design)
    members = _materialize_covariates(study, fills)
    diagnoses = study.member_claims.diagnoses
    codes = covariates.baseline_codes(members, diagnoses, fills, design.baseline_days)
    return covariates.screen_confounders(codes, members, ["source", "code"])


def propensity_scores(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Estimate each member's propensity score and stabilized inverse probability weight."""
    scored = _score_members(spark, data_dir, design)
    return scored.select("bene_id", "treated", "propensity", "weight")


def weighted_covariate_balance(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Check covariate balance between treated and untreated members before and after weighting."""
    return propensity.covariate_balance(_score_members(spark, data_dir, design))


def weighted_treatment_effect(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compare crude and weighted admission risks between treated and untreated members."""
    return propensity.admission_risks(_score_members(spark, data_dir, design)).drop(
        "log_ratio_se"
    )


def propensity_matched_pairs(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Match treated members 1:1 to untreated members on propensity score."""
    return propensity.matched_pairs(_score_members(spark, data_dir, design))


def admission_hazard_ratios(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Estimate adjusted hazard ratios of first admission for treatment and the covariates."""
    members = _materialize_covariates(*_open_study_and_fills(spark, data_dir, design))
    return hazard_ratios(members, {"treated": "treated", **propensity.MODEL_TERMS})


def high_dimensional_propensity(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Estimate the treatment effect with 300 covariates selected from all baseline codes."""
    study, fills = _open_study_and_fills(spark, data_dir, design)
    members = _materialize_covariates(study, fills)
    care_settings = ["inpatient", "outpatient", "carrier"]
    diagnoses = study.thinned(open_diagnoses(spark, data_dir, care_settings))
    codes = covariates.baseline_codes(members, diagnoses, fills, design.baseline_days)
    return high_dimensional.estimate_effect(members, codes, design.followup_days)


def treatment_person_months(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return each member's treatment, health status and outcome per 30-day month of follow-up."""
    study, fills = _open_study_and_fills(spark, data_dir, design, design.drug_class)
    people = materialize(study.people, "people")
    return marginal_structural.person_months(people, study.member_claims, fills, design)


def time_varying_weights(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute weights for treatment history and censoring in each month of follow-up."""
    study, fills = _open_study_and_fills(spark, data_dir, design, design.drug_class)
    days = design.followup_days
    months = monthly_weights.follow_up_months(
        study.people, study.member_claims, fills, days
    )
    return monthly_weights.with_monthly_weights(months, days)


def time_varying_treatment_effect(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Estimate the sustained treatment effect, weighted for time-varying health and censoring."""
    months = treatment_person_months(spark, data_dir, design)
    return marginal_structural.estimate_sustained_effect(months, design.followup_days)


def _open_study_and_fills(
    spark: SparkSession,
    data_dir: str,
    design: StudyDesign,
    drug_class: str | None = None,
) -> tuple[Study, DataFrame]:
    study = open_study(spark, data_dir, design)
    return study, study.thinned(open_usable_fills(spark, data_dir, drug_class))


def _build_covariates(study: Study, fills: DataFrame) -> DataFrame:
    history = covariates.build_member_history(
        study.members, study.member_claims, fills, study.design
    )
    return covariates.treatment_covariates(
        study.people, history, study.design.grace_days
    )


def _materialize_covariates(study: Study, fills: DataFrame) -> DataFrame:
    """Build and materialize the covariates, because the models scan them many times."""
    return materialize(_build_covariates(study, fills), "treatment-covariates")


def _score_members(
    spark: SparkSession, data_dir: str, design: StudyDesign
) -> DataFrame:
    members = _materialize_covariates(*_open_study_and_fills(spark, data_dir, design))
    return propensity.propensity_scores(members)
