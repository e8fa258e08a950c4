"""Jobs for hospital stays, episodes of care, utilization and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators import episodes, providers, utilization
from claimloom.operators.networks import build_transfer_networks
from claimloom.operators.persons import get_earliest_death
from claimloom.plans.inputs import open_provider_claims, open_staged, open_study


def hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inpatient segments, overlapping claims and transfers into continuous stays."""
    return episodes.build_hospital_stays(open_staged(spark, data_dir).inpatient)


def stay_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the 30-day outcome of each hospital stay: readmission, death or neither."""
    staged = open_staged(spark, data_dir)
    return episodes.classify_stay_outcomes(
        staged.inpatient, get_earliest_death(staged.beneficiaries)
    )


def fixed_length_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each beneficiary's claims into non-overlapping 90-day episodes."""
    staged = open_staged(spark, data_dir)
    return episodes.build_fixed_length_episodes(staged.inpatient, staged.outpatient)


def hospital_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into networks that are linked by patient transfers."""
    return build_transfer_networks(open_provider_claims(spark, data_dir, "inpatient"))


def hospital_readmission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's observed-to-expected readmission ratio, adjusted for comorbidity."""
    staged = open_staged(spark, data_dir)
    claims = open_provider_claims(spark, data_dir, "inpatient")
    deaths = get_earliest_death(staged.beneficiaries)
    return providers.compute_readmission_ratios(claims, staged.diagnoses, deaths)


def continuity_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each beneficiary's yearly outpatient care is in one facility."""
    return providers.continuity_of_care(
        open_provider_claims(spark, data_dir, "outpatient")
    )


def yearly_cost_and_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inpatient, outpatient and drug utilization and cost per beneficiary and year."""
    return utilization.compute_yearly_utilization(open_staged(spark, data_dir))


def cost_around_index(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Aggregate cohort utilization and cost in 30-day periods before and after the index date."""
    study = open_study(spark, data_dir, design)
    return utilization.compute_cost_around_index(study.members, study.member_claims)
