"""Jobs for code sets, comorbidity scores and condition frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.models import multimorbidity
from claimloom.operators import codesets, comorbidity, epidemiology
from claimloom.plans.inputs import (
    open_principal_diagnoses,
    open_staged,
    open_study,
    open_table,
)
from claimloom.sources.store import TableStore


def expand_code_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand analyst-defined code ranges into prefixes for matching diagnoses."""
    return codesets.expand_code_ranges(open_table(spark, data_dir, "condition_ranges"))


def charlson_code_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the Charlson prefixes as ``charlson_codes`` and count diagnoses per prefix."""
    TableStore(spark, out_dir).save(
        "charlson_codes", codesets.charlson_codes(spark).coalesce(1)
    )
    codes = codesets.condition_code_set(spark)
    usage = codesets.count_diagnoses_by_prefix(
        open_staged(spark, data_dir).diagnoses, codes
    )
    return usage.select("condition", "prefix", "weight", "n_diagnoses")


def baseline_conditions(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """List the Charlson conditions that each member had before the index date."""
    return open_study(spark, data_dir, design).baseline_conditions


def charlson_scores(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute each member's baseline Charlson score; severe conditions supersede milder forms."""
    return open_study(spark, data_dir, design).scores


def yearly_charlson_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Charlson scores for all beneficiaries by calendar year."""
    staged = open_staged(spark, data_dir)
    return comorbidity.compute_yearly_scores(staged.beneficiaries, staged.diagnoses)


def charlson_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Charlson score at each hospital admission using a one-year lookback."""
    staged = open_staged(spark, data_dir)
    return comorbidity.compute_scores_as_of(staged.inpatient, staged.diagnoses)


def custom_index_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person on the index defined by ``condition_ranges`` and ``condition_weights``."""
    return comorbidity.compute_custom_index_scores(
        open_staged(spark, data_dir).diagnoses,
        open_table(spark, data_dir, "condition_ranges"),
        open_table(spark, data_dir, "condition_weights"),
    )


def confirmed_cases(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Find people whose entry diagnosis is confirmed by one inpatient or two outpatient claims."""
    return epidemiology.find_confirmed_cases(
        open_study(spark, data_dir, design).entry_events
    )


def flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between claims-based conditions and beneficiary summary chronic flags."""
    staged = open_staged(spark, data_dir)
    return epidemiology.compute_flag_agreement(staged.beneficiaries, staged.diagnoses)


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly prevalence of each Charlson condition by sex and age band."""
    staged = open_staged(spark, data_dir)
    return epidemiology.compute_condition_prevalence(
        staged.beneficiaries, staged.diagnoses
    )


def monthly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly incidence of each condition among continuously enrolled people."""
    staged = open_staged(spark, data_dir)
    return epidemiology.compute_monthly_incidence(
        staged.beneficiaries, staged.diagnoses
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most prevalent principal diagnoses per setting and year."""
    return epidemiology.top_diagnoses(open_principal_diagnoses(spark, data_dir))


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of diagnosis categories with a minimum support of 2% of people."""
    return multimorbidity.frequent_category_sets(open_staged(spark, data_dir).diagnoses)


def comorbidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into six clusters by their Charlson conditions."""
    return multimorbidity.condition_clusters(open_staged(spark, data_dir).diagnoses)
