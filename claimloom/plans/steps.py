"""Jobs that each return one intermediate table of a study, for tracing how a result was derived.

The cohort selection jobs chain the filters in ``operators.criteria``, each building on the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.charlson import SCORE_BANDS
from claimloom.operators import (
    codesets,
    comorbidity,
    criteria,
    outcomes,
    persons,
    summaries,
)
from claimloom.plans.inputs import open_diagnoses, open_staged, open_study
from claimloom.sources.scratch import materialize


def carrier_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numbered diagnosis columns of the carrier (physician) claims."""
    return open_diagnoses(spark, data_dir, ["carrier"])


def earliest_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deceased person's earliest death date across all yearly summaries."""
    return persons.get_earliest_death(open_staged(spark, data_dir).beneficiaries)


def base_population(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 1: select the beneficiary summary rows for the index year."""
    return criteria.select_base_population(
        open_staged(spark, data_dir).beneficiaries, design.index_year
    )


def require_min_age(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 2: filter step 1 to people who meet the minimum age on 1 January."""
    population = base_population(spark, data_dir, design)
    return criteria.require_min_age(population, design.index_year, design.min_age)


def require_continuous_enrollment(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 3: filter step 2 to people with full coverage in every required year."""
    return criteria.require_continuous_enrollment(
        require_min_age(spark, data_dir, design),
        open_staged(spark, data_dir).beneficiaries,
        design.enrollment_years,
        design.coverage_parts,
    )


def require_fee_for_service(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 4: filter step 3 to people with no managed care in the required years."""
    return criteria.require_fee_for_service(
        require_continuous_enrollment(spark, data_dir, design),
        open_staged(spark, data_dir).beneficiaries,
        design.enrollment_years,
    )


def assign_index_date(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 5: filter step 4 to people with an entry diagnosis in the index year.

    The first such diagnosis sets the index date.
    """
    return criteria.assign_index_date(
        require_fee_for_service(spark, data_dir, design),
        open_study(spark, data_dir, design).entry_events,
        design.index_year,
    )


def apply_washout(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 6: filter step 5 to people with no entry diagnosis in the washout period."""
    return criteria.apply_washout(
        materialize(assign_index_date(spark, data_dir, design), "diagnosed"),
        open_study(spark, data_dir, design).entry_events,
        design.washout_days,
    )


def require_alive_at_index(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Step 7: filter step 6 to rows with no recorded death before the index date."""
    return criteria.require_alive_at_index(apply_washout(spark, data_dir, design))


def match_code_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each diagnosis to every matching Charlson condition and code prefix."""
    diagnoses = open_staged(spark, data_dir).diagnoses
    return codesets.match_code_prefixes(
        diagnoses, codesets.condition_code_set(spark)
    ).drop("bit")


def apply_hierarchy(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return the baseline conditions that count towards each member's Charlson index."""
    conditions = open_study(spark, data_dir, design).baseline_conditions
    return comorbidity.apply_hierarchy(conditions, codesets.charlson_hierarchy(spark))


def first_event_after_index(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return each member's first hospital admission during follow-up."""
    return open_study(spark, data_dir, design).admissions


def entry_outcomes(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return each cohort entry's age, outcomes and follow-up time, with their source dates."""
    study = open_study(spark, data_dir, design)
    return outcomes.with_follow_up_outcomes(
        study.entries, study.admissions, design.followup_days
    )


def summarize_continuous(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute the mean and standard deviation of the cohort's age and Charlson index."""
    cohort = open_study(spark, data_dir, design).counted_cohort
    return summaries.summarize_continuous(
        cohort, ["age_at_index", "charlson_index"], "copies"
    )


def summarize_categories(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute the proportion of the cohort that is female and the proportion of each race."""
    cohort = open_study(spark, data_dir, design).counted_cohort
    indicators = {
        **summaries.build_category_indicators("sex", {"F": "Female"}),
        **summaries.build_category_indicators("race_cd", summaries.RACE_LABELS),
    }
    return summaries.summarize_shares(cohort, indicators, "copies")


def summarize_bands(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute the proportion of the cohort in each Charlson index band."""
    cohort = open_study(spark, data_dir, design).counted_cohort
    return summaries.summarize_bands(cohort, "charlson_index", SCORE_BANDS, "copies")


def summarize_flags(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute cohort proportions for the CMS depression, hospitalization and death flags."""
    flags = [f"cms_depression_flag_{design.index_year}", "hospitalized_1y", "died_1y"]
    cohort = open_study(spark, data_dir, design).counted_cohort
    return summaries.summarize_flags(cohort, flags, "copies")
