"""Jobs that select cohorts and measure their sensitivity to the study design and input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators import codesets, funnel, multi_study, summaries
from claimloom.operators.matching import match_undiagnosed_controls
from claimloom.plans.inputs import open_diagnoses, open_staged, open_study, open_table
from claimloom.sources.store import TableStore
from claimloom.study import Study


def depression_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every date on which a beneficiary had a depression diagnosis."""
    return codesets.find_diagnosis_days(open_staged(spark, data_dir).diagnoses)


def eligibility_flags(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return the eligibility flags and first failed step for each index-year summary row."""
    return open_study(spark, data_dir, design).eligibility.select(
        "bene_id", "index_dt", *funnel.STEP_FLAGS.values(), "first_failed_step"
    )


def cohort_entries(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Select the summary rows that pass all seven eligibility steps, with their index dates."""
    return funnel.select_cohort_entries(open_study(spark, data_dir, design).eligibility)


def baseline_diagnoses(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Extract all diagnoses in each member's lookback period, for covariates and chart review."""
    return open_study(spark, data_dir, design).baseline_diagnoses.selectExpr(
        "bene_id",
        "index_dt",
        "* except (bene_id, index_dt)",
        "datediff(index_dt, dx_dt) as days_before",
    )


def study_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
    study: Study | None = None,
) -> DataFrame:
    """Build and save the analysis-ready cohort, with score and outcomes, and its attrition table."""
    store = TableStore(spark, out_dir)
    study = study or Study(open_staged(spark, data_dir), design, store)
    return store.save_all({"cohort": study.cohort, "attrition": study.attrition})[
        "cohort"
    ]


def person_level_cohort(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Build the cohort with one row per beneficiary, using deaths from all yearly summaries."""
    return open_study(spark, data_dir, design).people


def cohort_summary_by_outcome(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute cohort summary statistics, overall and stratified by hospitalization."""
    cohort = open_study(spark, data_dir, design).counted_cohort
    return summaries.summarize_by_outcome(cohort, design.index_year, "copies")


def matched_controls(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Match each member to a never-diagnosed control on sex, birth year and state."""
    study = open_study(spark, data_dir, design)
    return match_undiagnosed_controls(
        funnel.select_cohort_entries(study.eligibility),
        study.staged.beneficiaries,
        study.entry_events,
        design,
    )


def design_sensitivity(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Measure how cohort size and outcomes vary with washout, follow-up and drug coverage."""
    study = open_study(spark, data_dir, design)
    staged = study.staged
    return multi_study.compute_design_sensitivity(
        staged.beneficiaries, study.entry_events, staged.inpatient, design
    )


def carrier_definition_comparison(
    spark: SparkSession,
    data_dir: str,
    design: StudyDesign = DEPRESSION_STUDY,
    study: Study | None = None,
) -> DataFrame:
    """Compare cohort membership and index dates with and without carrier (physician) claims."""
    study = study or open_study(spark, data_dir, design)
    carrier_dx = open_diagnoses(spark, data_dir, ["carrier"])
    carrier_events = codesets.filter_diagnoses_by_prefix(
        carrier_dx, study.design.entry_prefixes
    )
    all_events = study.entry_events.unionByName(carrier_events)
    flags_with_carrier = funnel.build_eligibility_flags(
        study.staged.beneficiaries, all_events, study.design
    )

    def select_index_dates(flags: DataFrame, alias: str) -> DataFrame:
        return (
            funnel.filter_eligible_rows(flags)
            .selectExpr("bene_id", f"index_dt as {alias}")
            .distinct()
        )

    without_carrier = select_index_dates(study.eligibility, "index_without")
    with_carrier = select_index_dates(flags_with_carrier, "index_with")
    return without_carrier.join(with_carrier, "bene_id", "full").selectExpr(
        "*",
        "case when index_without is null then 'added' when index_with is null then 'dropped'"
        " when index_with < index_without then 'earlier' else 'same' end as change",
    )


def multi_study_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eligibility funnel for each study in ``study_definitions`` and report attrition."""
    staged = open_staged(spark, data_dir)
    studies = open_table(spark, data_dir, "study_definitions")
    code_ranges = open_table(spark, data_dir, "condition_ranges")
    events = multi_study.entry_events(staged.diagnoses, code_ranges, studies)
    return multi_study.attrition(staged.beneficiaries, events, studies)


def multi_study_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cohorts of all defined studies and save them, partitioned by study."""
    staged = open_staged(spark, data_dir)
    studies = open_table(spark, data_dir, "study_definitions")
    code_ranges = open_table(spark, data_dir, "condition_ranges")
    events = multi_study.entry_events(staged.diagnoses, code_ranges, studies)
    cohorts = multi_study.build_cohorts(
        staged.beneficiaries, events, staged.inpatient, studies
    )
    rebalanced = cohorts.hint("rebalance", "study_id")
    return TableStore(spark, out_dir).save(
        "study_cohorts", rebalanced, partition_by=["study_id"]
    )
