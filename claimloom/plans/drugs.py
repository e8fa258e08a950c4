"""Jobs for drug exposure analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.models import self_controlled
from claimloom.operators import exposure, pathways, signals
from claimloom.operators.episodes import build_stay_spans
from claimloom.operators.persons import get_earliest_death, build_enrollment_spans
from claimloom.operators.skew import find_hot_keys
from claimloom.plans.inputs import open_staged, open_study, open_usable_fills
from claimloom.sources.scratch import materialize


def drug_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build periods of continuous exposure per person and ingredient from prescription fills."""
    hot_keys = find_hot_keys(open_staged(spark, data_dir).fills, "bene_id")
    return exposure.drug_eras(open_usable_fills(spark, data_dir), hot=hot_keys)


def polypharmacy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concurrent exposure to distinct drugs per person and year."""
    return exposure.count_polypharmacy_days(open_usable_fills(spark, data_dir))


def antidepressant_new_users(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Find eligible new antidepressant users in the index year, using a one-year washout."""
    study = open_study(spark, data_dir, design)
    fills = _materialize_class_fills(spark, data_dir, design)
    starts = exposure.find_new_user_starts(fills, study.staged.beneficiaries, design)
    new_users = exposure.describe_new_users(
        materialize(starts, "new-users"),
        fills,
        study.entry_events,
        design.baseline_days,
    )
    return new_users.withColumnRenamed("last_indication_dt", "last_depression_dt")


def antidepressant_adherence(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute the proportion of days covered (PDC) in each new user's first year."""
    fills = _materialize_class_fills(spark, data_dir, design)
    starts = exposure.find_new_user_starts(
        fills, open_staged(spark, data_dir).beneficiaries, design
    )
    return exposure.compute_adherence(starts, fills, design.followup_days)


def exposure_intervals(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Split each member's follow-up into intervals with and without antidepressant exposure."""
    study = open_study(spark, data_dir, design)
    fills = study.thinned(open_usable_fills(spark, data_dir, design.drug_class))
    return exposure.build_exposure_intervals(materialize(study.people, "people"), fills)


def self_controlled_case_series(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compare within-person admission rates with and without antidepressant exposure."""
    staged = open_staged(spark, data_dir)
    person_time = self_controlled.person_time_by_period(
        build_enrollment_spans(staged.beneficiaries),
        open_usable_fills(spark, data_dir, design.drug_class),
        build_stay_spans(staged.inpatient),
    )
    return self_controlled.fit_case_series(person_time)


def prescription_sequence_symmetry(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Screen for drugs initiated more often after an antidepressant than before it."""
    spans = build_enrollment_spans(open_staged(spark, data_dir).beneficiaries)
    fills = open_usable_fills(spark, data_dir)
    return self_controlled.sequence_symmetry(spans, fills, design.drug_class)


def drug_outcome_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each drug for diagnoses that occur more often after initiation than before it."""
    staged = open_staged(spark, data_dir)
    fills = open_usable_fills(spark, data_dir)
    spans = build_enrollment_spans(staged.beneficiaries)
    return signals.screen_drug_outcomes(fills, staged.diagnoses, spans)


def treatment_pathways(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Count antidepressant pathways after first diagnosis, including switches and combinations."""
    study = open_study(spark, data_dir, design)
    fills = open_usable_fills(spark, data_dir, design.drug_class)
    deaths = get_earliest_death(study.staged.beneficiaries)
    return pathways.count_pathways(
        pathways.build_regimen_steps(study.entry_events, fills, deaths)
    )


def _materialize_class_fills(
    spark: SparkSession, data_dir: str, design: StudyDesign
) -> DataFrame:
    """Materialize the fills for the study's drug class so the full table is scanned only once."""
    return materialize(
        open_usable_fills(spark, data_dir, design.drug_class), "class-fills"
    )
