"""Test eligibility, look-back and outcome boundaries with one synthetic beneficiary per case."""

from __future__ import annotations

from dataclasses import replace
from shutil import copytree

import pytest

from claimloom.design import StudyDesign
from claimloom.operators import criteria
from claimloom.operators.codesets import find_diagnosis_days
from claimloom.plans.inputs import open_staged
from claimloom.study import Study, build_cohort
from tests.builders import claim, make_summary_rows, summary, write_folder
from tests.compare import assert_tables_equal, rows

FIRST_FAILED_STEP = {
    "just_old_enough": None,
    "a_day_too_young": 2,
    "no_birth_date": 2,
    "twice_in_one_year": 3,
    "parts_on_separate_rows": 3,
    "one_unknown_hmo_count": None,
    "no_known_hmo_count": 4,
    "diagnosed_365_days_before": 6,
    "diagnosed_366_days_before": None,
    "died_the_day_before": 7,
    "died_that_day": None,
}
BASELINE_CODES = {
    "two_conditions_in_one_code": (["40403"], 3),
    "two_prefixes_of_one_code": (["4373"], 2),
    "liver_hierarchy": (["5715", "5722"], 3),
    "cancer_hierarchy": (["1629", "1970"], 6),
    "codes_as_delivered": (["428.0", " 4280", "v434", "42"], 1),
}
COMORBIDITY_DAYS = {-366: 0, -365: 1, -1: 1, 0: 0}
ADMISSION_DAYS = {0: (False, 365), 1: (True, 1), 365: (True, 365), 366: (False, 365)}


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    summaries = [
        *make_summary_rows("just_old_enough", born="19440101"),
        *make_summary_rows("a_day_too_young", born="19440102"),
        *make_summary_rows("no_birth_date", born=None),
        *2 * [summary("twice_in_one_year", 2009)],
        *make_summary_rows("parts_on_separate_rows", {2008: {"months": "12 12 0 0"}}),
        summary("parts_on_separate_rows", 2008, months="0 12 12 0"),
        *make_summary_rows("one_unknown_hmo_count", {2008: {"months": "12 12 12 -"}}),
        *make_summary_rows("no_known_hmo_count", months="12 12 12 -"),
        *make_summary_rows("died_the_day_before", died=-1),
        *make_summary_rows("died_that_day", died=0),
        *make_summary_rows("admitted_after_death", died=10),
        *make_summary_rows("death_on_next_years_row", {2010: {"died": 300}}),
        *make_summary_rows("listed_twice"),
        summary("listed_twice", 2009, sp_depressn="1"),
    ]
    outpatient_claims = [
        *[claim(f"diagnosed_{n}_days_before", -n, "3004") for n in (365, 366)],
        *[claim(bene_id, -9, *codes) for bene_id, (codes, _) in BASELINE_CODES.items()],
        *[claim(f"comorbidity_{n}", n, "4280") for n in COMORBIDITY_DAYS],
    ]
    inpatient_claims = [claim(f"admitted_{n}", n) for n in ADMISSION_DAYS]
    inpatient_claims.append(claim("admitted_after_death", 20))
    ids_with_summary = {row["desynpuf_id"] for row in summaries}
    bene_ids = ids_with_summary | {
        row["desynpuf_id"] for row in outpatient_claims + inpatient_claims
    }
    data_dir = write_folder(
        tmp_path_factory.mktemp("edges"),
        summaries=summaries
        + [
            row
            for bene_id in bene_ids - ids_with_summary
            for row in make_summary_rows(bene_id)
        ],
        outpatient_claims=outpatient_claims
        + [claim(bene_id, 0, "311") for bene_id in bene_ids],
        inpatient_claims=inpatient_claims,
    )
    return open_staged(spark, data_dir)


@pytest.fixture(scope="module")
def cohort(staged):
    return build_cohort(staged).toArrow()


def collect_outcomes(cohort) -> dict[str, tuple]:
    outcome_rows = rows(
        cohort, "bene_id", "hospitalized_1y", "died_1y", "days_followed"
    )
    return {bene_id: tuple(outcome) for bene_id, *outcome in outcome_rows}


def test_eligibility_reports_first_failed_step(staged):
    steps = dict(rows(Study(staged).eligibility, "bene_id", "first_failed_step"))
    assert {
        bene_id: steps[bene_id] for bene_id in FIRST_FAILED_STEP
    } == FIRST_FAILED_STEP


def test_computes_charlson_index_from_baseline_diagnoses(cohort):
    scores = dict(rows(cohort, "bene_id", "charlson_index"))
    assert [scores[bene_id] for bene_id in BASELINE_CODES] == [
        s for _, s in BASELINE_CODES.values()
    ]
    assert {n: scores[f"comorbidity_{n}"] for n in COMORBIDITY_DAYS} == COMORBIDITY_DAYS


def test_computes_outcomes_within_follow_up_window(cohort):
    outcomes = collect_outcomes(cohort)
    assert {n: outcomes[f"admitted_{n}"][::2] for n in ADMISSION_DAYS} == ADMISSION_DAYS
    assert outcomes["died_that_day"] == (False, True, 0)
    assert outcomes["admitted_after_death"] == (True, True, 10)


def test_death_in_later_summary_requires_any_year_death_source(staged, cohort):
    assert collect_outcomes(cohort)["death_on_next_years_row"] == (False, False, 365)
    any_year_df = build_cohort(staged, StudyDesign(death_source="any_year"))
    assert collect_outcomes(any_year_df)["death_on_next_years_row"] == (
        False,
        True,
        300,
    )


def test_preserves_duplicate_summary_rows(cohort):
    flag_rows = rows(cohort, "bene_id", "cms_depression_flag_2009")
    flags = [flag for bene_id, flag in flag_rows if bene_id == "listed_twice"]
    assert flags == [None, None, True, True]


def test_study_design_configures_criteria_and_windows(staged):
    design = StudyDesign(
        min_age=64, washout_days=364, baseline_days=366, followup_days=366
    )
    cohort = build_cohort(staged, replace(design, coverage_parts=("A", "B"))).toArrow()
    outcomes = collect_outcomes(cohort)
    assert {
        "a_day_too_young",
        "diagnosed_365_days_before",
        "parts_on_separate_rows",
    } <= set(outcomes)
    assert outcomes["admitted_366"] == (True, False, 366)
    assert dict(rows(cohort, "bene_id", "charlson_index"))["comorbidity_-366"] == 1


def test_builds_cohort_for_custom_index_year(spark, tmp_path):
    source_dir = tmp_path / "source"
    write_folder(
        source_dir,
        summaries=make_summary_rows("A"),
        outpatient_claims=[claim("A", "20150301", "311")],
    )
    source_names = {
        f"bene_summary_{year}": "bene_summary_2009" for year in (2014, 2015)
    }
    for name in (*source_names, "inpatient_claims", "outpatient_claims"):
        copytree(
            source_dir / f"{source_names.get(name, name)}.parquet",
            tmp_path / f"{name}.parquet",
        )
    cohort_df = build_cohort(
        open_staged(spark, str(tmp_path)), StudyDesign(index_year=2015)
    )
    assert rows(cohort_df, "bene_id", "age_at_index", "cms_depression_flag_2015") == [
        ("A", 84, None)
    ]


def test_study_design_generates_criteria_descriptions():
    design = StudyDesign(
        2010, entry_label="Gout", prior_years=0, coverage_parts=("A", "B")
    )
    assert design.criteria[2] == "Continuous Part A and B coverage in 2010"
    assert design.criteria[4] == "Gout diagnosis in 2010 (index date = first)"


@pytest.mark.parametrize(
    "setting",
    [{"washout_days": -1}, {"coverage_parts": ("C",)}, {"death_source": "rumour"}],
)
def test_study_design_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        StudyDesign(**setting)


def test_chained_filters_match_attrition_counts_at_every_step(spark, messy_dir):
    study = Study(open_staged(spark, messy_dir))
    beneficiaries_df = study.staged.beneficiaries
    diagnosis_days_df = find_diagnosis_days(study.staged.diagnoses)
    populations = [criteria.select_base_population(beneficiaries_df)]
    for step, *args in [
        (criteria.require_min_age,),
        (criteria.require_continuous_enrollment, beneficiaries_df),
        (criteria.require_fee_for_service, beneficiaries_df),
        (criteria.assign_index_date, diagnosis_days_df),
        (criteria.apply_washout, diagnosis_days_df),
        (criteria.require_alive_at_index,),
    ]:
        populations.append(populations[-1].transform(step, *args))

    row_counts = [population.count() for population in populations]
    assert row_counts == [n for _, n in rows(study.attrition, "step", "n_remaining")]
    assert row_counts == sorted(set(row_counts), reverse=True)
    assert_tables_equal(populations[-1], study.entries)
