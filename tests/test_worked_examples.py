"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from claimloom.plans import care, drugs, outcomes, treatment
from tests.builders import claim, fill, make_summary_rows, index_date_plus, write_folder
from tests.compare import rows

PRODUCTS = [
    {"ndc": "001", "ingredient": "alpha", "drug_class": "antidepressant"},
    {"ndc": "002", "ingredient": "beta", "drug_class": "antidepressant"},
    {"ndc": "003", "ingredient": "gamma", "drug_class": "statin"},
]


@pytest.fixture
def folder(tmp_path):
    """Return a data folder factory whose ``members`` enter the cohort on the default index date."""

    def write_dataset(members=(), summaries=(), outpatient_claims=(), **tables) -> str:
        provided_ids = {row["desynpuf_id"] for row in summaries}
        default_rows = [
            row
            for person in members
            if person not in provided_ids
            for row in make_summary_rows(person)
        ]
        return write_folder(
            tmp_path,
            summaries=[*summaries, *default_rows],
            outpatient_claims=[
                *outpatient_claims,
                *[claim(person, 0, "311") for person in members],
            ],
            drug_products=PRODUCTS,
            **tables,
        )

    return write_dataset


def test_drug_eras_merge_gaps_of_at_most_30_days(spark, folder):
    fills = [fill("A", 0), fill("A", 0), fill("A", 20), fill("A", 80), fill("A", 141)]
    fills += [
        fill("A", 5, "002", "10"),
        fill("A", 110, supply="0"),
        fill("A", 110, "999"),
    ]
    assert rows(drugs.drug_eras(spark, folder(drug_events=fills))) == [
        ("A", "alpha", index_date_plus(0), index_date_plus(109), 3, 80),
        ("A", "alpha", index_date_plus(141), index_date_plus(170), 1, 30),
        ("A", "beta", index_date_plus(5), index_date_plus(14), 1, 10),
    ]


def test_polypharmacy_counts_ingredients_by_calendar_year(spark, folder):
    fills = [fill("A", "20091220", "001", "20"), fill("A", "20091222", "001", "5")]
    fills += [fill("A", "20091229", "002", "6"), fill("A", "20100102", "003", "1")]
    assert rows(drugs.polypharmacy_days(spark, folder(drug_events=fills))) == [
        ("A", 2009, 12, 3, 0, 2, date(2009, 12, 29)),
        ("A", 2010, 8, 3, 0, 3, date(2010, 1, 2)),
    ]


def test_adherence_carries_over_early_refills_and_censors_at_death(spark, folder):
    people = [
        *make_summary_rows("A"),
        *make_summary_rows("dies", died=39),
        *make_summary_rows("old user"),
    ]
    fills = [fill("A", 0), fill("A", 10), fill("A", 350), fill("dies", 0)]
    fills += [fill("old user", -200), fill("old user", 0)]
    result = drugs.antidepressant_adherence(
        spark, folder(summaries=people, drug_events=fills)
    )
    assert rows(result) == [
        ("A", index_date_plus(0), 365, 3, 55, 75, 75 / 365),
        ("dies", index_date_plus(0), 40, 1, 30, 30, 0.75),
    ]


def test_exposure_intervals_alternate_until_admission(spark, folder):
    data_dir = folder(
        ["A", "never"],
        drug_events=[
            fill("A", -10),
            fill("A", 100),
            fill("A", 120, "002"),
            fill("A", 50, "003"),
        ],
        inpatient_claims=[claim("A", 200)],
    )
    assert rows(drugs.exposure_intervals(spark, data_dir)) == [
        ("A", 1, 19, True, False),
        ("A", 20, 99, False, False),
        ("A", 100, 149, True, False),
        ("A", 150, 200, False, True),
        ("never", 1, 365, False, False),
    ]


def test_hospital_stays_merge_overlaps_and_next_day_transfers(spark, folder):
    intervals = [(0, 10), (0, 10), (3, 4), (11, 12), (14, 13)]
    claims = [claim("A", start, end=end, clm_pmt_amt="100") for start, end in intervals]
    assert rows(care.hospital_stays(spark, folder(inpatient_claims=claims))) == [
        ("A", index_date_plus(0), index_date_plus(12), 13, 3, 300.0),
        ("A", index_date_plus(14), index_date_plus(14), 1, 1, 100.0),
    ]


def test_stay_readmissions_classifies_outcomes(spark, folder):
    stays = [claim("A", day) for day in (0, 30, 61, "20101202")] + [
        claim("B", 0),
        claim("C", 0),
    ]
    people = [*make_summary_rows("B", died=30), *make_summary_rows("C", died=0)]
    result = care.stay_readmissions(
        spark, folder(summaries=people, inpatient_claims=stays)
    )
    assert rows(result, "bene_id", "start_dt", "gap_days", "status") == [
        ("A", index_date_plus(0), 30, "readmitted"),
        ("A", index_date_plus(30), 31, "none"),
        ("A", index_date_plus(61), 474, "none"),
        ("A", date(2010, 12, 2), None, "incomplete"),
        ("B", index_date_plus(0), None, "died"),
        ("C", index_date_plus(0), None, "died_by_discharge"),
    ]


def test_readmission_ratios_exclude_stays_with_incomplete_follow_up(spark, folder):
    eligible_stays = [("A", 0), ("A", 10), ("B", "20101201")]
    late_stays = [("C", "20101202"), ("C", "20101210"), ("D", "20101220")]
    stays = [claim(*stay, prvdr_num="H") for stay in eligible_stays + late_stays] + [
        claim("E", 0, prvdr_num="K")
    ]
    result = care.hospital_readmission_ratios(spark, folder(inpatient_claims=stays))
    assert [row[:5] for row in rows(result)] == [
        ("H", 3, 1, 0.75, 4 / 3),
        ("K", 1, 0, 0.25, 0),
    ]


def test_episode_window_is_90_days_from_first_service(spark, folder):
    visits = [claim("A", day) for day in (0, 0, 89, 90, 300)]
    data_dir = folder(outpatient_claims=visits, inpatient_claims=[claim("A", 179)])
    assert rows(care.fixed_length_episodes(spark, data_dir)) == [
        ("A", 1, index_date_plus(0), index_date_plus(89), 2, False),
        ("A", 2, index_date_plus(90), index_date_plus(179), 2, True),
        ("A", 3, index_date_plus(300), index_date_plus(300), 1, False),
    ]


def test_continuity_of_care(spark, folder):
    visits = [(0, "H"), (0, "H"), (1, "H"), (2, "H"), (2, "K"), (3, None), (300, "K")]
    claims = [claim("A", day, prvdr_num=facility) for day, facility in visits]
    assert rows(care.continuity_of_care(spark, folder(outpatient_claims=claims))) == [
        ("A", 2009, 4, 2, 0.75, 0.5),
        ("A", 2010, 1, 1, 1.0, None),
    ]


def test_survival_and_incidence_with_death_as_competing_risk(spark, folder):
    data_dir = folder(
        ["first", "dies", "second", "well"],
        summaries=make_summary_rows("dies", died=20),
        inpatient_claims=[claim("first", 10), claim("second", 30)],
    )
    curves = outcomes.admission_survival_curves(spark, data_dir).filter(
        "charlson_band = 'all'"
    )
    assert rows(curves, "day", "n_at_risk", "survival", "cumulative_incidence") == [
        pytest.approx(row)
        for row in [(10, 4, 0.75, 0.25), (20, 3, 0.75, 0.25), (30, 2, 0.375, 0.5)]
        + [(365, 1, 0.375, 0.5)]
    ]


def test_sequence_symmetry_counts_first_fills_within_180_days(spark, folder):
    gaps = {"A": 1, "B": 180, "C": 90, "D": -180, "same day": 0, "far": 181}
    fills = [
        row for p, gap in gaps.items() for row in (fill(p, 0), fill(p, gap, "003"))
    ]
    people = [row for person in gaps for row in make_summary_rows(person)]
    data_dir = folder(summaries=people, drug_events=[*fills, fill("D", 5, "003")])
    (result_row,) = rows(drugs.prescription_sequence_symmetry(spark, data_dir))
    assert result_row[:4] == ("gamma", 1, 3, 3.5 / 1.5)


@pytest.mark.parametrize(
    "job", [treatment.treatment_person_months, treatment.time_varying_weights]
)
def test_person_months_extend_to_day_365_and_retain_all_members(spark, folder, job):
    data_dir = folder(
        ["late", "blank", "leaves"],
        summaries=make_summary_rows("blank", {2009: {"months": "12 12 12 -"}})
        + make_summary_rows("leaves", {2010: {"months": "12 12 12 1"}}),
        inpatient_claims=[claim("late", 363)],
    )
    person_months = rows(
        job(spark, data_dir), "bene_id", "month", "admitted", "censored"
    )
    assert len(person_months) == 13 + 13 + 7
    assert {person: rest for person, *rest in person_months} == {
        "late": [13, True, False],
        "blank": [13, False, False],
        "leaves": [7, False, True],
    }


def test_pathways_merge_resumed_regimens_and_label_combinations(spark, folder):
    fills = [fill("A", -10), fill("A", 100), fill("A", 120, "002"), fill("B", 5)]
    assert rows(
        drugs.treatment_pathways(spark, folder(["A", "B", "C"], drug_events=fills))
    ) == [
        ("alpha", 1, 2, 1, 2.5),
        ("alpha>alpha+beta", 2, 1, 0, 120),
        ("alpha>alpha+beta>beta", 3, 1, 1, 130),
    ]


def test_mortality_is_standardized_by_year_sex_and_age(spark, folder):
    people = [*make_summary_rows("member", died=9), *make_summary_rows("other")]
    result = outcomes.standardized_mortality(
        spark, folder(["member"], summaries=people)
    )
    assert rows(result) == [
        ("2008", "F", "75-84", 732, 0, 0, 0, 0, None),
        ("2009", "F", "75-84", 175 + 365, 1, 10, 1, 10 / 540, pytest.approx(54)),
        ("2010", "F", "75-84", 365, 0, 0, 0, 0, None),
        ("all", "all", "all", 1637, 1, 10, 1, 10 / 540, pytest.approx(54)),
    ]


def test_drug_screen_ignores_diagnoses_both_before_and_after_initiation(spark, folder):
    people = [f"P{n}" for n in range(12)]
    claims = [claim(person, 180, "7801") for person in people[:11]]
    claims += [
        claim("P0", -180, "780"),
        claim("P11", -1, "7809"),
        claim("P1", 0, "401"),
    ]
    data_dir = folder(
        summaries=[row for person in people for row in make_summary_rows(person)],
        outpatient_claims=[*claims, claim("P2", 9, "V1"), claim("P3", 181, "V1")],
        drug_events=[fill(person, 0) for person in people],
    )
    assert rows(drugs.drug_outcome_screen(spark, data_dir)) == [
        ("alpha", "780", 12, 1, 10, pytest.approx(12 / 2048), pytest.approx(12 / 2048)),
        ("alpha", "V1", 12, 0, 1, 0.5, None),
    ]
