"""End-to-end study tests, from CSV files to reports, using synthetic data with known outcomes."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from claimloom.__main__ import main
from claimloom.plans import delivery
from claimloom.plans.sql import SqlStatements
from claimloom.sources.store import TableStore
from tests.builders import INDEX_DATE, claim, fill, make_summary_rows, write_delivery
from tests.compare import rows
from tests.messy import generate_messy_tables

EXCLUSION_CASE_TABLES = {
    "summaries": [
        *make_summary_rows("young", born="19500101"),
        *make_summary_rows("no_drug_plan", {2008: {"months": "12 12 11 0"}}),
        *make_summary_rows("managed_care", {2009: {"months": "12 12 12 1"}}),
        *make_summary_rows("undiagnosed"),
        *make_summary_rows("known_case"),
        *make_summary_rows("deceased", {2009: {"died": -1}}),
        *make_summary_rows("member", bene_race_cd="2", sp_depressn="1"),
    ],
    "outpatient_claims": [
        *[
            claim(bene_id, 0, "311")
            for bene_id in ("young", "no_drug_plan", "managed_care")
        ],
        *[
            claim(bene_id, 0, "4019", "29633")
            for bene_id in ("known_case", "deceased", "member")
        ],
        claim("undiagnosed", 0, "29640"),
        claim("known_case", -200, "3004"),
        claim("member", -200, "4280", "25000", "25040"),
    ],
    "inpatient_claims": [claim("member", 0, "311"), claim("member", 92, "486")],
}


def report(out_dir: Path, name: str) -> list[list[str]]:
    with (out_dir / f"{name}.csv").open(newline="") as file:
        return list(csv.reader(file))


@pytest.fixture(scope="module")
def out_dir(spark, tmp_path_factory) -> Path:
    study_dir = tmp_path_factory.mktemp("study")
    main(
        [
            "run_study",
            write_delivery(study_dir / "raw", **EXCLUSION_CASE_TABLES),
            str(study_dir / "out"),
        ]
    )
    return study_dir / "out"


def test_each_attrition_step_excludes_one_beneficiary(out_dir):
    header, *steps = report(out_dir, "attrition")
    assert header == ["step", "criterion", "n_remaining", "excluded"]
    assert [row[2] for row in steps] == list("7654321")
    assert [row[3] for row in steps] == list("0111111")
    assert steps[2][:2] == ["3", "Continuous Part A, B, and D coverage in 2008-2009"]


def test_cohort_member_has_charlson_score_and_follow_up_outcomes(spark, out_dir):
    store = TableStore(spark, str(out_dir))
    assert rows(store.load("cohort")) == [
        ("member", INDEX_DATE, "F", "2", 78, 3, True, True, False, 92)
    ]
    assert rows(store.load("charlson")) == [("member", 3, 2)]
    expected_counts = dict(
        baseline_conditions=3, charlson_codes=235, charlson_hierarchy=3, dq_checks=17
    )
    assert {
        name: store.load(name).count() for name in expected_counts
    } == expected_counts


def test_table_one_for_single_member_cohort(out_dir):
    table_one = dict(report(out_dir, "table1"))
    assert len(table_one) == 1 + 14
    assert table_one["Age at index, mean (SD)"] == "78.0 (nan)"
    assert table_one["Charlson index, mean (SD)"] == "3.00 (nan)"
    assert (table_one["Race: Black"], table_one["Died within 1 year"]) == (
        "100.0%",
        "0.0%",
    )


def test_header_only_file_loads_as_empty_table(out_dir):
    assert [int(n) for _, n in report(out_dir, "table_profile")[1:]] == [
        21,
        7,
        2,
        9,
        0,
        16,
        1,
    ]
    assert [row[1:] for row in report(out_dir, "data_quality")[-4:]] == [
        ["0", "0", ""]
    ] * 4


def test_quality_violations_are_reported_without_failing_pipeline(spark, tmp_path):
    raw_dir = write_delivery(
        tmp_path,
        summaries=[
            *make_summary_rows("fine"),
            *make_summary_rows("late", {2009: {"died": 0}}),
            *make_summary_rows("bare", {2009: {"months": "0 12 0 0"}}),
        ],
        inpatient_claims=[
            claim("late", 9, end=8),
            claim("bare", 0),
            claim("stranger", "soon"),
        ],
        outpatient_claims=[claim("fine", 0, end=-1), claim("fine", None)],
        drug_events=[fill("fine", 0, supply="0"), fill("late", 1), fill("bare", 0)],
    )
    report_df = delivery.run_study(spark, raw_dir)
    pct_by_rule = dict(
        rows(
            report_df.filter("report = 'data_quality' and n > 0"),
            "line_no",
            "pct_flagged",
        )
    )
    one_third_flagged = dict.fromkeys([7, 8, 9, 10, 11, 15, 16, 17], 33.333)
    assert pct_by_rule == {5: 11.111, 12: 50.0, 13: 50.0, **one_third_flagged}
    assert rows(
        report_df.filter("report = 'table1' and line_no < 4"), "line_no", "value"
    ) == [
        (1, "0"),
        (2, "nan (nan)"),
        (3, "nan%"),
    ]


def test_restart_avoids_redundant_table_scans(spark, scans, tmp_path):
    raw_dir = write_delivery(tmp_path / "raw", **generate_messy_tables(seed=7))
    delivery.run_study(spark, raw_dir, str(tmp_path / "out"), stop_after="staging")
    delivery.run_study(spark, raw_dir, str(tmp_path / "out"))
    expected = dict(
        stg_pde=1, stg_outpatient=1, stg_inpatient=3, stg_bene=6, baseline_conditions=1
    )
    assert {name: scans(name) for name in expected} == expected


def test_restart_reuses_only_completed_tables_with_unchanged_inputs(spark, tmp_path):
    output_dir = tmp_path / "out"
    raw_dir = write_delivery(tmp_path / "raw", **EXCLUSION_CASE_TABLES)
    tables = {*delivery.RAW_TABLES, *delivery.STAGED_TABLES}

    def run_and_get_written_tables(**kwargs) -> set[str]:
        existing_files = set(output_dir.rglob("part-*"))
        delivery.run_study(spark, raw_dir, str(output_dir), **kwargs)
        new_files = set(output_dir.rglob("part-*")) - existing_files
        return tables & {file.relative_to(output_dir).parts[0] for file in new_files}

    assert run_and_get_written_tables(stop_after="staging") == tables
    write_delivery(
        tmp_path / "raw", **EXCLUSION_CASE_TABLES, drug_events=[fill("member", 0)]
    )
    assert run_and_get_written_tables(stop_after="staging") == tables
    store = TableStore(spark, str(output_dir))
    store.save_all({"raw_pde": spark.range(1), "stg_inpatient": spark.range(1)})
    assert run_and_get_written_tables() == {"raw_pde", "stg_inpatient"}
    assert [int(n) for _, n in report(output_dir, "table_profile")[1:]] == [
        21,
        7,
        2,
        9,
        1,
        16,
        1,
    ]
    assert run_and_get_written_tables(stop_after="staging") == tables
