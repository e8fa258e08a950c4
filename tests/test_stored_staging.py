"""Test that jobs return the same rows from a study run's stored output as from source tables."""

from __future__ import annotations

from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from claimloom.__main__ import main
from claimloom.design import StudyDesign
from claimloom.operators.audit import profile_typed_columns
from claimloom.operators.quality import STANDARD_CHECKS
from claimloom.operators.rules import person_status
from claimloom.plans import catalog, cohorts, drugs, quality, staging
from claimloom.plans.inputs import open_staged
from claimloom.plans.sql import SqlStatements
from tests.builders import (
    claim,
    make_summary_rows,
    write_csv,
    write_delivery,
    write_folder,
)
from tests.compare import assert_tables_equal, rows, run_sql
from tests.messy import generate_messy_tables

ANALYSES = [
    "study_cohort",
    "quality_report",
    "table_profile",
    "drug_eras",
    "top_diagnoses",
    "continuity_of_care",
    "carrier_definition_comparison",
    "multi_study_cohorts",
]
COHORT_ANALYSES = ["table_one", "carrier_definition_comparison", "study_cohort"]


@pytest.fixture(scope="module")
def stored(spark, messy_dir, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("delivery")
    tables = generate_messy_tables(seed=7)
    raw_dir = write_delivery(base_dir / "raw", **tables)
    carrier_file = base_dir / "raw" / "DE1_0_2008_to_2010_Carrier_Claims_Sample_1A.csv"
    write_csv(carrier_file, "carrier_claims", tables["carrier_claims"])
    main(["stage_delivery", raw_dir, str(base_dir / "out"), "--lookup-dir", messy_dir])
    return base_dir / "out"


@pytest.fixture(scope="module")
def staging_only(stored) -> str:
    return str(
        copytree(stored, stored.with_name("typed"), ignore=ignore_patterns("raw_*"))
    )


@pytest.mark.parametrize(
    "code, n_rows", [("428", 4), ("999", 0)], ids=["repeats", "nobody"]
)
def test_shared_cohort_matches_standalone_jobs_for_custom_design(
    spark, tmp_path, code, n_rows
):
    data_dir = write_folder(
        tmp_path / "data",
        summaries=[
            *2 * make_summary_rows("A"),
            *make_summary_rows("B"),
            *make_summary_rows(None),
        ],
        outpatient_claims=[
            claim("A", 0, "4280"),
            claim("B", 0, "311"),
            claim(None, 0, "4280"),
        ],
        carrier_claims=[
            claim("A", -9, "4280"),
            claim("B", 0, "4280"),
            claim("B", None, "4280"),
        ],
    )
    design = StudyDesign(entry_prefixes=(code,))
    out_dir = tmp_path / "out"
    profile = catalog.run_analyses(
        spark, COHORT_ANALYSES, data_dir, str(out_dir), design=design
    )
    assert dict(rows(profile, "job", "n_rows"))["study_cohort"] == n_rows
    for name in COHORT_ANALYSES:
        standalone_result = catalog.get_all_jobs()[name](spark, data_dir, design=design)
        assert_tables_equal(
            spark.read.parquet(str(out_dir / "results" / name)), standalone_result
        )


def test_raw_data_jobs_read_stored_raw_tables(spark, messy_dir, stored):
    for job in (quality.parse_failure_audit, staging.beneficiary_sample):
        assert_tables_equal(job(spark, str(stored)), job(spark, messy_dir))


def test_in_place_staging_preserves_table(spark, messy_dir, stored):
    result = staging.stage_beneficiaries(spark, str(stored), str(stored))
    assert_tables_equal(
        result, run_sql(messy_dir, SqlStatements()["stage_beneficiaries"])
    )


def test_scans_are_pruned_to_study_years(spark, capsys, staging_only):
    cohorts.eligibility_flags(spark, staging_only).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("PartitionFilters: [") == 2
        and "LessThanOrEqual(dx_dt,2009-12-31)" in plan
    )
    for file in Path(staging_only).glob("stg_claim_dx/*.parquet"):
        years = [
            dx_date.year
            for dx_date in pq.read_table(file)["dx_dt"].drop_null().to_pylist()
        ]
        assert years == sorted(years)


def test_drug_eras_shuffle_fills_once(spark, capsys, staging_only):
    drugs.drug_eras(spark, staging_only).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_person_status_shuffles_once(spark, capsys, staging_only):
    rules = {check.name: check.rule for check in STANDARD_CHECKS}
    person_status(open_staged(spark, staging_only).beneficiaries, rules).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_raw_and_id_columns_have_no_dictionary_encoding_or_statistics(stored):
    def get_dictionary_or_stats_columns(table_name: str) -> set[str]:
        row_group = pq.read_metadata(
            next((stored / table_name).glob("*.parquet"))
        ).row_group(0)
        chunks = map(row_group.column, range(row_group.num_columns))
        return {
            c.path_in_schema for c in chunks if c.has_dictionary_page or c.is_stats_set
        }

    assert (
        get_dictionary_or_stats_columns("raw_pde")
        == get_dictionary_or_stats_columns("raw_carrier")
        == set()
    )
    assert get_dictionary_or_stats_columns("stg_claim_dx") == {
        "setting",
        "dx_dt",
        "dx_position",
        "icd9",
    }


def test_missing_table_and_incomplete_run_raise_descriptive_errors(
    spark, stored, tmp_path
):
    missing_table_dir = copytree(
        stored, tmp_path / "partial", ignore=ignore_patterns("stg_pde")
    )
    with pytest.raises(AnalysisException, match="stg_pde"):
        drugs.drug_eras(spark, str(missing_table_dir))
    incomplete_run_dir = copytree(
        stored, tmp_path / "stopped", ignore=ignore_patterns("*status.txt*")
    )
    (incomplete_run_dir / "status.txt").write_text("incomplete")
    with pytest.raises(ValueError, match="unfinished"):
        drugs.drug_eras(spark, str(incomplete_run_dir))


def test_control_totals_by_type(spark):
    df = spark.range(3).selectExpr(
        "nullif(id, 0) as n",
        "id > 0 as flag",
        "date'1970-01-11' as day",
        "repeat('é', int(id)) as text",
        "(id - 1) * 0D as zero",
    )
    assert rows(
        profile_typed_columns({"full": df, "none": df.select("n", "zero").limit(0)})
    ) == [
        ("full", "day", 3, 3, 1, 30),
        ("full", "flag", 3, 3, 2, 2),
        ("full", "n", 3, 2, 2, 3),
        ("full", "text", 3, 3, 3, 3),
        ("full", "zero", 3, 3, 1, None),
        ("none", "n", 0, 0, 0, 0),
        ("none", "zero", 0, 0, 0, None),
    ]
