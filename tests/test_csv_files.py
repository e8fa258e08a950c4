"""Tests for CSV ingestion, using synthetic edge-case values."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, count_distinct

from claimloom.operators.staging import claim_diagnoses, stage_beneficiaries
from claimloom.plans import delivery
from claimloom.plans.inputs import open_staged
from claimloom.sources.csv_files import (
    read_text_csv,
    read_yearly_files,
    write_report_csv,
)
from claimloom.sources.frames import create_constant_table
from claimloom.sources.schemas import SUMMARY_COLUMNS
from claimloom.sources.store import TableStore
from tests.builders import (
    claim,
    fill,
    make_summary_rows,
    write_csv,
    write_delivery,
    write_folder,
)
from tests.compare import rows

EDGE_CASE_VALUES = [
    "007",
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "a\\b\\",
    '\\"',
    "é日本😀",
    "#",
    "null",
]


@pytest.mark.parametrize(
    ("line_end", "breaks"),
    [
        ("\n", []),
        ("\r\n", []),
        ("\n", ["a\nb", "c\n", 'd"\r\ne']),
        ("\r\n", ["a\nb", "c\n"]),
    ],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, line_end, breaks):
    values = [*EDGE_CASE_VALUES, "x" * 100_000, *breaks]
    fills = [fill(text, 0, pde_id="", tot_rx_cst_amt=text) for text in values]
    loaded_df = read_text_csv(
        spark, write_csv(tmp_path / "fills.csv", "drug_events", fills, line_end)
    )
    expected = [(text, None, text) for text in sorted(values)]
    assert rows(loaded_df, "desynpuf_id", "pde_id", "tot_rx_cst_amt") == expected


def test_preserves_embedded_crlf_in_crlf_file(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        b'a,b\r\n"x\r\ny",1\r\n2,\r\n3,"z\r\n"\r\n"4\r",""\r\n'
    )
    expected = [("2", None), ("3", "z\r\n"), ("4\r", None), ("x\r\ny", "1")]
    assert rows(read_text_csv(spark, str(tmp_path))) == expected


def test_rejects_ambiguous_trailing_carriage_return(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'a,b\r\n1,"x\r"\r\n')
    with pytest.raises(ValueError, match="notes.csv"):
        read_text_csv(spark, str(tmp_path))


def test_only_multiline_files_are_read_unsplit(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    values_by_file = {
        "quoted": '"say ""hi"", then"',
        "stray": '5" needle',
        "broken": '"two\nlines"',
    }
    for name, value in values_by_file.items():
        (tmp_path / f"{name}.csv").write_text(
            "file,note\n" + f"{name},{value}\n" * 2000
        )
    loaded_df = read_text_csv(spark, str(tmp_path)).selectExpr(
        "*", "spark_partition_id() as task"
    )
    file_stats_df = loaded_df.groupBy("file", "note").agg(
        count("*"), count_distinct("task") > 3
    )
    assert rows(file_stats_df) == [
        ("broken", "two\nlines", 2000, False),
        ("quoted", 'say "hi", then', 2000, True),
        ("stray", '5" needle', 2000, True),
    ]


@pytest.mark.parametrize("line", ["1", "1,2,3"], ids=["short", "long"])
def test_load_fails_on_wrong_field_count(spark, tmp_path, line):
    (tmp_path / "ragged.csv").write_text(f"a,b\n1,2\n{line}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        TableStore(spark).save(
            "raw", read_text_csv(spark, str(tmp_path / "ragged.csv"))
        )


def test_load_fails_on_mismatched_part_file_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        TableStore(spark).save("raw", read_text_csv(spark, str(tmp_path)))


def test_load_fails_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        delivery.load_raw_files(spark, str(tmp_path))


def test_yearly_files_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "2008.csv").write_text("DESYNPUF_ID,SP_CHF\nA,1\n")
    (tmp_path / "2009.csv").write_text(
        "sp_copd,sp_chf,desynpuf_id\n1,2,B\n", encoding="utf-8-sig"
    )
    raw_df = read_yearly_files(
        spark, {year: str(tmp_path / f"{year}.csv") for year in (2008, 2009)}
    )
    assert rows(
        stage_beneficiaries(raw_df), "bene_id", "year", "cc_chf", "cc_copd", "birth_dt"
    ) == [
        ("A", 2008, True, None, None),
        ("B", 2009, False, True, None),
    ]


def test_raw_load_profiles_every_column(spark, tmp_path):
    fills = [fill("é😀", 0), fill("é😀", 0), fill("É😀 ", 1), fill("", 2)]
    profile_df = delivery.load_raw_files(
        spark, write_delivery(tmp_path, drug_events=fills)
    )
    column_stats = {
        (table, column): counts for table, column, *counts in rows(profile_df)
    }
    assert len(column_stats) == 23 + 21 + 18 + 8
    assert column_stats["raw_pde", "desynpuf_id"] == [4, 3, 2, 7]
    assert column_stats["raw_inpatient", "clm_id"] == [0, 0, 0, 0]


def test_unpivots_any_number_of_diagnosis_columns(spark):
    wide_df = create_constant_table(
        spark,
        [("A", "486", "311", "", " ", "4280")],
        "desynpuf_id string, admtng_icd9_dgns_cd string, ICD9_DGNS_CD_2 string,"
        " icd9_dgns_cd_3 string, icd9_dgns_cd_25 string, icd9_dgns_cd_1_note string",
    )
    diagnoses_df = claim_diagnoses(
        {"wide": wide_df, "none": wide_df.select("desynpuf_id")}
    )
    expected = [("wide", 2, "311"), ("wide", 25, " ")]
    assert rows(diagnoses_df, "setting", "dx_position", "icd9") == expected


def test_rejects_table_without_beneficiary_id_column(spark):
    with pytest.raises(ValueError, match="desynpuf_id"):
        claim_diagnoses({"wrong": spark.range(1)})


def test_report_overwrites_target_with_single_sorted_file(spark, tmp_path):
    report_path = tmp_path / "report.csv"
    report_path.write_text("stale\n" * 100)
    report_df = create_constant_table(
        spark, [(2, 'b, "c"'), (3, None), (1, "a")], "n int, label string"
    )
    write_report_csv(report_df, str(report_path), "n")
    assert report_path.read_text() == 'n,label\n1,a\n2,"b, ""c"""\n3,\n'


def test_reloading_year_overwrites_only_that_year(spark):
    store = TableStore(spark)
    initial_df = create_constant_table(
        spark, [("A", ""), ("A", "")], "desynpuf_id string, sp_chf string"
    )
    updated_df = create_constant_table(
        spark, [("x", "B")], "NEW_COLUMN string, DESYNPUF_ID string"
    )
    for year, summary_df in [
        (2009, initial_df),
        (2010, initial_df),
        (2008, initial_df),
        (2009, updated_df),
    ]:
        delivery.add_yearly_summary(store, year, summary_df)
    delivery.add_yearly_summary(store, 2010, initial_df.filter("false"))

    stored_df = delivery.load_summaries(store)
    assert stored_df.columns == [*SUMMARY_COLUMNS, "new_column", "file_year"]
    assert rows(stored_df, "file_year", "desynpuf_id", "sp_chf", "new_column") == [
        (2008, "A", None, None),
        (2008, "A", None, None),
        (2009, "B", None, "x"),
    ]


def test_carrier_claims_are_stored_and_validated(spark, tmp_path):
    summaries = make_summary_rows("gone", died=-1) + 2 * make_summary_rows(
        "bare", months="12 0 12 0"
    )
    beneficiaries_df = open_staged(
        spark, write_folder(tmp_path, summaries=summaries)
    ).beneficiaries
    claims = [
        claim("gone", 0, "311", "486", clm_id=None, clm_pmt_amt="-1"),
        claim("bare", 0, end=-1, clm_id=None, clm_pmt_amt="0"),
        claim("stranger", "never", "311"),
    ]
    path = write_csv(tmp_path / "carrier.csv", "carrier_claims", claims)
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        checks_df = delivery.add_carrier_claims(spark, path, beneficiaries_df, out_dir)

    assert dict(rows(checks_df, "check_name", "n_flagged")) == {
        "duplicate_claim": 1,
        "missing_start": 1,
        "end_before_start": 1,
        "bad_payment": 2,
        "after_death": 1,
        "orphan": 1,
        "uncovered": 2,
    }
    assert set(rows(checks_df, "n_records", "n_diagnoses")) == {(3, 3)}
    assert (
        rows(TableStore(spark, out_dir).load("stg_carrier_dx"), "setting")
        == [("carrier",)] * 3
    )
