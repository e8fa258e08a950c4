"""Tests for data repair, linked tables and de-identified exports. All data and secrets are synthetic."""

from __future__ import annotations

import hmac
from collections import Counter
from datetime import timedelta

import pytest

from claimloom.operators import linked_model
from claimloom.operators.repair import repair
from claimloom.plans import exports, quality
from claimloom.plans.inputs import open_table
from claimloom.plans.sql import SqlStatements
from claimloom.sources.frames import create_constant_table
from claimloom.sources.store import TableStore
from tests.builders import INDEX_DATE, claim, fill, make_summary_rows, write_folder
from tests.compare import rows

PRODUCTS = [
    {"ndc": ndc, "ingredient": "alpha"} for ndc in ("00000000012", "00000000007", "7")
]


def test_repair_logs_changes_restores_cohort_member_and_is_idempotent(spark, tmp_path):
    visits = 2 * [claim(" ab", " 06/15/2009", " 311", "v45.1", "3.1", end="2009-02-30")]
    visits += [claim("cd", "2009-06-15", "e8800", end=None), claim("ef", "0000-01-01")]
    data_dir = write_folder(
        tmp_path / "data",
        summaries=[
            *make_summary_rows("AB"),
            *make_summary_rows("CD"),
            *make_summary_rows("cd"),
        ],
        outpatient_claims=[*visits, claim(None, 0)],
        drug_events=[fill("ab", 0, ndc) for ndc in ("12", "7", "13", " 12", None)],
        drug_products=PRODUCTS,
    )
    store = TableStore(spark, str(tmp_path / "out"))
    assert rows(quality.repair_delivery(spark, data_dir, store.root)) == [
        ("drug_events", "desynpuf_id", "ab", "AB", "person", 5),
        ("drug_events", "prod_srvc_id", "12", "00000000012", "drug", 1),
        ("outpatient_claims", "clm_from_dt", " 06/15/2009", "20090615", "date", 2),
        ("outpatient_claims", "clm_from_dt", "2009-06-15", "20090615", "date", 1),
        ("outpatient_claims", "desynpuf_id", " ab", "AB", "person", 2),
        ("outpatient_claims", "icd9_dgns_cd_1", " 311", "311", "diagnosis", 2),
        ("outpatient_claims", "icd9_dgns_cd_1", "e8800", "E8800", "diagnosis", 1),
        ("outpatient_claims", "icd9_dgns_cd_2", "v45.1", "V451", "diagnosis", 2),
    ]
    for name in ("outpatient_claims", "drug_events"):
        before_df, after_df = (
            open_table(spark, folder, name) for folder in (data_dir, store.root)
        )
        assert (after_df.dtypes, after_df.count()) == (before_df.dtypes, 5)
    final_step_df = store.load("repair_attrition").filter("step = 7")
    assert rows(final_step_df, "version", "n_remaining") == [
        ("after", 1),
        ("before", 0),
    ]
    missing_date_df = store.load("repair_quality").filter("rule_no = 12")
    assert rows(missing_date_df, "version", "n_flagged") == [
        ("after", 1),
        ("before", 4),
    ]
    assert rows(quality.repair_delivery(spark, store.root)) == []
    with pytest.raises(ValueError, match="replace the delivered"):
        quality.repair_delivery(spark, data_dir, data_dir)


@pytest.mark.parametrize(
    "limit, n_scans", [(2**20, 2), (0, 3)], ids=["broadcast", "shuffled"]
)
def test_repair_preserves_nulls_and_duplicates(
    spark, configure, monkeypatch, scans, tmp_path, limit, n_scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("claimloom.operators.repair.BROADCASTABLE_BYTES", limit)
    # These IDs and codes are synthetic and intentionally malformed.
    unchanged = [
        (None, None),
        ("", ""),
        ("  ", "7"),
        ("cd", "13"),
        ("éf", " 12"),
        ("AB", "ab"),
    ]
    corrections = {
        (" ab", "12"): ("AB", "00000000012"),
        (" ab", None): ("AB", None),
        (None, "12"): (None, "00000000012"),
        ("12", "012"): ("12", "00000000012"),
        ("éb", "7"): ("éB", "7"),
    }
    fills = [fill(bene_id, 0, ndc) for bene_id, ndc in 2 * [*unchanged, *corrections]]
    data_dir = write_folder(tmp_path, drug_events=fills, drug_products=2 * PRODUCTS)
    known_ids = ["AB", "AB", "CD", "cd", "éB", "ÉF", "", None]
    people_df = create_constant_table(spark, zip(known_ids), "id string")
    drugs_df = open_table(spark, data_dir, "drug_products").select("ndc")

    repaired_df, log_df = repair(
        open_table(spark, data_dir, "drug_events"), people_df, drugs_df
    )
    expected = Counter(2 * [*unchanged, *corrections.values()])
    assert Counter(rows(repaired_df, "desynpuf_id", "prod_srvc_id")) == expected
    assert rows(log_df) == [
        ("desynpuf_id", " ab", "AB", "person", 4),
        ("desynpuf_id", "éb", "éB", "person", 2),
        ("prod_srvc_id", "012", "00000000012", "drug", 2),
        ("prod_srvc_id", "12", "00000000012", "drug", 4),
    ]
    assert scans("drug_events.parquet") == n_scans
    empty_result = repair(
        open_table(spark, data_dir, "carrier_claims"), people_df, drugs_df
    )
    assert rows(empty_result.table) == rows(empty_result.log) == []


def test_linked_model_records_rejection_reasons_and_detects_key_violations(
    spark, tmp_path
):
    data_dir = write_folder(
        tmp_path / "data",
        summaries=[*make_summary_rows("A"), *make_summary_rows("idle")],
        inpatient_claims=[
            claim("A", 0, "311", "486", clm_id=missing_id) for missing_id in (None, "")
        ],
        carrier_claims=[
            claim("A", 0),
            claim("A", None, "311"),
            claim("B", 0),
            claim("B", 0),
        ],
        drug_events=2 * [fill("A", 0, "7")]
        + [fill("A", 1, supply="-1"), fill(None, 0)],
        drug_products=PRODUCTS,
    )
    store = TableStore(spark, str(tmp_path / "out"))
    counts = rows(exports.export_common_data_model(spark, data_dir, store.root))
    assert [(row[0], *row[4:]) for row in counts] == [
        ("A", 1, 2, 2, 2, 1),
        ("idle", 1, 0, 0, 0, 0),
    ]
    rejected = rows(store.load("rejected_claims"), "bene_id", "reason", "n_rows")
    assert rejected == [("A", "undated", 1), ("B", "unknown_person", 2)]
    assert rows(store.load("rejected_fills"), "reason") == [("unknown_person",)]

    tables = {name: store.load(name) for name in linked_model.PARENT_TABLES}
    tables["person"] = tables["person"].union(tables["person"])
    tables["visit"] = tables["visit"].filter("setting = 'carrier'")
    expected = ["condition: reference to no visit", "person: null or repeated key"]
    assert linked_model.find_integrity_violations(tables) == expected


def make_linked_key_tables(spark, n_rows: int) -> dict:
    """Build five key-only tables with valid foreign keys. Half of the keys are negative."""
    key_exprs = [f"id as {name}_id" for name in linked_model.PARENT_TABLES]
    keys_df = spark.range(-n_rows // 2, n_rows // 2).selectExpr(*key_exprs)
    return dict.fromkeys(linked_model.PARENT_TABLES, keys_df)


@pytest.mark.parametrize(
    "key, reference, faults",
    [
        (2**62, -100, []),
        (63, 99, ["null or repeated key"]),
        (-1, 100, ["null or repeated key", "reference to no visit"]),
        (100, 2**40, ["reference to no visit"]),
        ("null", "null", ["null or repeated key", "reference to no visit"]),
    ],
)
def test_integrity_check_detects_single_invalid_key(spark, key, reference, faults):
    tables = make_linked_key_tables(spark, 200)
    extra_row_df = spark.sql(
        f"select bigint({key}) as condition_id, bigint({reference}) as visit_id"
    )
    tables["condition"] = (
        tables["condition"].select(*extra_row_df.columns).union(extra_row_df)
    )
    assert linked_model.find_integrity_violations(tables) == [
        f"condition: {fault}" for fault in faults
    ]


def test_release_generalizes_quasi_identifiers_to_meet_min_group_size(
    spark, configure, tmp_path
):
    # (member count, sex code, birth year, state, expected generalization level and quasi-identifiers)
    groups = [
        (11, "2", 1930, "01", (0, True, 75, "01")),
        (11, "2", 1900, None, (0, True, 90, None)),
        (10, "2", 1930, "02", (1, True, 75, None)),
        (1, "2", 1930, "03", (1, True, 75, None)),
        (10, "2", 1915, "01", (2, True, None, None)),
        (1, "2", 1940, "01", (2, True, None, None)),
        (10, "1", 1930, "01", (3, None, None, None)),
    ]
    people = {
        f"{n}-{k}": group for n, group in enumerate(groups) for k in range(group[0])
    }
    data_dir = write_folder(
        tmp_path / "data",
        summaries=[
            row
            for bene_id, (_, sex, birth_year, state, _) in people.items()
            for row in make_summary_rows(
                bene_id,
                born=f"{birth_year}0101",
                bene_sex_ident_cd=sex,
                sp_state_code=state,
            )
        ],
        outpatient_claims=[
            claim(p, day, "311", "311") for p in people for day in (0, None)
        ],
    )
    configure({exports.SECRET_SETTING: "made up " * 10})
    store = TableStore(spark, str(tmp_path / "out"))
    crosswalk = rows(exports.release_cohort_extract(spark, data_dir, store.root))

    assert {row[0]: row[1:5] for row in crosswalk} == {
        p: group[4] for p, group in people.items()
    }
    assert {row[5:] for row in crosswalk if row[1] == 3} == {(None,) * 4}
    released = [row for row in crosswalk if row[1] < 3]
    for bene_id, *_, pseudonym, shift_days, index_dt, n_diagnoses in released:
        message = f"pseudonym:{bene_id}".encode()
        assert pseudonym == hmac.digest(b"made up " * 10, message, "sha256").hex()
        assert 1 <= shift_days <= 365 and (index_dt, n_diagnoses) == (
            INDEX_DATE - timedelta(shift_days),
            2,
        )
    assert len({row[6] for row in released}) > 35
    members_df, diagnoses_df = (
        store.load(f"release/{name}") for name in ("members", "diagnoses")
    )
    assert not {"bene_id", "clm_id", "shift_days"} & {
        *members_df.columns,
        *diagnoses_df.columns,
    }
    assert Counter(rows(diagnoses_df, "pseudonym", "dx_dt")) == {
        (r[5], r[7]): 2 for r in released
    }
