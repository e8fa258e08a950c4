"""Edge-case tests for data quality rules, using synthetic rows."""

from __future__ import annotations

import pytest

from claimloom.operators import quality, rules
from claimloom.operators.summaries import profile_tables
from claimloom.plans import quality as jobs
from claimloom.plans.inputs import open_staged
from claimloom.sources.frames import create_constant_table
from claimloom.sources.schemas import SUMMARY_YEARS
from claimloom.sources.store import TableStore
from tests.builders import claim, fill, summary, write_folder
from tests.compare import rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("quality"),
        summaries=[
            *3 * [summary("uncovered", 2009, months="0 12 0 0")],
            summary("aged_111", 2009, born="18981231"),
            summary("aged_110", 2009, born="18990101"),
            summary("aged_0", 2009, born="20091231"),
            summary("unborn", 2009, born="20100101"),
            summary("no_birth", 2009, born="19300231"),
            summary("part_a_13", 2009, months="13 12 - 0"),
            summary("part_b_13", 2009, months="12 13 12 13"),
            summary("died", 2009, died=5),
            summary("died", 2010, died=0),
        ],
        inpatient_claims=[
            claim("uncovered", 0, clm_id="same", segment=None),
            claim("uncovered", 300, clm_id="same", segment=""),
            claim("died", 0),
            claim("died", 1, end=0),
            claim(None, 0, end=None),
        ],
        drug_events=[
            *[
                fill("died", 0, supply=days)
                for days in (None, "-1", "0", "1", "365", "366")
            ],
            fill("uncovered", "2009-06-15", supply="0", tot_rx_cst_amt="5"),
        ],
    )


def test_report_counts_violations_for_all_rules(spark, folder):
    report_df = quality.quality_report(open_staged(spark, folder))
    assert [row.n_flagged for row in report_df.collect()] == [
        *(2, 1, 2, 1, 1),
        *(1, 0, 1, 1, 1, 3),
        *(0, 0),
        *(1, 5, 0, 0),
    ]


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "shuffled"])
def test_checks_and_profile_handle_null_and_duplicate_ids(
    spark, monkeypatch, tmp_path, limit
):
    monkeypatch.setattr(rules, "BROADCASTABLE_BYTES", limit)
    summaries = [
        summary(bene_id, 2009, died=0, months="12 12 0 0")
        for bene_id in ("A", "A", None, "")
    ]
    fills = [fill(bene_id, 1) for bene_id in ("A", "A", None, "", "B", "stranger")] + [
        fill("A", None)
    ]
    data_dir = write_folder(
        tmp_path, summaries=[*summaries, summary("B", 2008)], drug_events=fills
    )
    staged = open_staged(spark, data_dir)
    status = quality.materialize_status(staged.beneficiaries, years=SUMMARY_YEARS)
    counts_df = TableStore(spark).save(
        "counts", quality.quality_counts(staged, status=status)
    )
    fill_rule_counts = rows(
        counts_df.filter("rule_no >= 14"), "rule_no", "n_flagged", "n_records"
    )
    assert fill_rule_counts == [(14, 1, 7), (15, 0, 7), (16, 2, 7), (17, 4, 7)]
    profile = rows(
        profile_tables(
            staged, quality.get_profile_counts_from_checks(counts_df, status)
        )
    )
    assert profile == rows(profile_tables(staged))
    assert [n for *_, n in profile] == [5, 2, 0, 0, 7, 0, 1]


def test_report_supports_single_check(spark, folder):
    checks = [check for check in quality.STANDARD_CHECKS if check.number == 11]
    report_df = quality.quality_report(open_staged(spark, folder), checks)
    assert rows(report_df, "rule_no", "n_flagged", "n_records", "pct_flagged") == [
        (11, 3, 5, 60.0)
    ]


def test_beneficiary_violations_lists_flagged_records(spark, folder):
    assert rows(
        jobs.beneficiary_violations(spark, folder), "rule_no", "bene_id", "year"
    ) == [
        (2, "no_birth", 2009),
        (3, "aged_111", 2009),
        (3, "unborn", 2009),
        (4, "part_a_13", 2009),
        (5, "died", 2010),
    ]


def test_rules_support_arbitrary_schemas(spark):
    df = create_constant_table(
        spark, [(1, 5), (1, None), (None, 50), (None, 9)], "k int, v int"
    )
    rules_by_name = {"key": rules.unique_key("k"), "range": rules.in_range(["v"], 0, 9)}
    assert rows(rules.count_violations(df, rules_by_name)) == [
        ("key", 2, 4),
        ("range", 1, 4),
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    df = create_constant_table(spark, [("1", None), (None, "1")], "a string, b string")
    assert quality.repeated_keys(df, ["a", "b"]).isEmpty()


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, folder, tmp_path):
    for _ in range(2):
        totals_df = jobs.quarantine_unusable_rows(spark, folder, str(tmp_path))
    assert rows(totals_df.filter("source = 'pde'")) == [
        ("pde", "bad_supply", 4, 1, 0.0),
        ("pde", "no_date", 1, 1, 5.0),
        ("pde", "usable", 2, 1, 0.0),
    ]
    quarantined_df = TableStore(spark, str(tmp_path)).load("quarantined_pde")
    assert ("2009-06-15", "no_date") in rows(quarantined_df, "srvc_dt", "disposition")
