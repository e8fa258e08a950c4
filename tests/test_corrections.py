"""Test merging claim corrections and incrementally refreshing a stored study."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from claimloom.design import StudyDesign
from claimloom.operators.adjustments import CorrectedClaims
from claimloom.operators.staging import OUTPATIENT_FIELDS, stage
from claimloom.plans.corrections import refresh_study_cohort
from claimloom.plans.inputs import open_table
from claimloom.plans.sql import SqlStatements
from claimloom.sources.store import TableStore
from tests.builders import claim, make_summary_rows, index_date_plus, write_folder
from tests.compare import assert_tables_equal, rows, run_sql

STATEMENTS = SqlStatements()


def make_correction(adj_id: int, action: str, claim_row: dict) -> dict:
    received_ts = datetime(2011, 1, adj_id)
    return {
        **claim_row,
        "adj_id": adj_id,
        "adj_action": action,
        "received_ts": received_ts,
    }


def test_merge_handles_out_of_order_and_overlapping_batches(spark, messy_dir):
    feed_df = open_table(spark, messy_dir, "claim_adjustments")
    claims = CorrectedClaims(
        TableStore(spark), open_table(spark, messy_dir, "outpatient_claims")
    )
    for batch_filter in [
        "day(received_ts) > 2",
        "adj_id % 2 = 0",
        "day(received_ts) <= 2",
    ]:
        quarantine_df = claims.merge(feed_df.filter(batch_filter))

    merged_df = stage(claims.read(), OUTPATIENT_FIELDS, keep=["adj_id"])
    assert_tables_equal(
        merged_df, run_sql(messy_dir, STATEMENTS["merge_claim_adjustments"])
    )
    valid_ids = rows(run_sql(messy_dir, STATEMENTS["valid_corrections"]), "adj_id")
    assert sorted(valid_ids + rows(quarantine_df, "adj_id")) == rows(
        feed_df.select("adj_id").distinct()
    )
    reasons = {reason for (reason,) in rows(quarantine_df, "reason")}
    assert reasons == {"unknown_action", "no_claim_id", "no_segment"}


def test_refresh_reports_each_change_type_and_applies_incremental_feed(spark, tmp_path):
    bene_ids = ["loses", "gains", "moves", "sickens", "stays"]
    index_claims = {
        bene_id: claim(bene_id, 0, "311") for bene_id in bene_ids if bene_id != "gains"
    }
    data_dir = write_folder(
        tmp_path / "data",
        summaries=[row for bene_id in bene_ids for row in make_summary_rows(bene_id)],
        outpatient_claims=list(index_claims.values()),
        claim_adjustments=[
            make_correction(
                1, "replace", index_claims["loses"] | {"desynpuf_id": "gains"}
            ),
            make_correction(2, "add", claim("moves", -9, "311")),
            make_correction(3, "add", claim("sickens", -9, "4280")),
            make_correction(4, "VOID", index_claims["stays"]),
        ],
    )
    out_dir = str(tmp_path / "out")
    assert rows(refresh_study_cohort(spark, data_dir, out_dir)) == [
        ("gains", "added", None, index_date_plus(0), None, 0),
        ("loses", "removed", index_date_plus(0), None, 0, None),
        ("moves", "index_moved", index_date_plus(0), index_date_plus(-9), 0, 0),
        ("sickens", "score_changed", index_date_plus(0), index_date_plus(0), 0, 1),
        ("stays", "unchanged", index_date_plus(0), index_date_plus(0), 0, 0),
    ]

    write_folder(
        tmp_path / "data",
        1,
        claim_adjustments=[make_correction(5, "void", index_claims["loses"])],
    )
    incremental_changes = dict(
        rows(refresh_study_cohort(spark, data_dir, out_dir), "bene_id", "change")
    )
    assert incremental_changes == {
        "gains": "removed",
        **dict.fromkeys(bene_ids[2:], "unchanged"),
    }
    last_update_df = spark.read.parquet(f"{out_dir}/current_cohort/0000000002-changes")
    assert rows(last_update_df, "bene_id") == [("gains",), ("loses",)]

    with pytest.raises(ValueError, match="another design"):
        refresh_study_cohort(spark, data_dir, out_dir, StudyDesign(min_age=70))


@pytest.mark.parametrize(("in_claims", "in_feed"), [(11, 11), (11, 1), (1, 12)])
def test_refresh_supports_more_than_ten_diagnosis_columns(
    spark, tmp_path, in_claims, in_feed
):
    def make_depression_claim(bene_id: str, position: int) -> dict:
        return claim(bene_id, 0, **{f"icd9_dgns_cd_{position}": "311"})

    data_dir = write_folder(
        tmp_path / "data",
        summaries=make_summary_rows("delivered") + make_summary_rows("added"),
        outpatient_claims=[make_depression_claim("delivered", in_claims)],
        claim_adjustments=[
            make_correction(1, "add", make_depression_claim("added", in_feed))
        ],
    )
    store = TableStore(spark, str(tmp_path / "out"))
    changes = rows(
        refresh_study_cohort(spark, data_dir, store.root), "bene_id", "change"
    )
    assert changes == [("added", "added"), ("delivered", "unchanged")]
    reloaded_df = CorrectedClaims(
        store, open_table(spark, data_dir, "outpatient_claims")
    ).read()
    assert ("added", "311") in rows(
        reloaded_df, "desynpuf_id", f"icd9_dgns_cd_{in_feed}"
    )
