"""Test that streams match batch results in any arrival order and recover from interruptions."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.errors import AnalysisException

from claimloom.plans import streams
from claimloom.plans.sql import SqlStatements
from claimloom.sources.folder import DataFolder
from claimloom.sources.scratch import make_scratch_path
from claimloom.sources.store import TableStore
from claimloom.sources.upserts import UpsertTable
from claimloom.streaming.claims import episode_registry
from claimloom.streaming.live import STATE_SETTINGS
from tests.builders import claim, fill, index_date_plus, write_folder
from tests.compare import rows

STREAMED_TABLES = (
    "inpatient_claims",
    "outpatient_claims",
    "drug_events",
    "claim_adjustments",
)
JOBS = [name for name in vars(streams) if name.startswith("stream_")]


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash after the last micro-batch is written but before its checkpoint commit."""
    (commits_dir,) = out_dir.glob("*_progress/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_late_claim_merges_two_episodes_in_running_query(spark, tmp_path):
    visits = [claim("A", 0, "311"), claim("A", 500, "311"), claim("B", 0, "311")]
    folder = DataFolder(
        spark, write_folder(tmp_path / "data", outpatient_claims=visits)
    )
    late_dir = write_folder(
        tmp_path / "late", 1, inpatient_claims=[claim("A", 365, "3004")]
    )
    input_streams = folder.stream("inpatient_claims"), folder.stream(
        "outpatient_claims"
    )
    registry = episode_registry(TableStore(spark), *input_streams)

    assert len(rows(registry.catch_up())) == 3
    copytree(late_dir, folder.path, dirs_exist_ok=True)
    query = registry.start()
    try:
        query.processAllAvailable()
        assert rows(registry.read()) == [
            ("A", index_date_plus(0), index_date_plus(500), 3),
            ("B", index_date_plus(0), index_date_plus(0), 1),
        ]
    finally:
        query.stop()
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_missing_source_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_claim_diagnoses(spark, str(tmp_path))


def test_late_adjustment_renumbers_subsequent_versions(spark, tmp_path):
    def ingest_adjustments(part: int, *received_days: int):
        batch = [
            claim(
                "A",
                0,
                adj_id=day,
                adj_action="replace",
                received_ts=datetime(2011, 1, day),
            )
            for day in received_days
        ]
        data_dir = write_folder(tmp_path / "data", part, claim_adjustments=batch)
        history = streams.stream_claim_versions(spark, data_dir, str(tmp_path / "out"))
        return rows(history.selectExpr("adj_id", "version", "day(valid_to) as until"))

    assert ingest_adjustments(0, 1, 9) == [(1, 1, 9), (9, 2, None)]
    assert ingest_adjustments(1, 5, 9) == [(1, 1, 5), (5, 2, 9), (9, 3, None)]


def test_schema_evolution_picks_up_new_diagnosis_columns(spark, tmp_path):
    for part, visit in enumerate(
        [claim("A", 0, "486"), claim("B", 0, icd9_dgns_cd_11="311")]
    ):
        io_dirs = write_folder(tmp_path / "in", part, outpatient_claims=[visit]), str(
            tmp_path
        )
        diagnoses = streams.stream_claim_diagnoses(spark, *io_dirs)
        episodes = streams.stream_new_diagnoses(spark, *io_dirs)
    assert rows(diagnoses, "dx_position", "icd9") == [(1, "486"), (11, "311")]
    assert rows(episodes) == [("B", index_date_plus(0), index_date_plus(0), 1)]


def test_small_batch_reads_one_bucket_and_leaves_no_scratch_files(
    spark, tmp_path, monkeypatch
):
    scanned_buckets = []
    original_read_near = UpsertTable.read_near

    def spy_read_near(*args):
        stored_df = original_read_near(*args)
        scanned_buckets.append({file.split("/")[-2] for file in stored_df.inputFiles()})
        return stored_df

    monkeypatch.setattr(UpsertTable, "read_near", spy_read_near)
    scratch_dir = Path(make_scratch_path(spark, "any").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    for part, days in enumerate([range(200), [7], [7]]):
        metadata = {"adj_action": "add", "received_ts": datetime(2011, 1, 1 + part)}
        batch = [claim("A", day, adj_id=1000 * part + day, **metadata) for day in days]
        data_dir = write_folder(tmp_path / "data", part, claim_adjustments=batch)
        history = streams.stream_claim_versions(spark, data_dir, str(tmp_path / "out"))
    assert rows(history.filter("clm_id = 'A/7'"), "version") == [(1,), (2,), (3,)]
    assert [len(buckets) for buckets in scanned_buckets] == [0, 1, 1] and len(
        history.inputFiles()
    ) > 20
    assert set(scratch_dir.iterdir()) == initial_paths


@pytest.mark.parametrize(
    "small_batch", [0, 100], ids=["large batches", "small batches"]
)
def test_deduplicates_redelivered_fills_without_state_store(
    spark, tmp_path, monkeypatch, small_batch
):
    monkeypatch.setattr("claimloom.streaming.live.SMALL_BATCH_ROWS", small_batch)
    initial_fills = [
        fill("A", 0, tot_rx_cst_amt="5"),
        fill(None, 0, None, None, pde_id=None),
    ]
    later_fills = [
        *initial_fills,
        fill("A", 0, tot_rx_cst_amt="7"),
        fill("B", 1),
        fill("A", 400),
    ]
    for part, batch in enumerate([2 * initial_fills, later_fills]):
        data_dir = write_folder(tmp_path / "data", part, drug_events=batch)
        spend = streams.stream_monthly_drug_spend(
            spark, data_dir, str(tmp_path / "out")
        )
    assert rows(spend) == [
        (index_date_plus(-14), "unknown", 4, 2, 12.0),
        (index_date_plus(381), "unknown", 1, 1, 0.0),
    ]
    assert not list((tmp_path / "out").glob("*_progress/state/*"))
