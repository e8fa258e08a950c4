"""Jobs that merge the claim corrections feed and incrementally refresh a stored study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.maintenance import MaintainedStudy, cohort_changes
from claimloom.operators.adjustments import CorrectedClaims
from claimloom.operators.staging import OUTPATIENT_FIELDS, StagedClaims, stage
from claimloom.session import run_concurrently
from claimloom.sources.files import read_text, write_text
from claimloom.sources.folder import DataFolder
from claimloom.sources.store import TableStore


def merge_claim_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge added, replaced and voided claims into the stored outpatient table.

    The first run loads the source claims; later runs on the same ``out_dir`` only merge.
    Invalid corrections go to ``quarantined_adjustments``. Returns the merged claims with typed
    columns.
    """
    claims = _merge_corrections(DataFolder(spark, data_dir), TableStore(spark, out_dir))
    return stage(claims.read(), OUTPATIENT_FIELDS, keep=["adj_id"])


def refresh_study_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Incrementally refresh the stored cohort from the corrections and return the changes.

    The first run builds the cohort from the source claims; later runs on the same ``out_dir``
    start from the stored cohort. Selection and scoring are rerun only for people whose claims have
    changed since the last completed refresh.
    """
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, out_dir)
    claims, study = run_concurrently(
        spark,
        lambda: _merge_corrections(folder, store),
        lambda: MaintainedStudy(store, StagedClaims.from_raw(folder.raw), design),
    )
    previous_cohort = study.cohort()
    corrected = StagedClaims.from_raw(
        lambda name: claims.read() if name == "raw_outpatient" else folder.raw(name)
    )
    # Default to version 1: version 0 is the initial load, which the study was first built from.
    checkpoint_path = store.path("current_cohort.claims_version")
    study.refresh(
        corrected,
        claims.people_corrected(since=int(read_text(spark, checkpoint_path) or 1)),
    )
    write_text(spark, checkpoint_path, str(claims.table.next_version()))
    return cohort_changes(previous_cohort, study.cohort())


def _merge_corrections(folder: DataFolder, store: TableStore) -> CorrectedClaims:
    claims = CorrectedClaims(store, folder.table("outpatient_claims"))
    claims.merge(folder.table("claim_adjustments"))
    return claims
