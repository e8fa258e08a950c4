"""Streaming jobs that read the tables of a data folder as file sources.

Each job processes the files added since its last run on the same ``out_dir`` and returns its output
table. To run one continuously, build it from ``claimloom.streaming`` and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.plans.inputs import open_staged
from claimloom.sources.folder import DataFolder
from claimloom.sources.store import TableStore
from claimloom.streaming import claims, fills


def stream_claim_diagnoses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a deduplicated, long-format diagnosis table as claim files arrive."""
    streams = _open_claim_streams(spark, data_dir)
    return claims.build_distinct_diagnoses_table(
        TableStore(spark, out_dir), *streams
    ).catch_up()


def stream_new_diagnoses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Maintain a depression episode registry, correcting it when late claims violate a washout."""
    streams = _open_claim_streams(spark, data_dir)
    return claims.episode_registry(
        TableStore(spark, out_dir), *streams, design
    ).catch_up()


def stream_discharge_followup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each discharge to outpatient visits within 30 days, regardless of arrival order."""
    streams = _open_claim_streams(spark, data_dir)
    return claims.discharge_followup(TableStore(spark, out_dir), *streams).catch_up()


def stream_claim_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the version history of adjusted claims, to reproduce a study as of any date."""
    stream = DataFolder(spark, data_dir).stream("claim_adjustments")
    return claims.claim_versions(TableStore(spark, out_dir), stream).catch_up()


def stream_fill_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor data quality rules for fills by service month as prescription files arrive."""
    stream = DataFolder(spark, data_dir).stream("drug_events")
    beneficiaries = open_staged(spark, data_dir).beneficiaries
    return fills.fill_quality(
        TableStore(spark, out_dir), stream, beneficiaries
    ).catch_up()


def stream_monthly_drug_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly fills, users and spending per drug class, ignoring duplicate fills."""
    folder = DataFolder(spark, data_dir)
    stream = folder.stream("drug_events")
    products = folder.table("drug_products")
    return fills.monthly_drug_spend(
        TableStore(spark, out_dir), stream, products
    ).catch_up()


def _open_claim_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    folder = DataFolder(spark, data_dir)
    return folder.stream("inpatient_claims"), folder.stream("outpatient_claims")
