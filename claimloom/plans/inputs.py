"""Helpers that load job inputs from a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.design import StudyDesign
from claimloom.operators.exposure import filter_usable_fills
from claimloom.operators.staging import (
    PRINCIPAL_DIAGNOSIS_PATTERN,
    StagedClaims,
    claim_diagnoses,
)
from claimloom.sources.folder import DataFolder
from claimloom.sources.frames import union_by_name
from claimloom.study import Study


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a source table from a data folder without transforming it."""
    return DataFolder(spark, data_dir).table(name)


def open_staged(spark: SparkSession, data_dir: str) -> StagedClaims:
    """Load the staged tables from a study run if present, or stage the raw claims on the fly."""
    folder = DataFolder(spark, data_dir)
    return (
        StagedClaims(folder.staged)
        if folder.is_staged
        else StagedClaims.from_raw(folder.raw)
    )


def open_provider_claims(spark: SparkSession, data_dir: str, setting: str) -> DataFrame:
    """Load one care setting's staged claims with the facility ID, which the main tables omit."""
    return open_staged(spark, data_dir).table(f"stg_{setting}_facility")


def open_diagnoses(
    spark: SparkSession, data_dir: str, settings: Sequence[str]
) -> DataFrame:
    """Load the claim diagnoses for the given care settings."""
    staged = open_staged(spark, data_dir)
    table_names = {
        "stg_carrier_dx" if setting == "carrier" else "stg_claim_dx"
        for setting in settings
    }
    return union_by_name(map(staged.table, sorted(table_names))).filter(
        col("setting").isin(*settings)
    )


def open_principal_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inpatient and outpatient principal diagnoses, reading only the required raw columns."""
    folder = DataFolder(spark, data_dir)
    if folder.is_staged:
        return folder.staged("stg_claim_dx").filter("dx_position = 1")
    claims = {
        setting: folder.raw(f"raw_{setting}") for setting in ("inpatient", "outpatient")
    }
    return claim_diagnoses(claims, PRINCIPAL_DIAGNOSIS_PATTERN)


def open_study(spark: SparkSession, data_dir: str, design: StudyDesign) -> Study:
    """Create a study from the claims in a data folder."""
    return Study(open_staged(spark, data_dir), design)


def open_usable_fills(
    spark: SparkSession, data_dir: str, drug_class: str | None = None
) -> DataFrame:
    """Load the fills that are valid for computing exposure, optionally filtered by drug class."""
    products = open_table(spark, data_dir, "drug_products")
    if drug_class is not None:
        products = products.filter(col("drug_class") == drug_class)
    return filter_usable_fills(open_staged(spark, data_dir).fills, products)
