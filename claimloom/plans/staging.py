"""Jobs that write the staging tables and derive person-level tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimloom.operators import persons
from claimloom.operators.sampling import PersonSample
from claimloom.plans.inputs import open_staged
from claimloom.sources.files import is_same_location
from claimloom.sources.folder import DataFolder
from claimloom.sources.frames import union_by_name
from claimloom.sources.staged import save_staged
from claimloom.sources.store import TableStore


def stage_beneficiaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the yearly summaries and write them as one person-year table, ``stg_bene``."""
    return _store_staged(spark, data_dir, out_dir, "stg_bene")


def stage_inpatient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the inpatient claims and write them as ``stg_inpatient``."""
    return _store_staged(spark, data_dir, out_dir, "stg_inpatient")


def stage_outpatient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the outpatient claims and write them as ``stg_outpatient``."""
    return _store_staged(spark, data_dir, out_dir, "stg_outpatient")


def stage_drug_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the prescription fills and write them as ``stg_pde``."""
    return _store_staged(spark, data_dir, out_dir, "stg_pde")


def claim_diagnoses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the claims' numbered diagnosis columns and write the result as ``stg_claim_dx``."""
    return _store_staged(spark, data_dir, out_dir, "stg_claim_dx")


def latest_beneficiary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest record, years on file and earliest recorded death date."""
    return persons.build_person_records(open_staged(spark, data_dir).beneficiaries)


def enrollment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build spans of continuous, fully observed enrollment from yearly coverage counts."""
    return persons.build_enrollment_spans(open_staged(spark, data_dir).beneficiaries)


def beneficiary_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Write all rows for a deterministic sample of people and return row counts per person.

    The output is itself a data folder, so it can be used to develop studies on less data.
    """
    if out_dir and is_same_location(spark, out_dir, data_dir):
        raise ValueError("the sample would replace the tables that it is drawn from")
    folder = DataFolder(spark, data_dir)
    summaries = folder.summaries()
    count_cols = {
        **dict.fromkeys(summaries, "n_summaries"),
        "inpatient_claims": "n_inpatient",
        "outpatient_claims": "n_outpatient",
        "drug_events": "n_fills",
    }
    tables = summaries | {
        name: folder.table(name) for name in count_cols if name not in summaries
    }
    sample = PersonSample(list(summaries.values()), fraction, seed)
    saved_tables = TableStore(spark, out_dir).save_all(
        {f"{name}.parquet": sample.rows_of(table) for name, table in tables.items()}
    )
    tagged_rows = union_by_name(
        saved_tables[f"{name}.parquet"].selectExpr(
            "desynpuf_id as bene_id", f"'{c}' as counted_as"
        )
        for name, c in count_cols.items()
    )
    counts = [
        f"count_if(counted_as = '{c}') as {c}"
        for c in dict.fromkeys(count_cols.values())
    ]
    return tagged_rows.groupBy("bene_id").agg(*map(expr, counts))


def _store_staged(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    table = open_staged(spark, data_dir).table(name)
    if (
        out_dir
        and is_same_location(spark, out_dir, data_dir)
        and DataFolder(spark, out_dir).is_staged
    ):
        return table
    return save_staged(TableStore(spark, out_dir), name, table)
