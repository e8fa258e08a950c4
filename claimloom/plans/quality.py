"""Jobs that drill down into the data quality report by row, rule and provider."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.rows import explode_values
from claimloom.operators import audit, quality
from claimloom.operators.repair import repair
from claimloom.operators.rules import count_violations_by, person_status
from claimloom.operators.staging import (
    BENEFICIARY_FIELDS,
    FILL_FIELDS,
    INPATIENT_FIELDS,
    OUTPATIENT_FIELDS,
    stage,
)
from claimloom.operators.utilization import SOURCES
from claimloom.plans.inputs import open_provider_claims, open_staged, open_study
from claimloom.session import run_concurrently
from claimloom.sources.files import is_same_location
from claimloom.sources.folder import DataFolder
from claimloom.sources.frames import union_by_name, union_tagged
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.study import Study

_REPAIRED_TABLES = (
    "inpatient_claims",
    "outpatient_claims",
    "carrier_claims",
    "drug_events",
)

# Per source: the field definitions, and the rules that reject rows with no usable date or supply.
_QUARANTINE_RULES = {
    "inpatient": (INPATIENT_FIELDS, {"no_date": quality.HAS_START}),
    "outpatient": (OUTPATIENT_FIELDS, {"no_date": quality.HAS_START}),
    "pde": (
        FILL_FIELDS,
        {"no_date": quality.HAS_FILL_DATE, "bad_supply": quality.VALID_SUPPLY},
    ),
}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the staged tables, distinguishing exact duplicates from conflicts."""
    return quality.find_duplicate_keys(open_staged(spark, data_dir))


def beneficiary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the beneficiary summaries that fail quality checks, one row per violated rule."""
    return quality.find_violations(
        open_staged(spark, data_dir), ["stg_bene"], ["bene_id", "year"]
    )


def claim_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims that fail quality checks, one row per violated rule."""
    return quality.find_violations(
        open_staged(spark, data_dir),
        ["stg_inpatient", "stg_outpatient"],
        ["bene_id", "clm_id", "segment", "from_dt"],
    )


def fill_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prescription fills that fail quality checks, one row per violated rule."""
    return quality.find_violations(
        open_staged(spark, data_dir),
        ["stg_pde"],
        ["bene_id", "pde_id", "fill_dt", "days_supply"],
    )


def orphan_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the beneficiary IDs that have claims or fills but no summary record."""
    return quality.find_orphan_ids(open_staged(spark, data_dir))


def quality_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim rule violations per billing facility to identify sources of invalid data."""
    settings = ("inpatient", "outpatient")
    claims = {
        setting: open_provider_claims(spark, data_dir, setting) for setting in settings
    }
    counts = count_violations_by(
        union_tagged(claims, "setting"),
        ["setting", "prvdr_num"],
        quality.PROVIDER_RULES,
        person_status(
            open_staged(spark, data_dir).beneficiaries, quality.PROVIDER_RULES
        ),
    )
    return counts.selectExpr("*", "n_flagged / n_records as flagged_share")


def parse_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each typed column's nulls into missing source values and parse failures."""
    folder = DataFolder(spark, data_dir)
    return audit.summarize_parse_failures(
        {
            "stg_bene": (folder.raw("raw_bene"), BENEFICIARY_FIELDS),
            "stg_inpatient": (folder.raw("raw_inpatient"), INPATIENT_FIELDS),
            "stg_outpatient": (folder.raw("raw_outpatient"), OUTPATIENT_FIELDS),
            "stg_pde": (folder.raw("raw_pde"), FILL_FIELDS),
        }
    )


def quarantine_unusable_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with no date or an invalid days supply, and return totals by disposition.

    Each source is split into ``usable_<source>``, with typed columns, and ``quarantined_<source>``,
    with the raw values and the rejection reason. Every row is written to exactly one of them.
    """
    folder = DataFolder(spark, data_dir)
    tables = {}
    for source, (fields, rules) in _QUARANTINE_RULES.items():
        split = audit.split_invalid_rows(folder.raw(f"raw_{source}"), fields, rules)
        tables[f"usable_{source}"], tables[f"quarantined_{source}"] = split
    saved_tables = TableStore(spark, out_dir).save_all(tables)

    dfs_by_source = {}
    for source, (fields, _) in _QUARANTINE_RULES.items():
        usable_df = saved_tables[f"usable_{source}"].selectExpr(
            "*", "'usable' as disposition"
        )
        quarantined_df = stage(
            saved_tables[f"quarantined_{source}"], fields, keep=["disposition"]
        )
        dfs_by_source[source] = union_by_name([usable_df, quarantined_df]).selectExpr(
            "bene_id", "disposition", f"{SOURCES[source].amount} as amount"
        )
    return (
        union_tagged(dfs_by_source, "source")
        .groupBy("source", "disposition")
        .agg(
            expr("count(*) as n_rows"),
            expr("count(distinct bene_id) as n_people"),
            expr("coalesce(sum(amount), 0) as amount"),
        )
    )


def repair_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Repair malformed IDs, dates and codes in copies of the claims and fills, and log changes.

    The copies are saved with the summaries and drug products, so the output is itself a valid data
    folder. ``repair_quality`` and ``repair_attrition`` hold the study's counts before and after the
    repair, tagged by ``version``. The returned change log is saved as ``repair_log``.
    """
    if out_dir and is_same_location(spark, out_dir, data_dir):
        raise ValueError("the repaired tables would replace the delivered ones")
    folder = DataFolder(spark, data_dir)
    store = TableStore(spark, out_dir)
    products = folder.table("drug_products")
    known_ids = materialize(
        folder.raw("raw_bene").select("desynpuf_id").distinct(), "known-people"
    )
    known_ndcs = products.select("ndc")
    repair_tasks = [
        partial(repair, folder.table(name), known_ids, known_ndcs)
        for name in _REPAIRED_TABLES
    ]
    repairs = dict(zip(_REPAIRED_TABLES, run_concurrently(spark, *repair_tasks)))

    tables = {name: result.table for name, result in repairs.items()}
    tables |= {**folder.summaries(), "drug_products": products}
    log = union_tagged(
        {name: result.log for name, result in repairs.items()}, "table_name"
    )
    log = log.selectExpr("table_name", "* except (table_name)")
    saved_tables = store.save_all(
        {"repair_log": log} | {f"{n}.parquet": t for n, t in tables.items()}
    )

    folders = {"before": data_dir, "after": store.root}
    studies = {
        version: open_study(spark, path, design) for version, path in folders.items()
    }
    run_concurrently(
        spark,
        lambda: store.save("repair_quality", _compare_quality(**studies)),
        lambda: store.save("repair_attrition", _compare_attrition(**studies)),
    )
    return saved_tables["repair_log"]


def _compare_quality(before: Study, after: Study) -> DataFrame:
    """Return quality counts per ``version``, checking the unchanged summaries only once."""
    versions = {"before": before.staged, "after": after.staged}
    status = quality.materialize_status(before.staged.beneficiaries)
    run_checks = partial(quality.quality_counts, status=status)
    summary_checks = [
        check for check in quality.STANDARD_CHECKS if check.table == "stg_bene"
    ]
    claim_checks = [
        check for check in quality.STANDARD_CHECKS if check not in summary_checks
    ]
    summary_counts = run_checks(before.staged, summary_checks).withColumn(
        "version", explode_values(versions)
    )
    claim_counts = {
        version: run_checks(staged, claim_checks)
        for version, staged in versions.items()
    }
    return summary_counts.unionByName(union_tagged(claim_counts, "version"))


def _compare_attrition(before: Study, after: Study) -> DataFrame:
    """Return attrition per ``version``, sharing the summaries table so Spark shuffles it once."""
    repaired = Study(
        after.staged.with_tables(stg_bene=before.staged.beneficiaries), after.design
    )
    return union_tagged(
        {"before": before.attrition, "after": repaired.attrition}, "version"
    )
