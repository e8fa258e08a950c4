"""Jobs that ingest delivered files, including the end-to-end study pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom import __version__
from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.parsing import parse_text, quoted
from claimloom.operators import codesets, summaries
from claimloom.operators.audit import profile_raw_columns
from claimloom.operators.comorbidity import charlson_index
from claimloom.operators.outcomes import expand_cohort
from claimloom.operators.quality import (
    CARRIER_RULES,
    get_profile_counts_from_checks,
    materialize_status,
)
from claimloom.operators.rules import count_violations, person_status
from claimloom.operators.staging import STAGED_TABLES, StagedClaims
from claimloom.plans import reports
from claimloom.session import once, run_concurrently
from claimloom.sources.csv_files import read_text_csv
from claimloom.sources.delivery import (
    PUBLIC_USE_LAYOUT,
    DeliveryLayout,
    compute_delivery_fingerprint,
    load_raw,
)
from claimloom.sources.files import join_path, list_names, read_text, write_text
from claimloom.sources.folder import STATUS_FILE, DataFolder
from claimloom.sources.frames import union_by_name, union_tagged
from claimloom.sources.progress import ProgressTracker
from claimloom.sources.schemas import LOOKUP_TABLES, SUMMARY_COLUMNS
from claimloom.sources.staged import save_raw, save_staged
from claimloom.sources.store import TableStore
from claimloom.study import Study

RAW_TABLES = ("raw_bene", "raw_inpatient", "raw_outpatient", "raw_pde")
PERSON_TABLES = (*STAGED_TABLES, "baseline_conditions", "charlson", "cohort")


def run_study(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
    layout: DeliveryLayout = PUBLIC_USE_LAYOUT,
    stop_after: Literal["raw", "staging"] | None = None,
) -> DataFrame | None:
    """Run the study end to end: read six source CSV files, write tables and four CSV reports.

    Returns the report rows, or None if ``stop_after`` ends the run early. Each table is built as
    soon as its upstream tables are written, so the CSV files are parsed once and the cohort does
    not wait for the fills. A rerun overwrites every table and report. After an interrupted run,
    the next one reuses only the raw and staged tables that were completed from the same files,
    matched by path, size and modification time. The output is a valid input for any job.
    ``status.txt`` contains ``complete`` only while all stored output comes from one finished run.
    Data quality violations neither drop rows nor fail the run.
    """
    if stop_after not in (None, "raw", "staging"):
        raise ValueError(f"unknown layer to stop after: {stop_after}")
    store = TableStore(spark, out_dir)
    load_delivery = once(partial(load_raw, spark, raw_dir, layout))
    fingerprint = (
        f"{__version__} {compute_delivery_fingerprint(spark, raw_dir, layout)}"
    )
    progress = ProgressTracker(
        store, fingerprint, read_text(spark, store.path(STATUS_FILE)) == "incomplete"
    )
    if not progress.resuming:
        # Open the delivery first so that a failure leaves previously completed output intact.
        load_delivery()
        write_text(spark, store.path(STATUS_FILE), "incomplete")

    def store_raw(name: str) -> DataFrame:
        return save_raw(store, name, load_delivery()[name])

    raw_tasks = {
        name: once(partial(progress.table, name, store_raw)) for name in RAW_TABLES
    }
    store_staged = partial(
        _store_staged, store, StagedClaims.from_raw(lambda name: raw_tasks[name]())
    )
    staging_tasks = {
        name: once(partial(progress.table, name, store_staged))
        for name in STAGED_TABLES
    }
    if stop_after:
        run_concurrently(
            spark,
            *(raw_tasks if stop_after == "raw" else raw_tasks | staging_tasks).values(),
        )
        return None

    # The cohort build is a long sequence of small steps. Stage its inputs first, then stage the
    # fills (most of the data) concurrently with it to use the idle cores.
    cohort_input_tasks = [
        task for name, task in staging_tasks.items() if name != "stg_pde"
    ]
    run_concurrently(spark, *cohort_input_tasks)
    staged = StagedClaims(lambda name: staging_tasks[name]())
    code_tables = {
        "charlson_codes": codesets.charlson_codes(spark).coalesce(1),
        "charlson_hierarchy": codesets.charlson_hierarchy(spark).coalesce(1),
    }
    (attrition, table_one), (quality, profile), *_ = run_concurrently(
        spark,
        lambda: _report_cohort(Study(staged, design, store), store),
        lambda: _report_staging(staged, layout.years, store),
        lambda: store.save_all(code_tables),
        staging_tasks["stg_pde"],
        *raw_tasks.values(),
    )
    write_text(spark, store.path(STATUS_FILE), "complete")
    report_dfs = [
        reports.PROFILE.listed(profile),
        reports.QUALITY.listed(quality),
        reports.ATTRITION.listed(attrition),
        reports.TABLE_ONE.listed(table_one),
    ]
    return union_by_name(report_dfs).select(
        "report", "line_no", "label", "n", "n_other", "pct_flagged", "value"
    )


def stage_delivery(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    lookup_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
    layout: DeliveryLayout = PUBLIC_USE_LAYOUT,
) -> DataFrame:
    """Run the study and stage the extra tables other analyses need to run from the output alone.

    These are the claims with facility IDs, the carrier (physician) claims if delivered, and the
    lookup tables found in ``lookup_dir``, which defaults to ``raw_dir``. Returns the report rows.
    """
    store = TableStore(spark, out_dir)
    lookups = DataFolder(spark, lookup_dir or raw_dir)
    has_carrier = bool(list_names(spark, raw_dir, layout.carrier))
    if store.has("stg_carrier") and not has_carrier:
        raise FileNotFoundError(
            f"no {layout.carrier} to replace the physician claims in {out_dir}"
        )
    report_df = run_study(spark, raw_dir, out_dir, design, layout)

    write_text(spark, store.path(STATUS_FILE), "incomplete")
    available_lookups = [
        name
        for name in LOOKUP_TABLES
        if list_names(spark, lookups.path, f"{name}.parquet")
    ]
    lookup_tables = {
        f"{name}.parquet": lookups.table(name) for name in available_lookups
    }
    extra_tables = ["stg_inpatient_facility", "stg_outpatient_facility"]
    if has_carrier:
        extra_tables += ["stg_carrier", "stg_carrier_dx"]

    @once
    def ingest_carrier() -> DataFrame:
        source_df = read_text_csv(
            spark, join_path(raw_dir, layout.carrier), layout.multiline
        )
        return save_raw(store, "raw_carrier", source_df)

    typed = StagedClaims.from_raw(
        lambda n: ingest_carrier() if n == "raw_carrier" else store.load(n)
    )
    write_tasks = [partial(_store_staged, store, typed, name) for name in extra_tables]
    run_concurrently(spark, partial(store.save_all, lookup_tables), *write_tasks)
    write_text(spark, store.path(STATUS_FILE), "complete")
    return report_df


def stored_table_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count rows and distinct people in each person-level table written by a study run."""
    store = TableStore(spark, out_dir)
    count_exprs = ("count(*) as n_rows", "count(distinct bene_id) as n_people")
    counts = {
        name: store.load(name, "bene_id string").selectExpr(*count_exprs)
        for name in PERSON_TABLES
    }
    return union_tagged(counts, "table_name").select("table_name", "n_rows", "n_people")


def load_raw_files(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    layout: DeliveryLayout = PUBLIC_USE_LAYOUT,
) -> DataFrame:
    """Ingest a delivery into four raw string tables and profile each stored source column."""
    saved_tables = TableStore(spark, out_dir).save_all(load_raw(spark, raw_dir, layout))
    return profile_raw_columns(
        {name: table.drop("file_year") for name, table in saved_tables.items()}
    )


def add_yearly_summary(store: TableStore, year: int, summary: DataFrame) -> None:
    """Write one year's beneficiary summary to ``summaries``, overwriting only that partition."""
    normalized_df = summary.select(
        *[parse_text(name).alias(name.lower()) for name in summary.columns]
    )
    store.replace_partition("summaries", "file_year", year, normalized_df)


def load_summaries(store: TableStore) -> DataFrame:
    """Load all years of ``summaries`` with schema merging; columns missing from a year are null."""
    summaries_df = store.load("summaries", merge_schemas=True)
    missing_cols = [
        name for name in SUMMARY_COLUMNS if name not in summaries_df.columns
    ]
    extra_cols = [
        quoted(name) for name in summaries_df.columns if name not in SUMMARY_COLUMNS
    ]
    aligned_df = summaries_df.withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("string"))
    )
    return aligned_df.select(*SUMMARY_COLUMNS, *extra_cols)


def add_carrier_claims(
    spark: SparkSession, path: str, beneficiaries: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Ingest a carrier claims CSV, stage its claims and diagnoses, and run the quality checks."""
    store = TableStore(spark, out_dir)
    raw_df = save_raw(store, "raw_carrier", read_text_csv(spark, path))
    typed = StagedClaims.from_raw(lambda _: raw_df)
    write_tasks = [
        partial(_store_staged, store, typed, n)
        for n in ("stg_carrier", "stg_carrier_dx")
    ]
    claims, diagnoses = run_concurrently(spark, *write_tasks)
    check_results = count_violations(
        claims, CARRIER_RULES, person_status(beneficiaries, CARRIER_RULES)
    )
    return check_results.withColumn(
        "n_diagnoses", diagnoses.selectExpr("count(*)").scalar()
    )


def _store_staged(store: TableStore, typed: StagedClaims, name: str) -> DataFrame:
    return save_staged(store, name, typed.table(name))


def _report_staging(
    staged: StagedClaims, years: Sequence[int], store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Validate the staged tables, then write and return the quality report and table profile."""
    status = materialize_status(staged.beneficiaries, years=years)
    quality_report = reports.check_quality(staged, store, status)
    profile = summaries.profile_tables(
        staged, known=get_profile_counts_from_checks(quality_report, status)
    )
    return quality_report, reports.PROFILE.write(store, profile)


def _report_cohort(study: Study, store: TableStore) -> list[DataFrame]:
    """Save a study's tables, then write and return its attrition report and Table 1."""
    spark, attrition = store.spark, study.attrition

    def write_attrition_report() -> DataFrame:
        return reports.ATTRITION.write(store, store.save("attrition", attrition))

    def write_cohort_and_table_one() -> DataFrame:
        conditions = store.save("baseline_conditions", study.baseline_conditions)
        scores = charlson_index(conditions, codesets.charlson_hierarchy(spark))
        cohort = expand_cohort(study.cohort_scored_by(store.save("charlson", scores)))
        report_df = summaries.table_one(
            store.save("cohort", cohort), study.design.index_year
        )
        return reports.TABLE_ONE.write(store, report_df)

    return run_concurrently(spark, write_attrition_report, write_cohort_and_table_one)
