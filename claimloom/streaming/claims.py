"""Live tables built from streams of raw claims and claim adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators.adjustments import (
    CLAIM_KEY,
    number_versions,
    valid_adjustments,
)
from claimloom.operators.codesets import filter_diagnoses_by_prefix
from claimloom.operators.episodes import build_diagnosis_episodes
from claimloom.operators.skew import join_lookup
from claimloom.operators.staging import (
    OUTPATIENT_FIELDS,
    claim_diagnoses,
    stage,
    stage_inpatient,
    stage_outpatient,
)
from claimloom.sources.frames import union_by_name
from claimloom.sources.store import TableStore
from claimloom.streaming.live import LiveTable, build_append_table, build_upsert_table


def build_distinct_diagnoses_table(
    store: TableStore, inpatient_df: DataFrame, outpatient_df: DataFrame
) -> LiveTable:
    """Build the long-format diagnosis table, deduplicating redelivered claims."""
    diagnoses_df = claim_diagnoses(
        {"inpatient": inpatient_df, "outpatient": outpatient_df}
    )
    return build_append_table(store, "claim_diagnoses", diagnoses_df, "dx_dt")


def episode_registry(
    store: TableStore,
    inpatient_df: DataFrame,
    outpatient_df: DataFrame,
    design: StudyDesign = DEPRESSION_STUDY,
) -> LiveTable:
    """Build a live table of each person's episodes of the entry diagnosis.

    The state is one set of diagnosis dates per person, bounded by the number of calendar days. Each
    update replaces all of that person's episodes, removing any that a late claim has merged.
    """
    diagnoses_df = claim_diagnoses(
        {"inpatient": inpatient_df, "outpatient": outpatient_df}
    )
    diagnosis_dates_df = (
        filter_diagnoses_by_prefix(diagnoses_df, design.entry_prefixes)
        .filter("bene_id is not null")
        .groupBy("bene_id")
        .agg(collect_set("dx_dt").alias("days"))
    )

    def build_episodes(batch_df: DataFrame, _stored_df: DataFrame) -> DataFrame:
        dates_df = batch_df.selectExpr("bene_id", "explode(days) as dx_dt")
        return build_diagnosis_episodes(dates_df, design.washout_days)

    schema = "bene_id string, index_dt date, last_dt date, n_days bigint"
    return build_upsert_table(
        store,
        "episode_registry",
        diagnosis_dates_df,
        schema,
        ["bene_id"],
        build_episodes,
    )


def discharge_followup(
    store: TableStore, inpatient_df: DataFrame, outpatient_df: DataFrame, days: int = 30
) -> LiveTable:
    """Build a live table linking each discharge to outpatient visits 1 to ``days`` days later.

    A stream-stream outer join would need a watermark and would delay unmatched discharges until it
    passed. Instead, both streams are aggregated by person and block of ``days`` days, and each
    visit is assigned to every block that could contain a matching discharge. The state per block is
    at most ``3 * days`` dates, and a discharge is updated whenever a matching visit arrives.
    """

    def block_expr(date_col: str, lookback_days: int = 0) -> str:
        return f"floor((unix_date({date_col}) - {lookback_days}) / {days})"

    discharges_df = stage_inpatient(inpatient_df).selectExpr(
        "bene_id", "discharge_dt", f"{block_expr('discharge_dt')} as block"
    )
    visits_df = stage_outpatient(outpatient_df).selectExpr(
        "bene_id",
        "from_dt as visit_dt",
        f"explode(sequence({block_expr('from_dt', days)}, {block_expr('from_dt', 1)})) as block",
    )
    followup_visits_expr = (
        f"filter(visits, day -> day > discharge_dt and day <= discharge_dt + {days})"
    )
    followup_df = (
        union_by_name([discharges_df, visits_df])
        .filter("bene_id is not null and block is not null")
        .groupBy("bene_id", "block")
        .agg(
            collect_set("discharge_dt").alias("discharges"),
            collect_set("visit_dt").alias("visits"),
        )
        .selectExpr("bene_id", "visits", "explode(discharges) as discharge_dt")
        .selectExpr(
            "bene_id",
            "discharge_dt",
            f"array_min({followup_visits_expr}) as first_visit_dt",
            f"bigint(size({followup_visits_expr})) as n_visit_days",
        )
    )
    schema = (
        "bene_id string, discharge_dt date, first_visit_dt date, n_visit_days bigint"
    )
    key = ["bene_id", "discharge_dt"]
    return build_upsert_table(
        store,
        "discharge_followup",
        followup_df,
        schema,
        key,
        lambda batch_df, _: batch_df,
    )


def claim_versions(
    store: TableStore, adjustments_df: DataFrame, buckets: int = 32
) -> LiveTable:
    """Build the version history of each adjusted claim, with validity intervals (SCD Type 2).

    The stored history is the only state. Each batch renumbers the affected claims and writes the
    versions that are new or whose ``version`` or ``valid_to`` changed. It reads only the buckets
    containing those claims; increase ``buckets`` for a long history and small batches.
    """
    metadata_cols = ["adj_id", "received_ts", "adj_action"]
    staged_df = stage(
        valid_adjustments(adjustments_df), OUTPATIENT_FIELDS, keep=metadata_cols
    ).drop("thru_dt")

    def get_changed_versions(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        affected_df = join_lookup(
            stored_df, batch_df.select(*CLAIM_KEY).distinct(), CLAIM_KEY, "left_semi"
        )
        merged_df = (
            union_by_name(
                [affected_df.withColumnRenamed("valid_from", "received_ts"), batch_df]
            )
            .groupBy(*batch_df.columns)
            .agg(
                F.max("version").alias("old_version"),
                F.max("valid_to").alias("old_valid_to"),
            )
        )
        return (
            number_versions(merged_df)
            .filter("not (version <=> old_version and valid_to <=> old_valid_to)")
            .withColumnRenamed("received_ts", "valid_from")
        )

    schema = (
        "adj_id bigint, clm_id string, segment string, version int, adj_action string,"
        " valid_from timestamp, valid_to timestamp, bene_id string, from_dt date, payment double"
    )
    key = [*CLAIM_KEY, "adj_id"]
    return build_upsert_table(
        store, "claim_versions", staged_df, schema, key, get_changed_versions, buckets
    )
