"""Episodes of care: hospital stays, readmissions, fixed-length and diagnosis episodes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, datediff, expr, lead

from claimloom.operators.intervals import merge_intervals, assign_run_ids
from claimloom.operators.skew import join_lookup
from claimloom.sources.frames import union_tagged
from claimloom.sources.schemas import DATA_END


def build_hospital_stays(inpatient: DataFrame) -> DataFrame:
    """Merge claim segments, overlapping claims and next-day transfers into continuous stays.

    Stay IDs are assigned over each person's distinct start dates and joined back to the claims,
    which avoids a window over all of a person's claims when counting them.
    """
    claims = _get_claim_spans(inpatient)
    stay_lookup = assign_run_ids(claims, ["bene_id"]).select(
        "bene_id", "start_dt", "run"
    )
    return (
        join_lookup(claims, stay_lookup, ["bene_id", "start_dt"])
        .distinct()
        .groupBy("bene_id", "run")
        .agg(
            expr("min(start_dt) as start_dt"),
            expr("max(end_dt) as end_dt"),
            expr("datediff(max(end_dt), min(start_dt)) + 1 as n_days"),
            expr("count(distinct clm_id) as n_claims"),
            expr("coalesce(sum(payment), 0) as payment"),
        )
        .drop("run")
    )


def build_stay_spans(inpatient: DataFrame) -> DataFrame:
    """Like ``build_hospital_stays``, but return only ``bene_id``, ``start_dt`` and ``end_dt``."""
    stays = merge_intervals(_get_claim_spans(inpatient), ["bene_id"])
    return stays.select("bene_id", "start_dt", "end_dt")


def classify_stay_outcomes(
    inpatient: DataFrame,
    deaths: DataFrame,
    follow_up_days: int = 30,
    data_end: date = DATA_END,
) -> DataFrame:
    """Classify each stay by readmission or death within ``follow_up_days`` days of discharge."""
    status = (
        "case when death_dt <= end_dt then 'died_by_discharge'"
        f" when gap_days <= {follow_up_days} then 'readmitted'"
        f" when datediff(death_dt, end_dt) <= {follow_up_days} then 'died'"
        f" when datediff(date'{data_end}', end_dt) < {follow_up_days} then 'incomplete'"
        " else 'none' end as status"
    )
    next_start = lead("start_dt").over(
        Window.partitionBy("bene_id").orderBy("start_dt")
    )
    return (
        build_stay_spans(inpatient)
        .withColumn("next_start_dt", next_start)
        .withColumn("gap_days", datediff("next_start_dt", "end_dt"))
        .join(deaths, "bene_id", "left")
        .selectExpr("* except (death_dt)", status)
    )


def build_fixed_length_episodes(
    inpatient: DataFrame, outpatient: DataFrame, episode_days: int = 90
) -> DataFrame:
    """Group each person's services into ``episode_days``-day episodes starting on a service date.

    Each episode's start depends on the previous episode's start, which no window frame can express.
    Start dates are instead computed by a fold over the person's distinct service dates.
    """
    claims = union_tagged({True: inpatient, False: outpatient}, "admission")
    visits_by_person = (
        claims.filter("bene_id is not null and from_dt is not null")
        .groupBy("bene_id", "from_dt")
        .agg(bool_or("admission").alias("admission"))
        .groupBy("bene_id")
        .agg(expr("sort_array(collect_list((from_dt, admission))) as visits"))
    )
    episode_starts = (
        "aggregate(visits.from_dt, array(visits[0].from_dt), (opened, day) ->"
        f" if(datediff(day, element_at(opened, -1)) < {episode_days}, opened, array_append(opened, day)))"
    )
    return (
        visits_by_person.selectExpr(
            "*", f"posexplode({episode_starts}) as (position, start_dt)"
        )
        .selectExpr(
            "bene_id",
            "position + 1 as episode_no",
            "start_dt",
            f"inline(slice(visits, int(array_position(visits.from_dt, start_dt)), {episode_days}))",
        )
        .filter(f"datediff(from_dt, start_dt) < {episode_days}")
        .groupBy("bene_id", "episode_no", "start_dt")
        .agg(
            expr("max(from_dt) as last_service_dt"),
            expr("count(*) as n_service_days"),
            expr("bool_or(admission) as had_admission"),
        )
    )


def build_diagnosis_episodes(
    diagnosis_days: DataFrame, washout_days: int = 365
) -> DataFrame:
    """Group distinct diagnosis days into episodes separated by a diagnosis-free washout period."""
    intervals = diagnosis_days.selectExpr(
        "bene_id", "dx_dt as start_dt", "dx_dt as end_dt"
    )
    return merge_intervals(intervals, ["bene_id"], max_gap=washout_days - 1).selectExpr(
        "bene_id", "start_dt as index_dt", "end_dt as last_dt", "days_covered as n_days"
    )


def _get_claim_spans(inpatient: DataFrame) -> DataFrame:
    """Return dated claims with their spans; a null or inverted end date gives a one-day span."""
    return inpatient.filter("bene_id is not null and from_dt is not null").selectExpr(
        "* except (from_dt)",
        "from_dt as start_dt",
        "greatest(from_dt, thru_dt) as end_dt",
    )
