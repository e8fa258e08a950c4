"""Treatment pathways: the sequences of drug regimens that follow a diagnosis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    greatest,
    least,
    median,
    struct,
)

from claimloom.operators.exposure import ERA_GAP_DAYS
from claimloom.operators.intervals import merge_intervals
from claimloom.sources.schemas import DATA_END

_PERSON_WINDOW_SQL = "over (partition by bene_id order by day)"


def build_regimen_steps(
    diagnoses: DataFrame, fills: DataFrame, deaths: DataFrame, data_end: date = DATA_END
) -> DataFrame:
    """Return each ``day`` a person starts a new ``regimen``, from their first diagnosis onward.

    A regimen is the set of ingredients whose drug eras cover a day. It can only change at an era
    boundary, so only those days are evaluated. Resuming the same regimen after a gap does not
    count as a new step.
    """
    follow_up = (
        diagnoses.groupBy("bene_id")
        .agg(F.min("dx_dt").alias("index_dt"))
        .join(deaths, "bene_id", "left")
        .selectExpr(
            "bene_id", "index_dt", f"least(death_dt, date'{data_end}') as last_dt"
        )
    )
    active_drugs = (
        "filter(eras, era -> day between era.start_dt and era.end_dt).ingredient"
    )
    change_dates = "array_union(eras.start_dt, transform(eras, era -> era.end_dt + 1))"
    return (
        merge_intervals(fills, ["bene_id", "ingredient"], ERA_GAP_DAYS)
        .join(follow_up, "bene_id")
        .withColumns(
            {
                "start_dt": greatest("start_dt", "index_dt"),
                "end_dt": least("end_dt", "last_dt"),
            }
        )
        .filter("start_dt <= end_dt")
        .groupBy("bene_id", "index_dt")
        .agg(collect_list(struct("start_dt", "end_dt", "ingredient")).alias("eras"))
        .selectExpr("*", f"explode({change_dates}) as day")
        .selectExpr(
            "* except (eras)", f"array_join(sort_array({active_drugs}), '+') as regimen"
        )
        .filter("regimen != ''")
        .selectExpr("*", f"lag(regimen) {_PERSON_WINDOW_SQL} as previous")
        .filter("regimen is distinct from previous")
        .drop("previous")
    )


def count_pathways(steps: DataFrame) -> DataFrame:
    """Count people who reach and who stop at each pathway prefix, with median days to reach it."""
    return (
        steps.selectExpr(
            f"array_join(collect_list(regimen) {_PERSON_WINDOW_SQL}, '>') as pathway",
            f"row_number() {_PERSON_WINDOW_SQL} as n_steps",
            f"lead(day) {_PERSON_WINDOW_SQL} is null as ends",
            "datediff(day, index_dt) as days",
        )
        .groupBy("pathway", "n_steps")
        .agg(
            count("*").alias("n_people"),
            count_if("ends").alias("n_ending"),
            median("days").alias("median_days"),
        )
    )
