"""Inpatient, outpatient and pharmacy utilization and cost."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, year

from claimloom.operators.events import get_events_around_index
from claimloom.operators.persons import person_years
from claimloom.operators.staging import StagedClaims
from claimloom.sources.frames import union_tagged, fill_missing_report_rows


class Source(NamedTuple):
    """A staged table of services, with its date and amount columns."""

    table: str
    day: str
    amount: str


SOURCES = {
    "inpatient": Source("stg_inpatient", "from_dt", "payment"),
    "outpatient": Source("stg_outpatient", "from_dt", "payment"),
    "pde": Source("stg_pde", "fill_dt", "total_cost"),
}


def union_services(staged: StagedClaims, deduplicate: bool = False) -> DataFrame:
    """Union all claims and fills as ``bene_id``, ``service_dt``, ``amount`` and ``source``.

    With ``deduplicate``, rows are first deduplicated on all staged columns.
    """
    source_dfs = {}
    for name, source in SOURCES.items():
        df = staged.table(source.table)
        source_dfs[name] = (df.distinct() if deduplicate else df).selectExpr(
            "bene_id", f"{source.day} as service_dt", f"{source.amount} as amount"
        )
    return union_tagged(source_dfs, "source")


def compute_yearly_utilization(
    staged: StagedClaims, deduplicate: bool = True
) -> DataFrame:
    """Aggregate counts and amounts by source for each person-year on file, defaulting to zero."""
    totals = (
        union_services(staged, deduplicate)
        .groupBy("bene_id", year("service_dt").alias("year"))
        .agg(
            expr("count_if(source = 'inpatient') as n_inpatient"),
            expr("count_if(source = 'outpatient') as n_outpatient"),
            expr("count_if(source = 'pde') as n_fills"),
            expr("sum(if(source = 'inpatient', amount, 0)) as inpatient_paid"),
            expr("sum(if(source = 'outpatient', amount, 0)) as outpatient_paid"),
            expr("sum(if(source = 'pde', amount, 0)) as drug_cost"),
        )
    )
    return (
        person_years(staged.beneficiaries)
        .join(totals, ["bene_id", "year"], "left")
        .fillna(0)
        .selectExpr("*", "inpatient_paid + outpatient_paid + drug_cost as total_amount")
    )


def compute_cost_around_index(
    members: DataFrame, staged: StagedClaims, period_days: int = 30, n_periods: int = 12
) -> DataFrame:
    """Aggregate row counts, member counts and amounts by source and period around the index date.

    Period 0 is the index date itself. Rows are deduplicated, but only after they have been
    filtered to the cohort members.
    """
    window_days = period_days * n_periods
    source_dfs = {}
    for name, source in SOURCES.items():
        offset = f"datediff({source.day}, index_dt)"
        events = get_events_around_index(
            members, staged.table(source.table), source.day, -window_days, window_days
        )
        source_dfs[name] = events.distinct().selectExpr(
            "bene_id",
            f"int(sign({offset}) * ceil(abs({offset}) / {period_days})) as period",
            f"{source.amount} as amount",
        )
    totals = (
        union_tagged(source_dfs, "source")
        .groupBy("source", "period")
        .agg(
            expr("count(*) as n_rows"),
            expr("count(distinct bene_id) as n_people"),
            expr("sum(amount) as amount"),
        )
    )
    periods = product(SOURCES, range(-n_periods, n_periods + 1))
    return fill_missing_report_rows(
        totals, periods, "source string, period int"
    ).fillna(0)
