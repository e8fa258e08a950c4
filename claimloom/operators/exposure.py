"""Drug exposure from prescription fills.

Operators expect the output of ``filter_usable_fills``, where each fill covers the days from
``start_dt`` to ``end_dt`` inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, expr, lit

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators.criteria import require_alive_at_index
from claimloom.operators.events import get_events_around_index
from claimloom.operators.funnel import (
    find_index_events,
    select_observable_population,
    passes_washout,
)
from claimloom.operators.intervals import merge_intervals
from claimloom.operators.persons import get_earliest_death
from claimloom.operators.quality import MAX_DAYS_SUPPLY
from claimloom.operators.skew import join_lookup
from claimloom.sources.frames import union_by_name

ERA_GAP_DAYS = 30


def filter_usable_fills(fills: DataFrame, products: DataFrame) -> DataFrame:
    """Keep dated fills of known products with a valid supply, adding ingredient and drug class.

    Duplicate fills are preserved; call ``distinct`` on the result to remove them.
    """
    valid_fills = fills.filter(
        "bene_id is not null and fill_dt is not null"
        f" and days_supply between 1 and {MAX_DAYS_SUPPLY}"
    )
    return join_lookup(valid_fills, products, "ndc").selectExpr(
        "bene_id",
        "pde_id",
        "ndc",
        "ingredient",
        "drug_class",
        "days_supply",
        "fill_dt as start_dt",
        "date_add(fill_dt, days_supply - 1) as end_dt",
    )


def drug_eras(
    fills: DataFrame, max_gap: int = ERA_GAP_DAYS, hot: Column | None = None
) -> DataFrame:
    """Merge fills into eras per person and ingredient, allowing gaps of up to ``max_gap`` days.

    ``hot`` is a predicate on ``bene_id`` that marks hot keys: people who may have too many fills
    for one task. By default all keys are treated as hot. It does not affect the result, but fills
    for the remaining keys are shuffled only once.
    """
    keys = ["bene_id", "ingredient"]
    is_hot = lit(True) if hot is None else hot.eqNullSafe(True)
    eras = union_by_name(
        merge_intervals(
            fills.filter(predicate), keys, max_gap, distinct=True, hot_keys=hot_keys
        )
        for predicate, hot_keys in ((is_hot, True), (~is_hot, False))
    )
    return eras.withColumnRenamed("n_intervals", "n_fills")


def find_new_user_starts(
    fills: DataFrame, beneficiaries: DataFrame, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Find observable people whose first fill of the index year follows a fill-free washout.

    Returns ``bene_id``, that fill's date as ``index_dt``, and the person's earliest ``death_dt``.
    """
    observable = (
        select_observable_population(beneficiaries, design).select("bene_id").distinct()
    )
    return (
        find_index_events(fills, design.index_year, "start_dt")
        .filter(passes_washout(design.washout_days))
        .join(observable, "bene_id")
        .join(get_earliest_death(beneficiaries), "bene_id", "left")
        .transform(require_alive_at_index)
        .select("bene_id", "index_dt", "death_dt")
    )


def describe_new_users(
    starts: DataFrame,
    fills: DataFrame,
    indication_days: DataFrame,
    baseline_days: int = 365,
) -> DataFrame:
    """Return each new user's index drug and latest baseline diagnosis of the indication."""
    index_drugs = (
        get_events_around_index(starts, fills, "start_dt", 0, 0)
        .groupBy("bene_id", "start_dt")
        .agg(
            F.min("ingredient").alias("ingredient"),
            count_distinct("ingredient").alias("n_ingredients"),
        )
    )
    indications = (
        get_events_around_index(starts, indication_days, "dx_dt", -baseline_days, 0)
        .groupBy("bene_id")
        .agg(F.max("dx_dt").alias("last_indication_dt"))
    )
    return index_drugs.join(indications, "bene_id", "left")


def compute_adherence(
    starts: DataFrame, fills: DataFrame, days: int = 365
) -> DataFrame:
    """Compute the proportion of days covered (``pdc``) in each new user's first ``days`` days alive.

    With carry-over, a fill's supply starts when all earlier supply has run out. That recurrence has
    a closed form: supply ends at the cumulative days dispensed, plus the largest amount by which
    any fill day exceeded the total dispensed before it. Two running aggregates replace a loop.
    """
    periods = starts.selectExpr(
        "bene_id",
        "index_dt",
        f"least({days}, datediff(death_dt, index_dt) + 1) as n_days",
    )
    member_cols = ["bene_id", "index_dt", "n_days"]
    daily_fills = (
        get_events_around_index(periods, fills, "start_dt", 0, "n_days - 1")
        .distinct()
        .groupBy(*member_cols, datediff("start_dt", "index_dt").alias("day"))
        .agg(
            expr("count(*) as n_fills"),
            expr("sum(days_supply) as supply"),
            expr("max(days_supply) as longest"),
        )
    )
    window = Window.partitionBy("bene_id").orderBy("day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    covered_days = "greatest(least(day + longest, n_days) - greatest(day, reach), 0)"
    days_with_carry = (
        "least(dispensed + idle, n_days) - least(dispensed + idle - supply, n_days)"
    )
    return (
        daily_fills.withColumn(
            "reach", F.max(expr("day + longest")).over(preceding_window)
        )
        .withColumn("dispensed", F.sum("supply").over(window))
        .withColumn("idle", F.max(expr("day - (dispensed - supply)")).over(window))
        .groupBy(*member_cols)
        .agg(
            expr("sum(n_fills) as n_fills"),
            expr(f"int(sum({covered_days})) as days_covered"),
            expr(f"int(sum({days_with_carry})) as days_with_carry"),
        )
        .withColumnRenamed("index_dt", "start_dt")
        .selectExpr("*", "days_with_carry / n_days as pdc")
    )


def count_polypharmacy_days(
    fills: DataFrame, first_year: int = 2008, last_year: int = 2010
) -> DataFrame:
    """Count days per person and year with at least one, two and five concurrent ingredients.

    Uses a sweep line to avoid exploding fills into days. Each supply interval emits +1 at its start
    and -1 the day after its end; the running sum, ``load``, is the concurrent ingredient count.
    """
    deltas = (
        merge_intervals(fills, ["bene_id", "ingredient"])
        .repartition("bene_id")
        .selectExpr(
            "bene_id", "stack(2, start_dt, 1, date_add(end_dt, 1), -1) as (day, change)"
        )
        .groupBy("bene_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    over_clause = "over (partition by bene_id order by day)"
    intervals = deltas.selectExpr(
        "bene_id",
        "day",
        f"int(sum(change) {over_clause}) as load",
        f"date_sub(lead(day) {over_clause}, 1) as last_day",
    ).filter("load > 0")
    yearly_intervals = (
        intervals.selectExpr(
            "*", "explode(sequence(year(day), year(last_day))) as year"
        )
        .filter(f"year between {first_year} and {last_year}")
        .selectExpr(
            "bene_id",
            "year",
            "load",
            "greatest(day, make_date(year, 1, 1)) as first_day",
            "datediff(least(last_day, make_date(year, 12, 31)), first_day) + 1 as n_days",
        )
    )
    return yearly_intervals.groupBy("bene_id", "year").agg(
        expr("int(sum(n_days)) as days_any"),
        expr("int(sum(if(load >= 2, n_days, 0))) as days_two_plus"),
        expr("int(sum(if(load >= 5, n_days, 0))) as days_five_plus"),
        expr("max(load) as max_load"),
        # Pick the highest load, then the earliest day. A numeric key keeps this a hash aggregate.
        expr("max_by(first_day, 1000L * load - dayofyear(first_day)) as peak_dt"),
    )


def build_exposure_intervals(
    cohort: DataFrame, fills: DataFrame, max_gap: int = ERA_GAP_DAYS
) -> DataFrame:
    """Split each member's days 1 to ``days_followed`` into exposed and unexposed intervals."""
    follow_up = cohort.filter("days_followed > 0").selectExpr(
        "bene_id", "index_dt", "days_followed", "outcome = 'admitted' as ends_admitted"
    )
    member_cols = follow_up.columns
    cohort_fills = join_lookup(fills, follow_up, "bene_id")
    eras = merge_intervals(cohort_fills, [*member_cols, "ingredient"], max_gap)
    deltas = eras.filter("end_dt > index_dt").selectExpr(
        *member_cols,
        "stack(2, greatest(datediff(start_dt, index_dt), 1), 1, datediff(end_dt, index_dt) + 1, -1)"
        " as (first_day, change)",
    )
    over_clause = "over (partition by bene_id order by first_day)"
    return (
        union_by_name(
            [deltas, follow_up.selectExpr("*", "1 as first_day", "0 as change")]
        )
        .filter("first_day <= days_followed")
        .repartition("bene_id")
        .groupBy(*member_cols, "first_day")
        .agg(F.sum("change").alias("change"))
        .selectExpr("*", f"sum(change) {over_clause} > 0 as exposed")
        .selectExpr("*", f"lag(exposed) {over_clause} as was_exposed")
        .filter("exposed is distinct from was_exposed")
        .selectExpr(
            "*",
            f"coalesce(lead(first_day) {over_clause} - 1, days_followed) as last_day",
        )
        .selectExpr(
            "bene_id",
            "first_day",
            "last_day",
            "exposed",
            "ends_admitted and last_day = days_followed as admitted",
        )
    )
