"""Population-level prevalence, incidence and mortality, and claims-based case validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    trunc,
    unix_date,
)

from claimloom.functions.charlson import (
    CONDITION_BITS,
    CONDITION_NAMES,
    DEPRESSION,
    has_any_condition,
)
from claimloom.functions.dates import in_days_after
from claimloom.functions.rows import explode_records
from claimloom.operators.comorbidity import (
    match_condition_events,
    build_yearly_condition_masks,
)
from claimloom.operators.multi_study import compute_two_year_enrollment
from claimloom.operators.persons import PERSON_YEAR, get_earliest_death
from claimloom.sources.frames import create_constant_table

# Maps each chronic-condition flag in the summaries to the claims-based conditions that confirm it.
CONDITIONS_BY_FLAG = {
    "cc_depression": (DEPRESSION,),
    "cc_diabetes": ("diabetes_uncomplicated", "diabetes_complicated"),
    "cc_chf": ("congestive_heart_failure",),
    "cc_copd": ("chronic_pulmonary",),
    "cc_alzheimers": ("dementia",),
}


def find_confirmed_cases(
    events: DataFrame, min_gap: int = 30, max_gap: int = 365
) -> DataFrame:
    """Apply the rule "one inpatient or two separate outpatient diagnoses" to dated diagnoses.

    A single outpatient code is often only a rule-out diagnosis. It is confirmed by another one
    ``min_gap`` to ``max_gap`` days later.
    """
    lookback_window = (
        Window.partitionBy("bene_id")
        .orderBy(unix_date("dx_dt"))
        .rangeBetween(-max_gap, -min_gap)
    )
    return (
        events.filter("bene_id is not null")
        .groupBy("bene_id", "dx_dt")
        .agg(
            expr("bool_or(setting = 'inpatient') as inpatient"),
            expr("bool_or(setting = 'outpatient') as outpatient"),
        )
        .withColumn("seen_before", bool_or("outpatient").over(lookback_window))
        .groupBy("bene_id")
        .agg(
            expr("min(dx_dt) as first_dx_dt"),
            expr("count(*) as n_dx_days"),
            expr("min(if(inpatient, dx_dt, null)) as admitted_dt"),
            expr(
                "min(if(inpatient or outpatient and seen_before, dx_dt, null)) as confirmed_dt"
            ),
        )
        .selectExpr(
            "* except (admitted_dt)",
            "case when confirmed_dt is null then 'unconfirmed'"
            " when confirmed_dt = admitted_dt then 'inpatient' else 'two_outpatient' end as basis",
        )
    )


def compute_flag_agreement(beneficiaries: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Cross-tabulate each summary flag with the same year's diagnoses, over person-years."""
    person_years = (
        beneficiaries.filter("bene_id is not null")
        .groupBy(*PERSON_YEAR)
        .agg(*[expr(f"bool_or({flag}) as {flag}") for flag in CONDITIONS_BY_FLAG])
        .join(
            build_yearly_condition_masks(diagnoses, with_depression=True),
            PERSON_YEAR,
            "left",
        )
    )
    comparisons = explode_records(
        {
            "flag": flag,
            "flagged": col(flag),
            "claimed": has_any_condition("conditions", *conditions),
        }
        for flag, conditions in CONDITIONS_BY_FLAG.items()
    )
    return (
        person_years.select("year", comparisons)
        .groupBy("year", "flag")
        .agg(
            expr("count_if(flagged and claimed) as n_both"),
            expr("count_if(flagged and not claimed) as n_flag_only"),
            expr("count_if(not flagged and claimed) as n_claims_only"),
            expr("count_if(not flagged and not claimed) as n_neither"),
            expr("count_if(flagged is null) as n_unknown"),
        )
        .selectExpr(
            "*", "try_divide(n_both, n_both + n_claims_only) as confirmed_share"
        )
    )


def compute_condition_prevalence(
    beneficiaries: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compute the prevalence of each Charlson condition by year, sex and age band, with subtotals.

    Subtotals are rolled up from stratum counts, so each person is aggregated once, not four times.
    """
    strata = (
        _get_person_year_demographics(beneficiaries)
        .join(build_yearly_condition_masks(diagnoses), PERSON_YEAR, "left")
        .groupBy("year", "sex", "age_band")
        .agg(
            count("*").alias("n_people"),
            _count_by_condition("conditions", CONDITION_NAMES),
        )
    )
    return (
        strata.selectExpr("year", "sex", "age_band", "n_people", "inline(counts)")
        .withColumn("sex", expr("explode(array(sex, 'all'))"))
        .withColumn("age_band", expr("explode(array(age_band, 'all'))"))
        .groupBy("year", "sex", "age_band", "condition")
        .agg(F.sum("n_people").alias("n_people"), F.sum("n").alias("n_cases"))
        .selectExpr("*", "n_cases / n_people as prevalence")
    )


def compute_standardized_mortality(
    beneficiaries: DataFrame, members: DataFrame, follow_up_days: int = 365
) -> DataFrame:
    """Compare observed and ``expected`` member deaths within ``follow_up_days`` of the index date.

    Expected deaths apply the population's daily death rate for the same year, sex and age band to
    the members' person-days. The totals row has ``all`` in its three key columns.
    """
    follow_up_end = f"least(last_dt, index_dt + {follow_up_days})"
    person_years = (
        _get_person_year_demographics(beneficiaries)
        .join(get_earliest_death(beneficiaries), "bene_id", "left")
        .join(members, "bene_id", "left")
        .withColumn("first_dt", expr("make_date(year, 1, 1)"))
        .withColumn("last_dt", expr("least(make_date(year, 12, 31), death_dt)"))
        .filter("first_dt <= last_dt")
    )
    member_days = (
        f"greatest(datediff({follow_up_end}, greatest(first_dt, index_dt)) + 1, 0)"
    )
    strata = (
        person_years.groupBy(expr("string(year) as period"), "sex", "age_band")
        .agg(
            expr("sum(datediff(last_dt, first_dt) + 1) as n_days"),
            expr("count_if(death_dt = last_dt) as n_deaths"),
            expr(f"sum(if(index_dt is null, 0, {member_days})) as member_days"),
            count_if(
                expr("death_dt = last_dt")
                & in_days_after("death_dt", "index_dt", follow_up_days, first=0)
            ).alias("member_deaths"),
        )
        .selectExpr("*", "double(member_days) * n_deaths / n_days as expected")
    )
    key_cols = strata.columns[:3]
    metric_cols = strata.columns[3:]
    totals = strata.selectExpr(
        *[f"'all' as {key}" for key in key_cols],
        *[f"coalesce(sum({c}), 0) as {c}" for c in metric_cols],
    )
    return strata.union(totals).selectExpr(
        "*", "try_divide(member_deaths, expected) as ratio"
    )


def compute_monthly_incidence(
    beneficiaries: DataFrame,
    diagnoses: DataFrame,
    years: Sequence[int] = (2009, 2010),
    washout_days: int = 365,
) -> DataFrame:
    """Compute monthly incidence per condition for people enrolled that year and the year before."""
    enrolled = compute_two_year_enrollment(beneficiaries).filter(
        "drug_cover and fee_for_service"
    )
    washout_window = (
        Window.partitionBy("bene_id")
        .orderBy(unix_date("dx_dt"))
        .rangeBetween(-washout_days, -1)
    )
    new_cases = (
        match_condition_events(diagnoses, with_depression=True)
        .groupBy("bene_id", "dx_dt")
        .agg(bit_or("bit").alias("today"))
        .withColumn("recent", bit_or("today").over(washout_window))
        .groupBy("bene_id", trunc("dx_dt", "month").alias("month"))
        .agg(expr("bit_or(today & ~coalesce(recent, 0)) as onsets"))
        .filter("onsets != 0")
        .withColumn("year", F.year("month"))
        .join(enrolled.hint("merge"), PERSON_YEAR, "left_semi")
        .groupBy("month")
        .agg(_count_by_condition("onsets", list(CONDITION_BITS)))
        .selectExpr("month", "inline(counts)")
    )
    calendar = create_constant_table(
        beneficiaries.sparkSession,
        [
            (year, month, name)
            for year in years
            for month in range(1, 13)
            for name in CONDITION_BITS
        ],
        "year int, month int, condition string",
    ).withColumn("month", expr("make_date(year, month, 1)"))
    denominators = enrolled.groupBy("year").agg(count("*").alias("n_enrolled"))
    return (
        calendar.join(denominators, "year", "left")
        .join(new_cases, ["month", "condition"], "left")
        .fillna(0)
        .selectExpr(
            "month",
            "condition",
            "n_enrolled",
            "n as n_new",
            "try_divide(1000 * n, n_enrolled) as rate_per_1000",
        )
    )


def top_diagnoses(diagnoses: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` principal diagnoses by distinct person count, per setting and year."""
    rank_window = Window.partitionBy("setting", "year").orderBy(
        desc("n_people"), desc("n_person_days"), "icd9"
    )
    return (
        diagnoses.filter(
            "dx_position = 1 and bene_id is not null and dx_dt is not null"
        )
        .select("setting", "icd9", "bene_id", "dx_dt")
        .distinct()
        .groupBy("setting", F.year("dx_dt").alias("year"), "icd9")
        .agg(
            count_distinct("bene_id").alias("n_people"),
            count("*").alias("n_person_days"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("setting", "year", "place", "icd9", "n_people", "n_person_days")
    )


def _count_by_condition(mask_col: str, condition_names: Sequence[str]) -> Column:
    """Aggregate into ``counts``: each ``condition`` and the count ``n`` of masks containing it."""
    template = "('{name}' as condition, count_if({mask} & {bit} != 0) as n)"
    count_exprs = [
        template.format(name=name, mask=mask_col, bit=CONDITION_BITS[name])
        for name in condition_names
    ]
    return expr(f"array({', '.join(count_exprs)}) as counts")


def _get_person_year_demographics(beneficiaries: DataFrame) -> DataFrame:
    """Return one ``sex`` and ``age_band`` per person-year, excluding null person IDs."""
    age_band = (
        "case when age < 65 then '<65' when age < 75 then '65-74' when age < 85 then '75-84'"
        " when age >= 85 then '85+' else 'unknown' end as age_band"
    )
    return (
        beneficiaries.filter("bene_id is not null")
        .groupBy(*PERSON_YEAR)
        .agg(
            expr("coalesce(min(sex), 'unknown') as sex"),
            expr("year - year(min(birth_dt)) as age"),
        )
        .selectExpr(*PERSON_YEAR, "sex", age_band)
    )
