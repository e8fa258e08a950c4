"""Run the cohort funnel for a table of study definitions in one batch.

Claims are scanned once regardless of the number of studies. Inputs are aggregated to one row per
person and year, or per person, condition and year, before being joined to the definitions.

Tables that scale with the population use sort-merge joins. Spark estimates their size from the
selected columns' share of the compressed files and would otherwise broadcast millions of rows.

``studies`` has ``study_id``, ``condition_name``, ``index_year``, ``min_age``, ``washout_days``,
``followup_days`` and ``needs_drug_cover``. ``events`` holds diagnoses as ``bene_id``,
``condition_name`` and ``dx_dt``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, count, expr, lag, lit, year

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.rows import explode_values
from claimloom.operators.codesets import (
    CodeSet,
    expand_code_ranges,
    match_code_prefixes,
)
from claimloom.operators.criteria import is_fully_covered
from claimloom.operators.events import get_first_event_after_index
from claimloom.operators.funnel import (
    STEPS,
    with_excluded_counts,
    evaluate_criteria,
    filter_eligible_rows,
)
from claimloom.operators.outcomes import time_to_event
from claimloom.operators.persons import PERSON_YEAR
from claimloom.operators.skew import join_lookup
from claimloom.sources.frames import create_constant_table, union_by_name
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.scratch import materialize

_MEMBER_KEY = ["study_id", "bene_id"]
_DIAGNOSIS_STEP = 5


def entry_events(
    diagnoses: DataFrame, ranges: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return the diagnoses within the code ranges of any study's condition."""
    study_ranges = ranges.join(studies, "condition_name", "left_semi")
    codes = CodeSet.from_table(expand_code_ranges(study_ranges))
    return match_code_prefixes(diagnoses, codes).select(
        "bene_id", "condition_name", "dx_dt"
    )


def compute_two_year_enrollment(beneficiaries: DataFrame) -> DataFrame:
    """Compute enrollment flags per person and year, covering that year and the previous one.

    ``medical_cover`` requires full Part A and B in both years; ``drug_cover`` also requires Part D.
    ``fee_for_service`` is defined as in ``criteria.compute_enrollment_status``.
    """
    yearly = (
        beneficiaries.filter("bene_id is not null")
        .groupBy(*PERSON_YEAR)
        .agg(
            bool_or(is_fully_covered("AB")).alias("medical"),
            bool_or(is_fully_covered("ABD")).alias("drug"),
            F.max("hmo_months").alias("hmo_months"),
        )
    )
    over_clause = "over (partition by bene_id order by year range between 1 preceding and current row)"
    return yearly.selectExpr(
        *PERSON_YEAR,
        f"count_if(medical) {over_clause} = 2 as medical_cover",
        f"count_if(drug) {over_clause} = 2 as drug_cover",
        f"count(*) {over_clause} = 2 and max(hmo_months) {over_clause} <=> 0 as fee_for_service",
    )


def attrition(
    beneficiaries: DataFrame, events: DataFrame, studies: DataFrame
) -> DataFrame:
    """Count summary rows per study and step as ``n_remaining`` and ``excluded``.

    Steps before the diagnosis step depend only on birth date and enrollment. They are counted from
    a histogram of those columns to avoid fanning out the full population for every study.
    """
    population = materialize(_with_enrollment(beneficiaries), "enrolled-rows")
    histogram = (
        population.groupBy(
            "year", "birth_dt", "medical_cover", "drug_cover", "fee_for_service"
        )
        .agg(count("*").alias("n"))
        .withColumns(
            dict.fromkeys(["death_dt", "index_dt", "prior_dt"], expr("date(null)"))
        )
    )
    population_flags = _evaluate_study_criteria(histogram, studies, ["year"])
    diagnosed_flags = _evaluate_diagnosed_rows(population, events, studies).withColumn(
        "n", lit(1)
    )
    passed_steps = [
        _explode_passed_steps(
            population_flags, [step for step in STEPS if step < _DIAGNOSIS_STEP]
        ),
        _explode_passed_steps(
            diagnosed_flags, [step for step in STEPS if step >= _DIAGNOSIS_STEP]
        ),
        studies.select(
            "study_id", explode_values(STEPS).alias("step"), lit(0).alias("n")
        ),
    ]
    counts = (
        union_by_name(passed_steps)
        .groupBy("study_id", "step")
        .agg(F.sum("n").alias("n_remaining"))
    )
    return with_excluded_counts(counts, ["study_id"])


def build_cohorts(
    beneficiaries: DataFrame,
    events: DataFrame,
    inpatient: DataFrame,
    studies: DataFrame,
) -> DataFrame:
    """Return one row per study and member with index date, first admission, death and follow-up."""
    members = (
        filter_eligible_rows(
            _evaluate_diagnosed_rows(_with_enrollment(beneficiaries), events, studies)
        )
        .groupBy(*_MEMBER_KEY, "index_dt", "followup_days")
        .agg(F.min("death_dt").alias("death_dt"))
    )
    members = materialize(members, "study-members").hint("merge")
    admissions = get_first_event_after_index(
        members, inpatient, "followup_days", keys=_MEMBER_KEY
    )
    return time_to_event(
        members.join(admissions, _MEMBER_KEY, "left"), "followup_days"
    ).select(*_MEMBER_KEY, "index_dt", "first_admit_dt", "death_dt", "days_followed")


def compute_design_sensitivity(
    beneficiaries: DataFrame,
    entry_days: DataFrame,
    inpatient: DataFrame,
    design: StudyDesign = DEPRESSION_STUDY,
    washouts: Sequence[int] = (0, 90, 180, 365),
    followups: Sequence[int] = (180, 365),
) -> DataFrame:
    """Compute cohort size and outcomes per combination of washout, follow-up and drug coverage."""
    fixed_params = (design.entry_label, design.index_year, design.min_age)
    param_grid = enumerate(product(washouts, followups, (True, False)))
    variants = create_constant_table(
        beneficiaries.sparkSession,
        [(study_id, *fixed_params, *params) for study_id, params in param_grid],
        SCHEMAS["study_definitions"],
    )
    events = entry_days.withColumn("condition_name", lit(design.entry_label))
    in_scope = beneficiaries.filter(
        f"year in ({design.index_year - 1}, {design.index_year})"
    )
    counts = (
        build_cohorts(in_scope, events, inpatient, variants)
        .join(broadcast(variants), "study_id")
        .groupBy("study_id")
        .agg(
            expr("count(*) as n_people"),
            expr("count(first_admit_dt) as n_hospitalized"),
            expr("count_if(datediff(death_dt, index_dt) <= followup_days) as n_died"),
        )
    )
    labels = variants.select(
        "study_id", "washout_days", "followup_days", "needs_drug_cover"
    )
    return labels.join(broadcast(counts), "study_id", "left").drop("study_id").fillna(0)


def _with_enrollment(beneficiaries: DataFrame) -> DataFrame:
    population = beneficiaries.select(*PERSON_YEAR, "birth_dt", "death_dt")
    return join_lookup(
        population,
        compute_two_year_enrollment(beneficiaries).hint("merge"),
        PERSON_YEAR,
        "left",
    )


def _evaluate_diagnosed_rows(
    population: DataFrame, events: DataFrame, studies: DataFrame
) -> DataFrame:
    """Evaluate each study's criteria for people diagnosed with its condition in its index year."""
    window = Window.partitionBy("bene_id", "condition_name").orderBy("year")
    index_events = (
        events.filter("bene_id is not null and dx_dt is not null")
        .groupBy("bene_id", "condition_name", year("dx_dt").alias("year"))
        .agg(F.min("dx_dt").alias("index_dt"), F.max("dx_dt").alias("last_dt"))
        .withColumn("prior_dt", lag("last_dt").over(window))
    )
    diagnosed = join_lookup(population, index_events.hint("merge"), PERSON_YEAR)
    return _evaluate_study_criteria(diagnosed, studies, ["condition_name", "year"])


def _evaluate_study_criteria(
    df: DataFrame, studies: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    joined = join_lookup(df, studies.withColumnRenamed("index_year", "year"), join_keys)
    with_enrollment = joined.selectExpr(
        "*", "if(needs_drug_cover, drug_cover, medical_cover) as enrolled"
    )
    return evaluate_criteria(with_enrollment, "year", "min_age", "washout_days")


def _explode_passed_steps(flags: DataFrame, steps: Sequence[int]) -> DataFrame:
    return (
        flags.withColumn("step", explode_values(steps))
        .filter("first_failed_step is null or step < first_failed_step")
        .select("study_id", "step", "n")
    )
