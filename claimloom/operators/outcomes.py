"""Age, outcomes and follow-up time of cohort members, and the analysis tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor

from claimloom.functions.charlson import score_band
from claimloom.functions.dates import years_between
from claimloom.operators.persons import get_earliest_death
from claimloom.operators.skew import explode_range, join_lookup


def age_at_index(population: DataFrame) -> DataFrame:
    """Add ``age_at_index``: whole years of 365.25 days from ``birth_dt`` to ``index_dt``."""
    age = floor(years_between("birth_dt", "index_dt")).cast("int")
    return population.withColumn("age_at_index", age)


def with_outcome_flags(population: DataFrame, days: int = 365) -> DataFrame:
    """Add non-null flags for whether ``first_admit_dt`` and ``death_dt`` fall within follow-up."""
    return population.selectExpr(
        "*",
        f"coalesce(datediff(first_admit_dt, index_dt) <= {days}, false) as hospitalized_1y",
        f"coalesce(datediff(death_dt, index_dt) <= {days}, false) as died_1y",
    )


def time_to_event(population: DataFrame, days: int | str = 365) -> DataFrame:
    """Add ``days_followed``: days to the earliest of admission, death and end of follow-up."""
    days_to_event = "datediff(least(first_admit_dt, death_dt), index_dt)"
    return population.selectExpr(
        "*", f"least({days_to_event}, {days}) as days_followed"
    )


def with_follow_up_outcomes(
    entries: DataFrame, person_attrs: DataFrame, days: int = 365
) -> DataFrame:
    """Join entries to ``person_attrs``, which includes ``first_admit_dt``, and add age and outcomes."""
    joined = join_lookup(entries, person_attrs, "bene_id", "left")
    return time_to_event(with_outcome_flags(age_at_index(joined), days), days)


def assemble_cohort(
    entries: DataFrame,
    scores: DataFrame,
    admissions: DataFrame,
    beneficiaries: DataFrame,
    year: int = 2009,
    days: int = 365,
) -> DataFrame:
    """Build a study's analysis table: demographics, score, summary flag and outcomes.

    The quality rules report duplicate summary rows but never remove them, so each entry joins to
    all of that person's index-year rows. An entry's identical matches are collapsed into one row
    with a ``copies`` count, which ``expand_cohort`` explodes. Use ``build_person_level_cohort`` for
    one row per person.
    """
    summary_flag = f"cms_depression_flag_{year}"
    members = entries.select("bene_id", "index_dt").distinct()
    flags = (
        join_lookup(
            beneficiaries.filter(f"year = {year}"), members, "bene_id", "left_semi"
        )
        .groupBy("bene_id", col("cc_depression").alias(summary_flag))
        .agg(count("*").alias("copies"))
    )
    person_attrs = flags.join(scores, "bene_id", "left").join(
        admissions, "bene_id", "left"
    )
    return with_follow_up_outcomes(entries, person_attrs, days).selectExpr(
        "bene_id",
        "index_dt",
        "sex",
        "race_cd",
        "age_at_index",
        "coalesce(charlson_index, 0) as charlson_index",
        summary_flag,
        "hospitalized_1y",
        "died_1y",
        "bigint(days_followed) as days_followed",
        "copies",
    )


def expand_cohort(cohort: DataFrame) -> DataFrame:
    """Explode rows by ``copies``, repartitioning first as a person's k entries yield k * k rows."""
    return explode_range(cohort, "copies", "_copy", spread=True).drop("copies", "_copy")


def build_person_level_cohort(
    entries: DataFrame,
    scores: DataFrame,
    admissions: DataFrame,
    beneficiaries: DataFrame,
    days: int = 365,
) -> DataFrame:
    """Return one row per member with the follow-up ``outcome``, using death dates from all years."""
    members = entries.groupBy("bene_id").agg(
        F.min("index_dt").alias("index_dt"),
        F.min("birth_dt").alias("birth_dt"),
        expr("bool_or(sex <=> 'F') as female"),
    )
    outcome = expr(
        "case days_followed when datediff(first_admit_dt, index_dt) then 'admitted'"
        " when datediff(death_dt, index_dt) then 'died' else 'censored' end"
    )
    return (
        members.join(get_earliest_death(beneficiaries), "bene_id", "left")
        .filter("death_dt is null or death_dt >= index_dt")
        .join(scores, "bene_id", "left")
        .join(admissions, "bene_id", "left")
        .fillna(0, "charlson_index")
        .transform(age_at_index)
        .transform(time_to_event, days)
        .select(
            "bene_id",
            "index_dt",
            "age_at_index",
            "female",
            "charlson_index",
            score_band("charlson_index").alias("charlson_band"),
            "death_dt",
            "first_admit_dt",
            "days_followed",
            outcome.alias("outcome"),
        )
    )
