"""Identify conditions from diagnosis codes and compute comorbidity scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    unix_date,
    year,
)

from claimloom.functions.charlson import charlson_score, count_scored_conditions
from claimloom.operators.codesets import (
    CodeSet,
    condition_code_set,
    expand_code_ranges,
    match_code_prefixes,
)
from claimloom.operators.events import get_lookback_events
from claimloom.operators.persons import PERSON_YEAR, person_years
from claimloom.operators.skew import join_lookup
from claimloom.sources.frames import union_by_name


def baseline_conditions(
    members: DataFrame,
    diagnoses: DataFrame,
    code_set: CodeSet,
    lookback_days: int = 365,
) -> DataFrame:
    """Return each member's distinct ``condition`` and ``weight`` pairs in the baseline period.

    Codes are matched first, so that only diagnoses of a listed condition are shuffled.
    """
    matched = match_code_prefixes(diagnoses, code_set)
    matched = matched.select("bene_id", "dx_dt", "condition", "weight")
    baseline_events = get_lookback_events(members, matched, lookback_days)
    return baseline_events.select("bene_id", "condition", "weight").distinct()


def flag_superseded_conditions(
    conditions: DataFrame, hierarchy: DataFrame, keys: Sequence[str] = ("bene_id",)
) -> DataFrame:
    """Add a ``replaced`` flag, true if a severe form of the condition exists for the same keys.

    ``conditions`` has one row per key and condition, so a window partition is no larger than the
    code set.
    """
    severe_forms = hierarchy.groupBy(col("milder").alias("condition")).agg(
        collect_set("severe").alias("_severe")
    )
    group_conditions = collect_set("condition").over(Window.partitionBy(*keys))
    is_superseded = coalesce(arrays_overlap(group_conditions, "_severe"), lit(False))
    joined = join_lookup(conditions, severe_forms, "condition", "left")
    return joined.select(*conditions.columns, is_superseded.alias("replaced"))


def apply_hierarchy(
    conditions: DataFrame, hierarchy: DataFrame, keys: Sequence[str] = ("bene_id",)
) -> DataFrame:
    """Drop each milder condition whose severe form is also present."""
    return (
        flag_superseded_conditions(conditions, hierarchy, keys)
        .filter("not replaced")
        .drop("replaced")
    )


def charlson_index(conditions: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute ``charlson_index`` and ``n_conditions`` for each person with any condition."""
    return (
        apply_hierarchy(conditions, hierarchy)
        .groupBy("bene_id")
        .agg(F.sum("weight").alias("charlson_index"), count("*").alias("n_conditions"))
    )


def match_condition_events(
    diagnoses: DataFrame, with_depression: bool = False
) -> DataFrame:
    """Return ``bene_id``, ``dx_dt`` and condition ``bit`` for each match of a dated diagnosis."""
    code_set = condition_code_set(diagnoses.sparkSession, with_depression)
    valid_diagnoses = diagnoses.filter("bene_id is not null and dx_dt is not null")
    return match_code_prefixes(valid_diagnoses, code_set).select(
        "bene_id", "dx_dt", "bit"
    )


def build_yearly_condition_masks(
    diagnoses: DataFrame, with_depression: bool = False
) -> DataFrame:
    """Build the ``conditions`` bitmask for each person and calendar year with any condition."""
    return (
        match_condition_events(diagnoses, with_depression)
        .groupBy("bene_id", year("dx_dt").alias("year"))
        .agg(bit_or("bit").alias("conditions"))
    )


def with_charlson_scores(df: DataFrame) -> DataFrame:
    """Replace the ``conditions`` bitmask with ``charlson_index`` and ``n_conditions``."""
    scores = {
        "charlson_index": charlson_score("conditions"),
        "n_conditions": count_scored_conditions("conditions"),
    }
    return df.withColumns(scores).drop("conditions")


def compute_baseline_scores(
    members: DataFrame, diagnoses: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute baseline Charlson scores in one shuffle, without building ``baseline_conditions``."""
    baseline_events = get_lookback_events(
        members, match_condition_events(diagnoses), lookback_days
    )
    return with_charlson_scores(
        baseline_events.groupBy("bene_id").agg(bit_or("bit").alias("conditions"))
    )


def compute_yearly_scores(beneficiaries: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute the Charlson score for every person-year on file from that year's diagnoses."""
    condition_masks = build_yearly_condition_masks(diagnoses)
    return with_charlson_scores(
        person_years(beneficiaries).join(condition_masks, PERSON_YEAR, "left")
    )


def compute_scores_as_of(
    anchors: DataFrame,
    diagnoses: DataFrame,
    date_col: str = "from_dt",
    lookback_days: int = 365,
) -> DataFrame:
    """Compute the point-in-time Charlson score for each distinct person and ``date_col`` value.

    Joining anchors to diagnoses would create a Cartesian product per person. Instead, both are
    unioned into a timeline with one row per person and day, and a sliding window aggregates the
    preceding ``lookback_days`` days.
    """
    valid_anchors = anchors.filter(f"bene_id is not null and {date_col} is not null")
    timeline = union_by_name(
        [
            valid_anchors.selectExpr("bene_id", date_col, "true as wanted"),
            match_condition_events(diagnoses).withColumnRenamed("dx_dt", date_col),
        ]
    )
    lookback_window = (
        Window.partitionBy("bene_id")
        .orderBy(unix_date(date_col))
        .rangeBetween(-lookback_days, -1)
    )
    return with_charlson_scores(
        timeline.groupBy("bene_id", date_col)
        .agg(bit_or("bit").alias("bits"), bool_or("wanted").alias("wanted"))
        .withColumn("conditions", bit_or("bits").over(lookback_window))
        .filter("wanted")
        .select("bene_id", date_col, "conditions")
    )


def compute_custom_index_scores(
    diagnoses: DataFrame, ranges: DataFrame, weights: DataFrame
) -> DataFrame:
    """Score each person-year with an index defined by code ranges, weights and severe forms.

    ``n_found`` counts the year's conditions; ``n_counted`` and ``score`` exclude those directly
    superseded by a severe form found that year.
    """
    weighted_prefixes = (
        expand_code_ranges(ranges)
        .join(weights, "condition_name")
        .selectExpr("condition_name as condition", "weight", "prefix")
    )
    valid_diagnoses = diagnoses.filter("bene_id is not null and dx_dt is not null")
    yearly_conditions = (
        match_code_prefixes(valid_diagnoses, CodeSet.from_table(weighted_prefixes))
        .selectExpr("bene_id", "year(dx_dt) as year", "condition", "weight")
        .distinct()
    )
    hierarchy = weights.selectExpr("condition_name as milder", "severe_form as severe")
    return (
        flag_superseded_conditions(yearly_conditions, hierarchy, PERSON_YEAR)
        .groupBy(*PERSON_YEAR)
        .agg(
            expr("count(*) as n_found"),
            expr("count_if(not replaced) as n_counted"),
            expr("sum(if(replaced, 0, weight)) as score"),
        )
    )
