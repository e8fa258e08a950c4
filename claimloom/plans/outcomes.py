"""Jobs for outcome estimation, population weighting and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.rows import explode_values
from claimloom.models import prediction, raking
from claimloom.models.bootstrap import bootstrap_intervals
from claimloom.operators import epidemiology, survival
from claimloom.plans.inputs import open_staged, open_study
from claimloom.sources.scratch import materialize


def admission_survival_curves(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Estimate time to first admission for each comorbidity band and for all members."""
    people = open_study(spark, data_dir, design).people
    stratified_df = people.withColumn(
        "charlson_band", explode_values([col("charlson_band"), "all"])
    )
    return survival.estimate_survival_curves(stratified_df, ["charlson_band"])


def admission_rates_by_band(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compare admission rates across comorbidity bands and sexes, with expected counts."""
    people = open_study(spark, data_dir, design).people
    return survival.compute_admission_rates(people, ["charlson_band", "female"])


def standardized_mortality(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compare observed cohort deaths with those expected from population rates by sex and age."""
    study = open_study(spark, data_dir, design)
    population = study.staged.beneficiaries
    return epidemiology.compute_standardized_mortality(
        population, study.members, design.followup_days
    )


def bootstrap_outcome_intervals(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute bootstrap intervals for admission rate, proportion admitted and mean comorbidity."""
    return bootstrap_intervals(open_study(spark, data_dir, design).people)


def raked_enrollee_weights(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Compute raking weights that calibrate continuous enrollees to all older beneficiaries."""
    population = raking.older_population(
        open_staged(spark, data_dir).beneficiaries, design
    )
    return raking.rake(
        materialize(population, "older-population"), list(raking.ENROLLEE_TRAITS)
    )


def admission_risk_model(
    spark: SparkSession, data_dir: str, year: int = 2009
) -> DataFrame:
    """Predict each person's probability of a hospital admission next year."""
    staged = open_staged(spark, data_dir)
    # Duplicates barely affect the features, and deduplicating would shuffle every claim and fill.
    features = prediction.yearly_features(staged, drop_copies=False)
    return prediction.admission_risk(features, staged.inpatient, year)


def next_year_cost_model(
    spark: SparkSession, data_dir: str, year: int = 2009
) -> DataFrame:
    """Predict each person's total cost next year from this year's conditions and utilization."""
    features = prediction.yearly_features(open_staged(spark, data_dir))
    return prediction.next_year_cost(materialize(features, "yearly-features"), year)
