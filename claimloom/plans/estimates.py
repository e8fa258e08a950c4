"""Single-pass approximate aggregation jobs with bounded error, for profiling and feasibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import sketches
from claimloom.operators.utilization import union_services
from claimloom.plans.inputs import open_staged


def approx_people_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct person count for each diagnosis category, per year and overall."""
    return sketches.estimate_people_per_category(open_staged(spark, data_dir).diagnoses)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of claim payments and drug costs per year."""
    amounts = union_services(open_staged(spark, data_dir)).selectExpr(
        "*", "year(service_dt) as year"
    )
    return sketches.estimate_amount_quantiles(
        amounts.filter("year is not null"), ["source", "year"]
    )


def approx_frequent_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drug codes that account for at least 0.5% of a year's fills."""
    return sketches.find_frequent_drugs(open_staged(spark, data_dir).fills)


def approx_condition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate union and intersection person counts for each pair of Charlson conditions."""
    return sketches.estimate_condition_overlap(open_staged(spark, data_dir).diagnoses)
