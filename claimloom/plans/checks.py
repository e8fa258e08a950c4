"""Standalone jobs for each check in the data quality report.

After a data supplier fixes an issue, a single check can verify the fix while reading only the
columns it needs. Each job returns ``check_name``, ``n_flagged`` and ``n_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.quality import STANDARD_CHECKS, quality_counts
from claimloom.plans.inputs import open_staged


def dq_bene_duplicate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate summary rows beyond the first for each beneficiary and year."""
    return _run_check(spark, data_dir, rule_no=1)


def dq_bene_missing_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows with a missing or unparseable birth date."""
    return _run_check(spark, data_dir, rule_no=2)


def dq_bene_implausible_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows with an age outside 0 to 110."""
    return _run_check(spark, data_dir, rule_no=3)


def dq_bene_coverage_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows with Part A or Part D months outside 0 to 12."""
    return _run_check(spark, data_dir, rule_no=4)


def dq_bene_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows for years after the beneficiary's death."""
    return _run_check(spark, data_dir, rule_no=5)


def dq_inpatient_duplicate_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate inpatient rows beyond the first for each claim and segment."""
    return _run_check(spark, data_dir, rule_no=6)


def dq_inpatient_missing_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inpatient claims with a missing or unparseable start date."""
    return _run_check(spark, data_dir, rule_no=7)


def dq_inpatient_end_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inpatient claims that end before they start."""
    return _run_check(spark, data_dir, rule_no=8)


def dq_inpatient_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inpatient claims that start after the beneficiary's death."""
    return _run_check(spark, data_dir, rule_no=9)


def dq_inpatient_orphan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inpatient claims with no matching beneficiary summary."""
    return _run_check(spark, data_dir, rule_no=10)


def dq_inpatient_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inpatient claims in a year without Part A coverage."""
    return _run_check(spark, data_dir, rule_no=11)


def dq_outpatient_missing_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outpatient claims with a missing or unparseable start date."""
    return _run_check(spark, data_dir, rule_no=12)


def dq_outpatient_end_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outpatient claims that end before they start."""
    return _run_check(spark, data_dir, rule_no=13)


def dq_fill_missing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fills with a missing or unparseable date."""
    return _run_check(spark, data_dir, rule_no=14)


def dq_fill_days_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fills whose days supply is missing or outside 1 to 365."""
    return _run_check(spark, data_dir, rule_no=15)


def dq_fill_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fills dated after the beneficiary's death."""
    return _run_check(spark, data_dir, rule_no=16)


def dq_fill_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fills in a year without Part D coverage."""
    return _run_check(spark, data_dir, rule_no=17)


def _run_check(spark: SparkSession, data_dir: str, rule_no: int) -> DataFrame:
    checks = [check for check in STANDARD_CHECKS if check.number == rule_no]
    return quality_counts(open_staged(spark, data_dir), checks).drop("rule_no")
