"""Tests that population-wide jobs never broadcast person-level tables, regardless of file size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from claimloom.plans import cohorts, conditions


def get_broadcast_join_keys(spark, job, data_dir: str) -> set[str]:
    """Return the first key of each broadcast hash join planned for a job's result or writes."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def init_with_capture(writer: DataFrameWriter, df: DataFrame) -> None:
        captured_dfs.append(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_capture)
        captured_dfs.append(job(spark, data_dir))
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    )
    return set(re.findall(r"BroadcastHashJoin \[(\w+)#", plans))


def test_cohorts_broadcast_only_definitions_and_codes(spark, messy_dir):
    join_keys = get_broadcast_join_keys(spark, cohorts.multi_study_cohorts, messy_dir)
    assert join_keys == {"condition_name", "_stem"}


def test_attrition_broadcasts_only_definitions_and_codes(spark, messy_dir):
    join_keys = get_broadcast_join_keys(spark, cohorts.multi_study_attrition, messy_dir)
    assert join_keys == {"condition_name", "year", "_stem"}


def test_incidence_does_not_broadcast_enrollment(spark, messy_dir):
    assert "bene_id" not in get_broadcast_join_keys(
        spark, conditions.monthly_incidence, messy_dir
    )
