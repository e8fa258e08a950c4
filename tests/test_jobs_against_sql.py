"""Parity tests between Spark jobs and their reference SQL queries."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from claimloom.__main__ import main
from claimloom.plans.catalog import get_folder_jobs
from claimloom.plans.sql import SqlStatements
from tests.compare import assert_tables_equal, rows, run_sql

STATEMENTS = SqlStatements()
JOBS = {name: job for name, job in get_folder_jobs().items() if name in STATEMENTS}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the physical plan of every write, since a job's result may only scan stored output."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def compare(spark, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert_scalable(result_df)
    assert expected.num_rows > 0
    assert_tables_equal(result_df, expected)


def compare_selected(request, spark, data_dir: str) -> dict[str, Future]:
    """Run comparisons for all tests using the requesting fixture, concurrently to save time."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, spark, data_dir, name) for name in job_names}


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample_dir):
    return compare_selected(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy_rows(request, spark, messy_dir):
    """Run comparisons on messy data with size-based broadcasts disabled to test large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("claimloom.study.BROADCASTABLE_BYTES", 0)
        patch.setattr("claimloom.operators.rules.BROADCASTABLE_BYTES", 0)
        return compare_selected(request, session, messy_dir)


def test_discovers_jobs_with_reference_sql():
    assert {
        "study_cohort",
        "quality_report",
        "drug_eras",
        "stream_new_diagnoses",
    } <= set(JOBS)
