"""Test jobs that fit Spark ML models in a SparkSession already used by other jobs."""

from __future__ import annotations

import pytest

from claimloom.plans import outcomes, treatment
from claimloom.sources.scratch import materialize_with_count

MODEL_JOBS = (
    treatment.high_dimensional_propensity,
    outcomes.admission_risk_model,
    outcomes.next_year_cost_model,
)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_model_jobs_run_after_observation_in_same_session(spark, sample_dir, job):
    assert materialize_with_count(spark.range(3), "observed")[1] == 3
    assert job(spark, sample_dir).collect()
