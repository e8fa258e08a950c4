"""Test the self-controlled case series against daily reference counts and simulated data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from claimloom.models.self_controlled import PERIODS, fit_case_series
from claimloom.plans.drugs import self_controlled_case_series
from claimloom.plans.sql import SqlStatements
from tests.compare import rows, run_sql


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_fitted_rates_reproduce_reference_event_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_counts = run_sql(
        data_dir, SqlStatements()["self_controlled_days"]
    ).to_pandas()
    people = reference_counts.pivot(index="bene_id", columns="period").fillna(0)
    exposed_days = people.days.early_use + people.days.later_use
    cases = people[(exposed_days > 0) & (people.events.sum(axis=1) > 0)]
    days, events = (
        cases[measure][list(PERIODS)].to_numpy() for measure in ("days", "events")
    )

    result = self_controlled_case_series(spark, data_dir).toPandas()

    assert result.n_people.tolist() == (days > 0).sum(axis=0).tolist()
    assert result.n_days.tolist() == days.sum(axis=0).tolist()
    assert result.n_events.tolist() == events.sum(axis=0).tolist()
    intensity = days * result.rate_ratio.to_numpy()
    expected = events.sum(axis=1) @ (intensity / intensity.sum(axis=1, keepdims=True))
    assert expected == pytest.approx(events.sum(axis=0), abs=0.02)


def test_time_invariant_frailty_does_not_bias_rate_ratios(spark):
    """Simulate frail patients with longer drug exposure and ten times the admission rate."""
    rng = np.random.default_rng(3)
    true_ratios = [1, 3, 2, 1]
    frail = rng.random(30_000) < 0.3
    days = np.where(frail[:, None], [200, 30, 30, 700], [880, 30, 30, 20])
    events = rng.poisson(days * true_ratios * np.where(frail, 1e-2, 1e-3)[:, None])
    columns = {
        f"{measure}_{period}": values[:, i]
        for measure, values in {"days": days, "events": events}.items()
        for i, period in enumerate(PERIODS)
    }
    result = fit_case_series(spark.createDataFrame(pa.table(columns))).toPandas()
    assert result.rate_ratio.tolist() == pytest.approx(true_ratios, rel=0.04)


def test_estimates_are_null_without_cases(spark, empty_dir):
    result = self_controlled_case_series(spark, empty_dir)
    assert [row[1:] for row in rows(result)] == [(0, 0, 0, None, None, None)] * 4
