"""Test propensity, hazard and marginal structural models against reference fits and simulations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from claimloom.models import high_dimensional, marginal_structural
from claimloom.models.logistic import fit_logistic
from claimloom.operators.covariates import COVARIATES
from claimloom.plans import treatment
from claimloom.plans.sql import SqlStatements
from claimloom.sources.scratch import materialize
from tests.compare import rows, run_sql


@pytest.fixture(scope="module", params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def members(data_dir) -> pd.DataFrame:
    table = run_sql(data_dir, SqlStatements()["treatment_covariates"])
    return table.to_pandas().sort_values("bene_id", ignore_index=True)


@pytest.fixture(scope="module")
def weights(members) -> dict[str, np.ndarray]:
    """Return unit weights and stabilized IPT weights from a gradient descent ridge logistic fit."""
    x = np.column_stack([np.ones(len(members)), features(members)])
    y, beta = members.treated.to_numpy(), np.zeros(7)
    for _ in range(50_000):
        beta -= (
            (x.T @ (sigmoid(x @ beta) - y) + beta * (np.arange(7) > 0))
            * 2
            / (x**2).sum()
        )
    p = sigmoid(x @ beta)
    stabilized = np.where(y, y.mean() / p, (1 - y.mean()) / (1 - p))
    return {"crude": np.ones(len(y)), "weighted": stabilized}


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def features(people: pd.DataFrame) -> np.ndarray:
    unscaled = people[["female", "charlson_index", "prior_admission"]].to_numpy(float)
    log_counts = np.log1p(people[["visit_days", "n_drugs"]].to_numpy(float))
    return np.column_stack([(people.age_at_index - 75) / 10, unscaled, log_counts])


def to_spark(spark, pandas_df: pd.DataFrame):
    table = pa.Table.from_pandas(pandas_df, preserve_index=False)
    return materialize(spark.createDataFrame(table), "people")


def test_logistic_fit_converges_with_separation_and_outlier(spark):
    df = spark.range(200).selectExpr(
        "if(id = 199, 1e4, id - 100) as x", "id >= 100 as y"
    )
    model = fit_logistic(df, ["x"], "y")
    x, y, p = np.array(rows(df.select("*", model.probability().alias("p")))).T
    assert [(p - y).sum(), (p - y) @ x + model.coefficients[1]] == pytest.approx(
        [0, 0], abs=1e-9
    )


def test_high_dimensional_adjustment_removes_confounding_via_proxy_codes(spark):
    """Simulate a null treatment effect where frailty drives treatment, admission and eight codes."""
    rng, n = np.random.default_rng(1), 8000
    frail = rng.random(n) < 0.4
    people = pd.DataFrame(
        {
            "bene_id": np.arange(n).astype(str),
            "treated": rng.random(n) < np.where(frail, 0.7, 0.25),
            "admitted": rng.random(n) < np.where(frail, 0.5, 0.1),
            **dict.fromkeys(COVARIATES, 1),
        }
    )
    people["days_followed"] = np.where(people.admitted, rng.integers(31, 366, n), 365)
    code_probabilities = {f"frail_{k}": np.where(frail, 0.75, 0.1) for k in range(8)}
    code_probabilities |= {f"noise_{k}": 0.15 for k in range(30)}
    codes = pd.concat(
        people[rng.random(n) < probability].assign(
            source="outpatient", code=code, n_days=1
        )
        for code, probability in code_probabilities.items()
    )
    members_df = to_spark(spark, people)
    codes_df = to_spark(spark, codes)

    selected_codes = rows(
        high_dimensional.select_covariates(codes_df, members_df, n_covariates=8), "code"
    )
    result = high_dimensional.estimate_effect(
        members_df, codes_df, n_covariates=20
    ).toPandas()

    crude, investigator, full = result.sort_values("n_covariates").itertuples()
    assert selected_codes == [(f"frail_{k}",) for k in range(8)]
    assert min(crude.ci_low, investigator.ci_low) > 1.6
    assert full.n_covariates == 26 and 0.85 < full.ci_low < 1 < full.ci_high < 1.2
    assert full.max_code_smd < 0.05 < 0.5 < crude.max_code_smd


def test_selects_rare_confounder_among_many_common_codes(spark):
    members = spark.range(2000).selectExpr(
        "string(id) as bene_id",
        "id < 80 as frail",
        "frail or id % 4 = 0 as treated",
        "frail or id % 7 = 0 as admitted",
    )
    codes = (
        members.selectExpr("*", "explode(sequence(0, 400)) as n")
        .where("if(n = 0, frail, pmod(hash(bene_id, n), 5) = 0)")
        .selectExpr("*", "'outpatient' as source", "string(n) as code", "1 as n_days")
    )
    assert rows(high_dimensional.select_covariates(codes, members, 1), "code") == [
        ("0",)
    ]


def test_recurring_codes_yield_up_to_three_covariates(spark):
    codes = spark.range(1, 10).selectExpr(
        "'drug' as source", "'x' as code", "id as n_days"
    )
    candidates = high_dimensional.candidate_covariates(codes)
    assert rows(candidates, "min_days") == [(1,), (5,), (7,)]


def simulate_person_months(n: int, fixed_treatment: bool | None = None) -> pd.DataFrame:
    """Simulate person-months with time-varying confounding.

    Illness makes treatment, censoring and admission more likely; treatment makes illness and
    admission less likely. Setting ``fixed_treatment`` simulates one trial arm with no censoring.
    """
    rng, months = np.random.default_rng(2), []
    treated = np.zeros(n, bool)
    at_risk = np.ones(n, bool)
    for month in range(1, 5):
        ill = rng.random(n) < np.where(treated, 0.25, 0.45)
        treated = rng.random(n) < sigmoid(-1.5 + 1.5 * ill + 2 * treated)
        censored = rng.random(n) < sigmoid(-3.5 + 1.5 * ill)
        if fixed_treatment is not None:
            treated = np.full(n, fixed_treatment)
            censored = np.zeros(n, bool)
        admitted = ~censored & (
            rng.random(n) < sigmoid(-3.5 + 2.2 * ill - 0.4 * treated)
        )
        state = {"treated": treated, "admitted": admitted, "censored": censored}
        covariates = {
            "charlson_index": 3 * ill,
            "visit_days": 0,
            "age_at_index": 75,
            "female": True,
        }
        population = pd.DataFrame(
            {"bene_id": range(n), "month": month, **state, **covariates}
        )
        months.append(population[at_risk])
        at_risk = at_risk & ~admitted & ~censored
    return pd.concat(months)


def test_marginal_structural_model_recovers_simulated_trial_risks(spark):
    n = 400_000
    risk_sustained, risk_never = (
        simulate_person_months(n, arm).admitted.sum() / n for arm in (True, False)
    )
    observed = simulate_person_months(40_000)
    crude_rates = observed.groupby("treated").admitted.mean()

    result = marginal_structural.estimate_sustained_effect(
        to_spark(spark, observed), days=120
    )

    last_month = result.where("month = 4").first()
    assert (
        crude_rates[True] / crude_rates[False]
        > 0.95
        > 0.65
        > risk_sustained / risk_never
    )
    assert (last_month.risk_sustained, last_month.risk_never) == pytest.approx(
        (risk_sustained, risk_never), abs=0.025
    )
    assert last_month.ci_low < last_month.hazard_ratio < last_month.ci_high < 0.75
    assert last_month.mean_weight == pytest.approx(1, abs=0.05)


def test_models_return_null_estimates_for_empty_cohort(spark, empty_dir):
    models = treatment.high_dimensional_propensity(spark, empty_dir)
    assert rows(models, "risk_ratio") == [(None,)] * 3
    months = treatment.time_varying_treatment_effect(spark, empty_dir)
    assert rows(months, "n_people", "hazard_ratio") == [(0, None)] * 13
