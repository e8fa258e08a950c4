"""Tests for raking, clustering, frequent itemsets and next-year predictions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from claimloom.models.itemsets import find_frequent_itemsets
from claimloom.models.raking import rake
from claimloom.plans import conditions, outcomes
from claimloom.plans.sql import SqlStatements
from claimloom.sources.frames import create_constant_table
from tests.builders import claim, fill, make_summary_rows, write_folder
from tests.compare import assert_tables_equal, rows, run_sql
from tests.messy import generate_messy_tables


def query_to_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    return run_sql(data_dir, SqlStatements()[query_name]).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def test_raking_ignores_level_without_members(spark):
    records = [("a", True), ("a", False), ("b", False)]
    population_df = create_constant_table(
        spark, records, "trait string, member boolean"
    )
    assert rows(rake(population_df, ["trait"])) == [("a", 2)]


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path, empty_dir):
    codes = {"A": "4280", "B": "428", "C": "40403", "D": "1"}
    data_dir = write_folder(
        tmp_path, outpatient_claims=[claim(p, 0, c) for p, c in codes.items()]
    )
    a, b, c = rows(conditions.comorbidity_clusters(spark, data_dir))
    assert a[1:] == b[1:] and {a[2], c[2]} == {0, 1} and c[1::2] == (2, 0)
    assert conditions.comorbidity_clusters(spark, empty_dir).isEmpty()


def test_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("claimloom.models.multimorbidity._MAX_SWEEPS", 1)
    with pytest.raises(ArithmeticError, match="no convergence"):
        conditions.comorbidity_clusters(spark, sample_dir)


def test_frequent_itemsets_match_brute_force_enumeration(spark):
    rng = Random(5)
    baskets = [sorted(rng.sample("abcdefg😀", rng.randint(1, 7))) for _ in range(150)]
    records = [
        (n, item) for n, items in enumerate([*baskets, ["rare"]]) for item in items
    ]
    items_df = create_constant_table(spark, records, "owner int, item string")
    support = Counter(
        s for items in baskets for k in range(1, 8) for s in combinations(items, k)
    )
    expected = sorted((list(items), n) for items, n in support.items() if n >= 12)
    assert max(len(items) for items, _ in expected) >= 5
    assert rows(find_frequent_itemsets(items_df, 12)) == expected


def test_risk_model_predicts_base_rate_for_identical_features(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        summaries=[
            row for bene_id in "ABCD" for row in make_summary_rows(bene_id, born=None)
        ],
        inpatient_claims=[claim("A", 0)],
    )
    risks = rows(outcomes.admission_risk_model(spark, data_dir), "risk")
    assert risks == [(pytest.approx(0.25),)] * 4


def test_predictions_have_no_leakage_from_target_year(spark, messy_dir, tmp_path):
    write_folder(tmp_path, **generate_messy_tables(seed=7))
    bene_ids = [f"P{n:03}" for n in range(60)]
    augmented_dir = write_folder(
        tmp_path,
        part=1,
        inpatient_claims=[
            claim(p, "20100101", "1970", clm_pmt_amt="9e4") for p in bene_ids
        ],
        drug_events=[
            fill(bene_id, "20100101", tot_rx_cst_amt="500") for bene_id in bene_ids
        ],
    )
    for job, column in {
        outcomes.admission_risk_model: "risk",
        outcomes.next_year_cost_model: "predicted_amount",
    }.items():
        before, after = (
            job(spark, data_dir).select("bene_id", column).toArrow()
            for data_dir in (messy_dir, augmented_dir)
        )
        assert before[column].null_count == 0
        assert_tables_equal(after, before)
