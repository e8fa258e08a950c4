"""Tests for exact and caliper matching invariants."""

from __future__ import annotations

import numpy as np
import pytest

from claimloom.operators.matching import SCORE_BIN_WIDTH, match_within_caliper
from claimloom.plans import cohorts, treatment
from claimloom.plans.sql import SqlStatements
from claimloom.sources.frames import create_constant_table
from tests.compare import rows


def assert_greedy(pairs, scores: dict, treated_ids: set, caliper: float) -> None:
    tolerance = 2 * SCORE_BIN_WIDTH
    assert sorted(treated_id for treated_id, *_ in pairs) == sorted(treated_ids)
    matched_controls = [control_id for _, control_id, _ in pairs if control_id]
    assert len(matched_controls) == len(set(matched_controls) - treated_ids)
    unmatched_scores = np.array(
        [scores[p] for p in set(scores) - treated_ids - set(matched_controls)]
    )
    for treated_id, control_id, distance in pairs:
        min_unmatched_distance = np.abs(unmatched_scores - scores[treated_id]).min(
            initial=np.inf
        )
        if control_id:
            assert distance == pytest.approx(
                abs(scores[treated_id] - scores[control_id]), abs=1e-9
            )
            assert distance <= min(
                max(caliper, SCORE_BIN_WIDTH), min_unmatched_distance + tolerance
            )
        else:
            assert distance is None and min_unmatched_distance > max(
                caliper - tolerance, 0
            )


@pytest.mark.parametrize(
    ("treated_share", "caliper"), [(0.2, 0.1), (0.7, 0.3), (0.5, 0), (1, 1)]
)
def test_caliper_matching_is_greedy_and_deterministic_with_tied_scores(
    spark, treated_share, caliper
):
    rng = np.random.default_rng(4)
    is_treated = rng.random(900) < treated_share
    scores = np.where(rng.random(900) < 1 / 3, 0.25, rng.normal(is_treated))
    records = list(zip(map(str, range(900)), is_treated.tolist(), scores.tolist()))
    people_df = create_constant_table(
        spark, records, "bene_id string, treated boolean, score double"
    )

    pairs = rows(
        match_within_caliper(people_df, caliper), "bene_id", "control_id", "distance"
    )

    assert_greedy(
        pairs, {p: s for p, _, s in records}, {p for p, t, _ in records if t}, caliper
    )
    repartitioned_pairs_df = match_within_caliper(people_df.repartition(5), caliper)
    assert rows(repartitioned_pairs_df, "bene_id", "control_id", "distance") == pairs


def test_caliper_is_enforced_for_extreme_scores(spark):
    scores = {"a": -45.0, "b": -90.0, "c": 700.0, "d": 700.05, "e": np.inf, "f": np.inf}
    records = [(bene_id, bene_id in "ace", score) for bene_id, score in scores.items()]
    people_df = create_constant_table(
        spark, records, "bene_id string, treated boolean, score double"
    )
    pairs = rows(match_within_caliper(people_df, 0.1), "bene_id", "control_id")
    assert pairs == [("a", None), ("c", "d"), ("e", None)]


def test_propensity_matched_pairs(spark, sample_dir):
    score_rows = rows(treatment.propensity_scores(spark, sample_dir))
    log_odds = {bene_id: np.log(p / (1 - p)) for bene_id, _, p, _ in score_rows}
    pairs_df = treatment.propensity_matched_pairs(spark, sample_dir)
    assert_greedy(
        rows(pairs_df, "treated_id", "control_id", "distance"),
        log_odds,
        {bene_id for bene_id, is_treated, *_ in score_rows if is_treated},
        caliper=0.2 * np.std(list(log_odds.values())),
    )
