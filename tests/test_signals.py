"""Check the sign test and false discovery rates against exact reference calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimloom.functions.binomial import binomial_upper_tail
from claimloom.operators.signals import compute_q_values
from claimloom.sources.frames import create_constant_table
from tests.compare import rows


def test_sign_test_matches_exact_p_values_for_small_and_large_counts(spark):
    cases = [
        (successes, failures)
        for successes in range(25)
        for failures in range(25)
        if successes + failures
    ]
    cases += [(90, 0), (100, 300), (2000, 2000), (2000, 2100), (2300, 2000)]
    df = create_constant_table(spark, cases, "heads long, tails long")
    for successes, failures, p_value in rows(
        df.withColumn("chance", binomial_upper_tail("heads", "tails"))
    ):
        trials = successes + failures
        expected = (
            sum(math.comb(trials, k) for k in range(successes, trials + 1)) / 2**trials
        )
        assert p_value == pytest.approx(expected, rel=1e-10, abs=0)


def test_q_values_match_benjamini_hochberg_across_blocks_and_ties(spark):
    p_values = np.sort(np.random.default_rng(0).random(5000).round(3))
    df = create_constant_table(
        spark, enumerate(p_values.tolist()), "id long, p_value double"
    )
    expected = np.minimum.accumulate((p_values * 5000 / np.arange(1, 5001))[::-1])[::-1]
    assert [
        q_value for _, q_value in rows(compute_q_values(df, ["id"]))
    ] == pytest.approx(expected)
