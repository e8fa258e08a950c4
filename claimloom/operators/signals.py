"""Screen all drugs against all diagnosis categories for adverse event signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
)

from claimloom.functions.binomial import binomial_upper_tail
from claimloom.functions.codes import code_category
from claimloom.operators.skew import join_lookup, rank_in_groups
from claimloom.sources.scratch import materialize

MIN_P_VALUE = 1e-30

_PAIR_KEY = ["ingredient", "category"]
_RANKS_PER_BLOCK = 1024


def screen_drug_outcomes(
    fills: DataFrame,
    diagnoses: DataFrame,
    spans: DataFrame,
    days: int = 180,
    min_cases: int = 10,
) -> DataFrame:
    """Count people diagnosed only before or only after drug initiation, by ingredient and category.

    Each person is their own control and must be enrolled for ``days`` days before and after their
    first fill. ``p_value`` comes from a one-sided sign test. Pairs with at least ``min_cases`` such
    people also get a ``q_value``, the false discovery rate at which they would be reported.
    """
    first_fills = (
        fills.groupBy("bene_id", "ingredient")
        .agg(F.min("start_dt").alias("first_dt"))
        .join(spans, "bene_id")
        .filter(f"first_dt between start_dt + {days} and end_dt - {days}")
    )
    first_fills = materialize(
        first_fills.select("bene_id", "ingredient", "first_dt"), "drug-starts"
    )
    # Sets of distinct dates stay small, and avoid join fan-out between claims and first fills.
    diagnosis_dates = (
        diagnoses.filter("bene_id is not null and dx_dt is not null")
        .groupBy("bene_id", code_category("icd9").alias("category"))
        .agg(collect_set("dx_dt").alias("days"))
    )
    in_window = "exists(days, day -> datediff(day, first_dt) between {} and {})"
    case_counts = (
        join_lookup(diagnosis_dates, first_fills, "bene_id")
        .selectExpr(
            *_PAIR_KEY,
            f"{in_window.format(-days, -1)} as early",
            f"{in_window.format(1, days)} as late",
        )
        .filter("early != late")
        .groupBy(*_PAIR_KEY)
        .agg(count_if("early").alias("n_before"), count_if("late").alias("n_after"))
    )
    user_counts = first_fills.groupBy("ingredient").agg(count("*").alias("n_starts"))
    p_value = greatest(binomial_upper_tail("n_after", "n_before"), lit(MIN_P_VALUE))
    tests = join_lookup(case_counts, user_counts, "ingredient").select(
        *_PAIR_KEY, "n_starts", "n_before", "n_after", p_value.alias("p_value")
    )
    tests = materialize(tests, "sign-tests")
    q_values = compute_q_values(
        tests.filter(f"n_before + n_after >= {min_cases}"), _PAIR_KEY
    )
    return tests.join(q_values, _PAIR_KEY, "left")


def compute_q_values(tests: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the Benjamini-Hochberg (1995) ``q_value`` for each ``key`` from its ``p_value``.

    The running minimum is computed within blocks of ranks, then across blocks using one row each.
    """
    n_tests = tests.selectExpr("count(*)").scalar()
    ranked = rank_in_groups(
        tests.select(*key, "p_value"), [], ["p_value", *key]
    ).withColumns(
        {
            "rate": col("p_value") * n_tests / col("rank"),
            "block": expr(f"rank div {_RANKS_PER_BLOCK}"),
        }
    )
    later_blocks = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_mins = (
        ranked.groupBy("block")
        .agg(F.min("rate").alias("rate"))
        .select("block", F.min("rate").over(later_blocks).alias("beyond"))
    )
    running_min = F.min("rate").over(Window.partitionBy("block").orderBy(desc("rank")))
    return ranked.join(later_mins, "block").select(
        *key, least(running_min, "beyond").alias("q_value")
    )
