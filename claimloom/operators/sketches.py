"""Approximate aggregations using mergeable sketches.

Each task summarizes its rows in fixed memory and only the sketches are shuffled, whereas exact
results would require shuffling or sorting every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from claimloom.functions.charlson import CONDITION_NAMES
from claimloom.functions.codes import code_category
from claimloom.operators.codesets import condition_code_set, match_code_prefixes


def estimate_people_per_category(
    diagnoses: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Count rows and estimate distinct people per diagnosis category, by year and overall.

    The overall (``all``) estimate merges the yearly HyperLogLog sketches, so each person is counted
    once. 13 bits give a standard error of 1.2%.
    """
    return (
        diagnoses.filter("bene_id is not null and dx_dt is not null")
        .groupBy(code_category("icd9").alias("category"), year("dx_dt").alias("year"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("bene_id", precision_bits).alias("people"),
        )
        .selectExpr("*", "explode(array(string(year), 'all')) as period")
        .groupBy("category", "period")
        .agg(
            expr("sum(n) as n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(people)) as approx_people"),
        )
    )


def estimate_amount_quantiles(
    amounts: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of ``amount`` per group, each within ``rank_error`` of its true rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount", fractions, int(1 / rank_error))
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        amounts.filter("amount is not null")
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select(*keys, "n_rows", explode(by_percentile).alias("percentile", "amount"))
        .select(*keys, "percentile", "n_rows", "amount")
    )


def find_frequent_drugs(fills: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find drug codes with at least ``min_share`` of a year's fills, and possibly some just below.

    The frequent-items sketch is sized to keep the count error under 10% of the threshold for any
    row order, so filtering at 90% of the threshold produces no false negatives.
    """
    tolerance = min_share / 10
    top_k = int(1 / (min_share - 2 * tolerance)) + 1
    max_items_tracked = int(5 / tolerance)
    return (
        fills.filter("ndc is not null")
        .groupBy(year("fill_dt").alias("year"))
        .agg(
            expr("count(*) as n_year"),
            expr(f"approx_top_k(ndc, {top_k}, {max_items_tracked}) as top"),
        )
        .filter("year is not null")
        .selectExpr("year", "n_year", "inline(top) as (ndc, approx_fills)")
        .filter(f"approx_fills >= {min_share - tolerance}D * n_year")
        .select("year", "ndc", "n_year", "approx_fills")
    )


def estimate_condition_overlap(
    diagnoses: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """For each pair of Charlson conditions, estimate the number of people with either and both.

    Theta sketches support intersection, so one sketch per condition is enough. 14 bits give a
    standard error of 0.8% of the union.
    """
    codes = condition_code_set(diagnoses.sparkSession)
    sketches = (
        match_code_prefixes(diagnoses.filter("bene_id is not null"), codes)
        .groupBy("condition")
        .agg(expr(f"theta_sketch_agg(bene_id, {precision_bits}) as people"))
        .selectExpr("map_from_entries(collect_list((condition, people))) as sketches")
    )
    pairs = ", ".join(
        f"('{a}', '{b}')" for a, b in combinations(sorted(CONDITION_NAMES), 2)
    )
    union_sketch = f"coalesce(theta_union(a, b, {precision_bits}), a, b)"
    intersection_estimate = (
        "coalesce(theta_sketch_estimate(theta_intersection(a, b)), 0)"
    )
    return (
        sketches.selectExpr(
            "sketches", f"inline(array({pairs})) as (condition_a, condition_b)"
        )
        .selectExpr(
            "condition_a",
            "condition_b",
            "try_element_at(sketches, condition_a) as a",
            "try_element_at(sketches, condition_b) as b",
        )
        .selectExpr(
            "condition_a",
            "condition_b",
            f"coalesce(theta_sketch_estimate({union_sketch}), 0) as approx_either",
            f"least({intersection_estimate}, approx_either) as approx_both",
        )
    )
