"""One-to-one matching without replacement.

Exact and caliper matching both rank the people in each arm and join on rank instead of enumerating
candidate pairs, so the work stays linear even if one stratum or score is heavily skewed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, xxhash64

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators.criteria import select_base_population
from claimloom.operators.funnel import select_observable_population
from claimloom.operators.skew import join_lookup, rank_in_groups
from claimloom.sources.frames import create_constant_table, union_tagged

# Bin width for score matching. The log-odds of a double span fewer than a million bins.
SCORE_BIN_WIDTH = 0.001

_STRATUM_EXPRESSIONS = {
    "sex": "sex",
    "birth_year": "year(birth_dt)",
    "state_cd": "state_cd",
}


def match_exactly(people: DataFrame, strata: Sequence[str], seed: int = 0) -> DataFrame:
    """Match each case (``is_case``) to an unused control in the same stratum, if one is available."""
    strata = list(strata)
    ranked = _rank_pseudorandomly(people, [*strata, "is_case"], seed)
    candidates = ranked.filter("not is_case").selectExpr(
        *strata, "rank", "bene_id as control_id"
    )
    candidate_counts = candidates.groupBy(*strata).agg(count("*").alias("n_candidates"))
    pairs = ranked.filter("is_case").join(candidates, [*strata, "rank"], "left")
    return join_lookup(pairs, candidate_counts, strata, "left").selectExpr(
        "bene_id as case_id",
        *strata,
        "coalesce(n_candidates, 0) as n_candidates",
        "control_id",
    )


def match_undiagnosed_controls(
    entries: DataFrame,
    beneficiaries: DataFrame,
    entry_events: DataFrame,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Match each member to an observable, never-diagnosed control on sex, birth year and state.

    People with null or conflicting stratum values in their index-year summary rows are excluded.
    """
    undiagnosed = (
        select_observable_population(beneficiaries, design)
        .select("bene_id")
        .distinct()
        .join(entry_events.select("bene_id").distinct(), "bene_id", "left_anti")
    )
    cases = entries.select("bene_id").distinct()
    subjects = union_tagged({True: cases, False: undiagnosed}, "is_case")
    unique_value_sql = (
        "if(count({0}) = count(*) and min({0}) = max({0}), min({0}), null) as {1}"
    )
    strata = (
        select_base_population(beneficiaries, design.index_year, beneficiaries.columns)
        .groupBy("bene_id")
        .agg(
            *[
                F.expr(unique_value_sql.format(expr, name))
                for name, expr in _STRATUM_EXPRESSIONS.items()
            ]
        )
        .dropna()
    )
    return match_exactly(subjects.join(strata, "bene_id"), list(_STRATUM_EXPRESSIONS))


def match_within_caliper(people: DataFrame, caliper: float, seed: int = 0) -> DataFrame:
    """Match ``treated`` people to untreated controls by ``score``, closest pairs first.

    Returns every treated row with ``control_id`` and ``distance``, which are null if no unused
    control lies within the caliper. A fine-grained score histogram is collected to the driver to
    allocate pair counts between bins, and Spark then assigns people to those pairs. The result
    approximates greedy nearest-neighbour matching to within two bin widths. People without a finite
    score stay unmatched.
    """
    score_bin = F.expr(f"floor(score / {SCORE_BIN_WIDTH}D)")
    binned = people.filter("abs(score) < double('infinity')").withColumn(
        "cell", score_bin
    )
    ranked = _rank_pseudorandomly(binned, ["treated", "cell"], seed)
    histogram = ranked.groupBy("cell", "treated").count().collect()
    group_sizes = {(row["cell"], row["treated"]): row["count"] for row in histogram}
    blocks = list(
        _pair_blocks(group_sizes, reach=max(int(caliper / SCORE_BIN_WIDTH) - 1, 0))
    )
    treated = people.filter("treated")
    if not blocks:
        return treated.selectExpr(
            "*", "string(null) as control_id", "double(null) as distance"
        )

    allocations = create_constant_table(
        people.sparkSession,
        blocks,
        "cell long, treated boolean, used long, n long, paired long",
    )
    with_pair_ids = (
        ranked.join(broadcast(allocations), ["cell", "treated"])
        .filter("rank > used and rank <= used + n")
        .selectExpr("bene_id", "treated", "score", "paired + rank - used as pair")
    )
    controls = with_pair_ids.filter("not treated").selectExpr(
        "pair", "bene_id as control_id", "score as control_score"
    )
    pairs = with_pair_ids.filter("treated").join(controls, "pair")
    distances = pairs.selectExpr(
        "bene_id", "control_id", "abs(score - control_score) as distance"
    )
    return treated.join(distances, "bene_id", "left")


def _rank_pseudorandomly(
    people: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Rank people deterministically within each group by a seeded hash of their ID."""
    hashed = people.withColumn("_lot", xxhash64(lit(seed), "bene_id"))
    return rank_in_groups(hashed, keys, ["_lot", "bene_id"]).drop("_lot")


def _pair_blocks(
    group_sizes: Mapping[tuple[int, bool], int], reach: int
) -> Iterator[tuple[int, bool, int, int, int]]:
    """Greedily match ``(bin, treated)`` groups at most ``reach`` bins apart, nearest first.

    The closest two groups from opposite arms are always adjacent among the groups that still have
    unmatched people. For each block of pairs, yields one tuple per arm: the bin, the treated flag,
    the number already matched in that group, the block size and the number of earlier pairs.
    """
    groups = sorted(group_sizes)
    n_matched = dict.fromkeys(groups, 0)
    prev_group = dict(zip(groups[1:], groups))
    next_group = dict(zip(groups, groups[1:]))
    heap: list = []

    def push_candidate(low, high) -> None:
        if low and high and low[1] != high[1] and high[0] - low[0] <= reach:
            heapq.heappush(heap, (high[0] - low[0], low, high))

    for neighbours in next_group.items():
        push_candidate(*neighbours)
    n_pairs = 0
    while heap:
        _, *group_pair = heapq.heappop(heap)
        block_size = min(group_sizes[group] - n_matched[group] for group in group_pair)
        if block_size == 0:
            continue
        for group in group_pair:
            yield *group, n_matched[group], block_size, n_pairs
            n_matched[group] += block_size
            if n_matched[group] == group_sizes[group]:
                low, high = prev_group.get(group), next_group.get(group)
                next_group[low], prev_group[high] = high, low
                push_candidate(low, high)
        n_pairs += block_size
