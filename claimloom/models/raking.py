"""Raking (iterative proportional fitting): weight a subgroup to match its population's margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if, expr

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators.criteria import (
    select_base_population,
    compute_enrollment_status,
    require_min_age,
)
from claimloom.sources.frames import create_constant_table

MAX_CELLS = 100_000

ENROLLEE_TRAITS = {
    "female": "bool_or(sex <=> 'F')",
    "white": "bool_or(race_cd <=> '1')",
    "diabetic": "bool_or(cc_diabetes is true)",
    "birth_band": (
        "case when year(min(birth_dt)) < 1925 then 'before_1925'"
        " when year(min(birth_dt)) < 1935 then '1925_1934' else 'from_1935' end"
    ),
}


def older_population(
    beneficiaries: DataFrame, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Return traits and a ``member`` enrollment flag for people who meet the study's minimum age."""
    base_population = select_base_population(
        beneficiaries, design.index_year, beneficiaries.columns
    )
    enrollment = compute_enrollment_status(
        beneficiaries, design.enrollment_years, design.coverage_parts
    )
    return (
        require_min_age(base_population, design.index_year, design.min_age)
        .groupBy("bene_id")
        .agg(*[expr(f"{sql} as {trait}") for trait, sql in ENROLLEE_TRAITS.items()])
        .join(
            enrollment.selectExpr("bene_id", "enrolled and fee_for_service as member"),
            "bene_id",
        )
    )


def rake(
    population: DataFrame, traits: Sequence[str], n_iterations: int = 50
) -> DataFrame:
    """Return the population's ``member`` rows with a raked ``weight``. Traits must not be null.

    People with the same traits get the same weight, so the iterations run on a contingency table of
    the traits. The population is scanned twice instead of once per iteration and trait.
    """
    traits = list(traits)
    members = population.filter("member").drop("member")
    counts = population.groupBy(*traits).agg(count("*"), count_if("member"))
    cells = sorted(counts.take(MAX_CELLS + 1))
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"the traits have more than {MAX_CELLS} combinations; coarsen them"
        )
    if not cells:
        return members.selectExpr("*", "1D as weight")

    *trait_values, n_people, n_members = map(np.array, zip(*cells))
    encoded_traits = [
        np.unique(column, return_inverse=True)[1] for column in trait_values
    ]
    weights = np.ones(len(cells))
    for codes in encoded_traits * n_iterations:
        target = np.bincount(codes, n_people)
        current = np.bincount(codes, weights * n_members)
        weights *= np.divide(
            target, current, out=np.ones_like(target), where=current > 0
        )[codes]
    cell_weights = create_constant_table(
        population.sparkSession,
        [
            (*cell[: len(traits)], weight)
            for cell, weight in zip(cells, weights.tolist())
        ],
        f"{members.select(*traits).schema.toDDL()}, weight double",
    )
    return members.join(broadcast(cell_weights), traits).select(
        *members.columns, "weight"
    )
