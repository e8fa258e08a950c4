"""Diagnosis co-occurrence analysis: frequent itemsets and clustering of people by condition."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col

from claimloom.functions.charlson import CONDITION_NAMES
from claimloom.functions.codes import code_category
from claimloom.models.itemsets import find_frequent_itemsets
from claimloom.operators.comorbidity import match_condition_events
from claimloom.sources.frames import create_constant_table
from claimloom.sources.scratch import materialize

_MAX_SWEEPS = 500


def frequent_category_sets(
    diagnoses: DataFrame, min_support: float = 0.02, min_people: int = 10
) -> DataFrame:
    """Find the diagnosis category sets, of any size, that meet both support thresholds."""
    valid_diagnoses = diagnoses.filter("bene_id is not null and dx_dt is not null")
    person_categories = valid_diagnoses.select(
        col("bene_id").alias("owner"), code_category("icd9").alias("item")
    )
    person_categories = materialize(person_categories.distinct(), "person-categories")
    n_people = person_categories.select("owner").distinct().count()
    min_count = max(math.ceil(Fraction(str(min_support)) * n_people), min_people, 1)
    return find_frequent_itemsets(person_categories, min_count).selectExpr(
        "array_join(items, '|') as categories",
        "size(items) as set_size",
        "n_owners as n_people",
        f"try_divide(n_owners, {n_people}) as support",
    )


def condition_clusters(
    diagnoses: DataFrame, n_clusters: int = 6, n_starts: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster people with a Charlson condition by running k-means on their condition flags.

    Seventeen binary flags give at most 131,071 profiles regardless of population size. Spark counts
    the people per profile, and weighted k-means runs on that histogram. This has the same optimum
    as clustering every person, avoids a pass over the data per iteration, and is deterministic.
    """
    person_profiles = (
        match_condition_events(diagnoses)
        .groupBy("bene_id")
        .agg(bit_or("bit").alias("profile"))
    )
    person_profiles = materialize(person_profiles, "profiles")
    condition_counts = person_profiles.selectExpr(
        "*", "bigint(bit_count(profile)) as n_conditions"
    )
    histogram = sorted(person_profiles.groupBy("profile").count().collect())
    if not histogram:
        return condition_counts.selectExpr(
            "bene_id", "n_conditions", "0 as cluster", "0D as sq_distance"
        )

    profiles, counts = np.array(histogram).T
    points = (profiles[:, None] >> np.arange(len(CONDITION_NAMES)) & 1).astype(float)
    k = min(n_clusters, len(points))
    rng = np.random.default_rng(seed)
    runs = (_k_means(points, counts, k, rng) for _ in range(n_starts))
    labels, distances = min(runs, key=lambda result: result[1] @ counts)
    assignments = create_constant_table(
        diagnoses.sparkSession,
        zip(profiles.tolist(), labels.tolist(), distances.tolist()),
        "profile int, cluster int, sq_distance double",
    )
    return condition_counts.join(broadcast(assignments), "profile").drop("profile")


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct point's cluster label and squared distance to its centroid.

    Uses Lloyd's algorithm with k-means++ initialization. Stops early if a reassignment would leave
    a cluster empty.
    """

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids: list[np.ndarray] = []
    while len(centroids) < k:
        sampling_weights = weights * (
            squared_distances(centroids).min(axis=1) if centroids else 1.0
        )
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
    new_labels = squared_distances(centroids).argmin(axis=1)
    for _ in range(_MAX_SWEEPS):
        labels = new_labels
        means = [
            np.average(points, axis=0, weights=weights * (labels == c))
            for c in range(k)
        ]
        distances = squared_distances(means)
        new_labels = distances.argmin(axis=1)
        if (new_labels == labels).all() or len(np.unique(new_labels)) < k:
            return labels, distances[np.arange(len(points)), labels]
    raise ArithmeticError(f"no convergence within {_MAX_SWEEPS} sweeps")
