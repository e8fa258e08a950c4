"""Normalize claims into linked person, period, visit, condition and drug tables for research tools.

Each surrogate key is the row's rank when ordered by natural key. Unlike a hash it cannot collide,
and it does not depend on the order or partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from claimloom.operators.persons import build_enrollment_spans
from claimloom.operators.skew import join_lookup, rank_in_groups
from claimloom.operators.staging import StagedClaims
from claimloom.session import run_concurrently
from claimloom.sources.frames import union_by_name, union_tagged
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

# Maps each table to the parent its foreign key references. Primary keys are named "<table>_id".
PARENT_TABLES = {
    "person": None,
    "observation_period": "person",
    "visit": "person",
    "condition": "visit",
    "drug_exposure": "person",
}

# Key-only rows compress so well that tasks sized by shuffle bytes would hold over ten million rows.
KEYS_PER_TASK = 1_000_000

_VISIT_KEY = ["bene_id", "setting", "clm_id", "from_dt"]


def store_linked_model(
    staged: StagedClaims, products: DataFrame, store: TableStore
) -> dict[str, DataFrame]:
    """Write and return the five model tables; also write ``rejected_claims`` and ``rejected_fills``.

    Rejected rows are deduplicated, with their original count in ``n_rows``. The ``reason`` is
    ``undated`` if the date is missing, otherwise ``unknown_person``.
    """
    people = (
        staged.beneficiaries.filter("bene_id is not null")
        .groupBy("bene_id")
        .agg(F.min("birth_dt").alias("birth_dt"), F.min("death_dt").alias("death_dt"))
    )
    person_keys = _save_with_surrogate_key(store, "person", people).select(
        "bene_id", "person_id"
    )
    periods = person_keys.join(
        build_enrollment_spans(staged.beneficiaries), "bene_id"
    ).drop("bene_id")
    run_concurrently(
        store.spark,
        partial(_save_with_surrogate_key, store, "observation_period", periods),
        partial(_store_visits, store, staged, person_keys),
        partial(_store_exposures, store, staged.fills, products, person_keys),
    )
    return {name: store.load(name) for name in PARENT_TABLES}


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> list[str]:
    """A line for each table with a null or repeated key, or with a reference to no row.

    Keys are compared as exact bitmaps, so a task holds one entry for 64 neighbouring keys.
    """
    checks = {}
    for name, parent in PARENT_TABLES.items():
        key_bitmap = _build_key_bitmap(tables[name], f"{name}_id")
        invalid_keys = key_bitmap.filter("word is null or n_rows > bit_count(bits)")
        checks[f"{name}: null or repeated key"] = invalid_keys.select("word")
        if parent:
            foreign_key = f"{parent}_id"
            parent_bitmap = _build_key_bitmap(tables[parent], foreign_key).selectExpr(
                "word", "bits as known"
            )
            joined = _build_key_bitmap(tables[name], foreign_key).join(
                parent_bitmap.hint("merge"), "word", "left"
            )
            orphans = joined.filter("known is null or (bits & ~known) != 0")
            checks[f"{name}: reference to no {parent}"] = orphans.select("word")
    violations = union_tagged(checks, "fault").select("fault").distinct()
    return sorted(row.fault for row in violations.collect())


def count_records_per_person(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each person's rows in the other tables by following foreign keys."""
    conditions, visits = tables["condition"], tables["visit"]
    n_partitions = 1 + (conditions.count() + visits.count()) // KEYS_PER_TASK
    conditions, visits = (
        df.repartition(n_partitions, "visit_id") for df in (conditions, visits)
    )
    condition_counts = conditions.groupBy("visit_id").agg(
        count("*").alias("n_conditions")
    )
    visits = visits.join(condition_counts.hint("merge"), "visit_id", "left")
    increments = union_by_name(
        [
            tables["observation_period"].selectExpr("person_id", "1 as n_periods"),
            visits.selectExpr("person_id", "1 as n_visits", "n_conditions"),
            tables["drug_exposure"].selectExpr(
                "person_id", "1 as n_exposures", "int(ingredient is null) as n_unmapped"
            ),
        ]
    )
    count_cols = increments.columns[1:]
    counts = increments.groupBy("person_id").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    person_counts = (
        tables["person"].join(counts, "person_id", "left").fillna(0, count_cols)
    )
    return person_counts.select(
        "bene_id", "person_id", "birth_dt", "death_dt", *count_cols
    )


def _build_key_bitmap(table: DataFrame, key: str) -> DataFrame:
    """Build a sparse key bitmap with a ``bits`` mask and ``n_rows`` for each 64-bit ``word``."""
    return table.groupBy(expr(f"shiftright(bigint({key}), 6) as word")).agg(
        expr(f"bit_or(shiftleft(1L, int({key} & 63))) as bits"),
        expr("count(*) as n_rows"),
    )


def _store_visits(store: TableStore, staged: StagedClaims, people: DataFrame) -> None:
    settings = ("inpatient", "outpatient", "carrier")
    claims = union_tagged(
        {name: staged.table(f"stg_{name}") for name in settings}, "setting"
    )
    valid_claims = _validate_and_store_rejects(
        store, "rejected_claims", claims.select(*_VISIT_KEY), "from_dt", people
    )
    visits = _save_with_surrogate_key(store, "visit", valid_claims)

    # Claim IDs are never empty strings, so "" is a safe sentinel for nulls in the join key.
    diagnoses = union_by_name([staged.diagnoses, staged.table("stg_carrier_dx")])
    diagnoses = diagnoses.withColumnRenamed("dx_dt", "from_dt").fillna("", "clm_id")
    conditions = join_lookup(diagnoses, visits.fillna("", "clm_id"), _VISIT_KEY)
    _save_with_surrogate_key(
        store, "condition", conditions.select("visit_id", "icd9").distinct()
    )


def _store_exposures(
    store: TableStore, fills: DataFrame, products: DataFrame, people: DataFrame
) -> None:
    valid_fills = _validate_and_store_rejects(
        store, "rejected_fills", fills, "fill_dt", people
    )
    exposures = join_lookup(
        valid_fills, products.select("ndc", "ingredient"), "ndc", "left"
    )
    columns = ["person_id", *fills.drop("bene_id").columns, "ingredient"]
    _save_with_surrogate_key(store, "drug_exposure", exposures.select(*columns))


def _validate_and_store_rejects(
    store: TableStore,
    reject_table: str,
    rows: DataFrame,
    date_col: str,
    people: DataFrame,
) -> DataFrame:
    """Return deduplicated, dated rows of known people with ``person_id``; write the rest as rejects."""
    deduplicated = rows.groupBy(*rows.columns).agg(count("*").alias("n_rows"))
    reason = f"if({date_col} is null, 'undated', if(person_id is null, 'unknown_person', null))"
    flagged = join_lookup(deduplicated, people, "bene_id", "left").withColumn(
        "reason", expr(reason)
    )
    flagged = materialize(flagged, "judged")
    store.save(reject_table, flagged.filter("reason is not null").drop("person_id"))
    return flagged.filter("reason is null").drop("n_rows", "reason")


def _save_with_surrogate_key(
    store: TableStore, name: str, rows: DataFrame
) -> DataFrame:
    key = f"{name}_id"
    return store.save(
        name, rank_in_groups(rows, [], rows.columns, key).select(key, *rows.columns)
    )
