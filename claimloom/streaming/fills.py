"""Live monthly tables built from a stream of raw prescription fills."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, trunc

from claimloom.operators.quality import FILL_COVERED, FILLED_BEFORE_DEATH, VALID_SUPPLY
from claimloom.operators.rules import count_violations_by, person_status
from claimloom.operators.staging import stage_drug_events
from claimloom.sources.scratch import (
    BROADCASTABLE_BYTES,
    materialize,
    materialize_with_size,
)
from claimloom.sources.store import TableStore
from claimloom.streaming.live import (
    LiveTable,
    add_to_totals,
    make_dedup_step,
    build_upsert_table,
)

MONITORED_RULES = {
    "n_bad_supply": VALID_SUPPLY,
    "n_after_death": FILLED_BEFORE_DEATH,
    "n_uncovered": FILL_COVERED,
}


def fill_quality(
    store: TableStore, fills_df: DataFrame, beneficiaries_df: DataFrame
) -> LiveTable:
    """Count fills and rule violations per service month; undated fills have a null month.

    Each micro-batch is validated with the batch rules and added to the stored counts, so the query
    is stateless and its join benefits from adaptive skew handling.
    """
    status_df = materialize(
        person_status(beneficiaries_df, MONITORED_RULES), "person-status"
    )

    def update_totals(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        staged_df = stage_drug_events(batch_df).withColumn(
            "month", trunc("fill_dt", "month")
        )
        counts_df = count_violations_by(
            staged_df, ["month"], MONITORED_RULES, status_df
        )
        return add_to_totals(counts_df, stored_df, ["month"])

    schema = "month date, " + ", ".join(
        f"{name} bigint" for name in ("n_records", *MONITORED_RULES)
    )
    return build_upsert_table(
        store, "fill_quality", fills_df, schema, ["month"], update_totals
    )


def monthly_drug_spend(
    store: TableStore, fills_df: DataFrame, products_df: DataFrame
) -> LiveTable:
    """Aggregate distinct fills, distinct people and spending by month and drug class.

    Distinct counts are not additive across batches, so rows are first deduplicated against earlier
    batches. Fills are tracked in ``monthly_drug_spend_fills`` and (month, drug class, person)
    combinations in ``monthly_drug_spend_users``. Only new rows increment the totals.
    """
    name = "monthly_drug_spend"
    key = ["month", "drug_class"]
    # A stream's size is unknown when its join is planned, so the lookup's size is checked here.
    drug_classes_df, size_bytes = materialize_with_size(
        products_df.select("ndc", "drug_class"), "drug-classes"
    )
    if size_bytes <= BROADCASTABLE_BYTES:
        drug_classes_df = broadcast(drug_classes_df)
    classified_df = (
        stage_drug_events(fills_df)
        .filter("fill_dt is not null")
        .join(drug_classes_df, "ndc", "left")
        .fillna("unknown", "drug_class")
    )
    deduplicate_fills = make_dedup_step(store, f"{name}_fills", "fill_dt")
    deduplicate_users = make_dedup_step(store, f"{name}_users", "month")

    def compute_increments(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_fills_df = deduplicate_fills(batch_df, batch_id).withColumn(
            "month", trunc("fill_dt", "month")
        )
        new_users_df = deduplicate_users(
            new_fills_df.filter("bene_id is not null").select(*key, "bene_id"), batch_id
        )
        return new_fills_df.selectExpr(
            *key,
            "1L as n_fills",
            "0L as n_people",
            "coalesce(total_cost, 0) as total_cost",
        ).unionByName(
            new_users_df.selectExpr(
                *key, "0L as n_fills", "1L as n_people", "0D as total_cost"
            )
        )

    schema = "month date, drug_class string, n_fills bigint, n_people bigint, total_cost double"
    update_totals = partial(add_to_totals, key=key)
    return build_upsert_table(
        store,
        name,
        classified_df,
        schema,
        key,
        update_totals,
        prepare=compute_increments,
    )
