"""Validate, order and apply adjustments to outpatient claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from claimloom.operators.skew import join_lookup, rank_in_groups
from claimloom.session import run_concurrently
from claimloom.sources.frames import create_empty_table, union_by_name
from claimloom.sources.store import TableStore
from claimloom.sources.upserts import UpsertTable

CLAIM_KEY = ["clm_id", "segment"]

# A claim's adjustments are applied in this order.
ARRIVAL_ORDER = ["received_ts", "adj_id"]

_REJECTION_REASON_SQL = """case
    when not coalesce(adj_action in ('add', 'replace', 'void'), false) then 'unknown_action'
    when coalesce(clm_id, '') = '' then 'no_claim_id'
    when coalesce(segment, '') = '' then 'no_segment'
end"""


def valid_adjustments(feed: DataFrame) -> DataFrame:
    """Return the adjustments with a known action and a complete claim key."""
    return feed.filter(f"{_REJECTION_REASON_SQL} is null")


def invalid_adjustments(feed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid adjustments with their rejection ``reason``."""
    return (
        feed.selectExpr("*", f"{_REJECTION_REASON_SQL} as reason")
        .filter("reason is not null")
        .distinct()
    )


def latest_adjustments(adjustments: DataFrame) -> DataFrame:
    """Return the latest adjustment for each claim."""
    latest = max_by(struct("*"), struct(*ARRIVAL_ORDER))
    return adjustments.groupBy(*CLAIM_KEY).agg(latest.alias("_last")).select("_last.*")


def number_versions(adjustments: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to`` (the next version's timestamp) to distinct adjustments."""
    ranked = rank_in_groups(adjustments, CLAIM_KEY, ARRIVAL_ORDER, "version")
    next_versions = ranked.selectExpr(
        *CLAIM_KEY, "version - 1 as version", "received_ts as valid_to"
    )
    versions = ranked.join(next_versions, [*CLAIM_KEY, "version"], "left")
    return versions.withColumn("version", col("version").cast("int"))


class CorrectedClaims:
    """A stored table of raw outpatient claims, updated by upserts from an adjustment feed.

    An adjusted claim stores its latest adjustment, and a voided claim is kept as a tombstone. An
    older adjustment can therefore never overwrite a newer one, so merges are idempotent and batches
    can be merged in any order. A merge writes only the claims that it changes. Claims and feed are
    aligned by column name, so either may have more diagnosis columns than the other.
    """

    def __init__(self, store: TableStore, raw_claims: DataFrame):
        """Open the claims table, initializing it from ``raw_claims`` if it has no versions yet."""
        self.store = store
        initial_claims = raw_claims.selectExpr(
            "*",
            "bigint(null) as adj_id",
            "timestamp(null) as received_ts",
            "'add' as adj_action",
        )
        path = store.path("outpatient_claims")
        self.table = UpsertTable(store.spark, path, initial_claims.schema, CLAIM_KEY)
        if self.table.next_version() == 0:
            self.table.upsert(initial_claims)
        else:
            self.table.widen()

    def read(self) -> DataFrame:
        """Return the current claims, each with the ``adj_id`` of its latest adjustment."""
        return (
            self.table.read()
            .filter("adj_action != 'void'")
            .drop("received_ts", "adj_action")
        )

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert valid adjustments, quarantine invalid ones and return the quarantine table."""
        self.table.widen(feed.schema)
        aligned_feed = union_by_name(
            [create_empty_table(self.store.spark, self.table.schema), feed]
        )
        existing = self.table.read().filter("adj_id is not null")
        existing = existing.select(
            *CLAIM_KEY, struct(*ARRIVAL_ORDER).alias("_standing")
        )
        updates = (
            latest_adjustments(valid_adjustments(aligned_feed))
            .join(existing, CLAIM_KEY, "left")
            .filter(isnull("_standing") | (struct(*ARRIVAL_ORDER) > col("_standing")))
        )
        invalid = invalid_adjustments(feed)
        path = self.store.path("quarantined_adjustments")
        quarantine = UpsertTable(self.store.spark, path, invalid.schema, ["adj_id"])
        run_concurrently(
            self.store.spark,
            lambda: self.table.upsert(updates),
            lambda: quarantine.upsert(invalid),
        )
        return quarantine.read()

    def people_corrected(self, since: int) -> DataFrame:
        """Return each ``bene_id`` whose claims changed in version ``since`` or later."""
        new_rows = self.table.written_since(since)
        changed_keys = new_rows.select(*CLAIM_KEY).distinct()
        old_rows = join_lookup(
            self.table.read(before=since), changed_keys, CLAIM_KEY, "left_semi"
        )
        affected_ids = union_by_name([new_rows, old_rows]).selectExpr(
            "desynpuf_id as bene_id"
        )
        return affected_ids.filter("bene_id != ''").distinct()
