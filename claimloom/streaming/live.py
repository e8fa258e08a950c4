"""Stored tables and the streaming queries that update them."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, isnull, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimloom.sources.frames import create_empty_table, union_tagged
from claimloom.sources.scratch import materialize_with_count, scratch_scope
from claimloom.sources.store import TableStore
from claimloom.sources.upserts import UpsertTable

# State never expires, so keep it in RocksDB instead of on the heap. Session settings take priority.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()

# Maximum row count of a micro-batch that can be broadcast.
SMALL_BATCH_ROWS = 100_000

# Takes a micro-batch and its batch ID, and returns the rows to process downstream.
BatchStep = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A table updated by a streaming query, which resumes from a checkpoint stored next to it."""

    store: TableStore
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer.option(
            "checkpointLocation", self.store.path(f"{self.name}_progress")
        )
        conf = self.store.spark.conf
        # A query copies the session config at startup, so the config can be restored afterwards.
        with _QUERY_START_LOCK:
            unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
            try:
                for key in unset_keys:
                    conf.set(key, STATE_SETTINGS[key])
                return (writer.trigger(**trigger) if trigger else writer).start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def make_dedup_step(store: TableStore, name: str, date_col: str) -> BatchStep:
    """Create a step that deduplicates within and across batches, then saves and returns new rows.

    Seen rows are stored in table ``name``, partitioned by batch, so a replayed batch overwrites its
    own partition. Joining a whole batch against Parquet is much cheaper than a state lookup per
    row. Stored rows outside the batch's ``date_col`` range are skipped. For small batches, a
    broadcast semi-join also removes unmatched stored rows before the shuffle.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        distinct_df = batch_df.distinct()
        partition = f"{name}/batch={batch_id}"
        if batch_id == 0:
            return store.save(partition, distinct_df)
        if not store.has(f"{name}/batch={batch_id - 1}"):
            raise FileNotFoundError(
                f"{store.path(name)} lacks the rows of earlier batches"
            )
        stored_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            store.path(name)
        )
        seen_df = stored_df.filter(f"batch < {batch_id}").drop("batch")
        with scratch_scope(store.spark):
            return store.save(
                partition, _exclude_seen_rows(distinct_df, seen_df, date_col)
            )

    return deduplicate_batch


def build_append_table(
    store: TableStore, name: str, stream_df: DataFrame, date_col: str
) -> LiveTable:
    """Build an append-only live table, deduplicated with ``make_dedup_step``."""
    append_batch = make_dedup_step(store, name, date_col)

    def read_table() -> DataFrame:
        if not store.has(name):
            return create_empty_table(store.spark, stream_df.schema)
        return store.load(name, stream_df.schema).drop("batch")

    return LiveTable(
        store,
        name,
        stream_df.writeStream.outputMode("update").foreachBatch(append_batch),
        read_table,
    )


def build_upsert_table(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    schema: str,
    key: Sequence[str],
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int = 0,
    prepare: BatchStep | None = None,
) -> LiveTable:
    """Build a live table that upserts each micro-batch by key.

    ``compute_changes`` takes a batch and the table state before that batch, and returns the rows to
    upsert. Replays are idempotent: they read the same state and overwrite their own output. With
    ``buckets``, only the buckets for the batch's keys are read. If given, ``prepare`` transforms
    each batch first.
    """
    path = store.path(name)
    table_schema = StructType.fromDDL(schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if prepare:
            batch_df = prepare(batch_df, batch_id)
        table = UpsertTable(
            batch_df.sparkSession, path, table_schema, key, buckets=buckets
        )
        stored_df = (
            table.read_near(batch_df, batch_id)
            if buckets
            else table.read(before=batch_id)
        )
        with scratch_scope(store.spark):
            table.upsert(compute_changes(batch_df, stored_df), version=batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(
        store, name, writer, UpsertTable(store.spark, path, table_schema, key).read
    )


def add_to_totals(
    increments: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, summing every stored non-key column."""
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in key]
    return (
        union_tagged({True: increments, False: stored}, "_new")
        .groupBy(*key)
        .agg(*sum_exprs, bool_or("_new").alias("_changed"))
        .filter("_changed")
    )


def _exclude_seen_rows(df: DataFrame, seen_df: DataFrame, date_col: str) -> DataFrame:
    """Anti-join ``df`` against ``seen_df`` using null-safe equality on all columns."""
    df, row_count = materialize_with_count(df, "arrived")
    min_date, max_date = df.selectExpr(
        f"string(min({date_col}))", f"string(max({date_col}))"
    ).first()
    in_range = col(date_col).between(
        lit(min_date).cast("date"), lit(max_date).cast("date")
    )
    seen_df = seen_df.filter(in_range | isnull(date_col)).toDF(
        *[f"_seen_{name}" for name in seen_df.columns]
    )
    join_condition = expr(
        " and ".join(f"{name} <=> _seen_{name}" for name in df.columns)
    )
    if row_count <= SMALL_BATCH_ROWS:
        seen_df = seen_df.join(broadcast(df), join_condition, "left_semi")
    return df.join(seen_df.hint("merge"), join_condition, "left_anti")
