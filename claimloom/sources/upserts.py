"""Inserts, updates and deletes on plain Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from claimloom.sources.files import join_path, is_file, list_names
from claimloom.sources.frames import create_empty_table, union_by_name
from claimloom.sources.store import save_table

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class UpsertTable:
    """A versioned, merge-on-read table that supports upserts and deletes by key.

    The table is a snapshot followed by numbered change sets, so an update writes only what changed.
    A version is committed once Spark writes its ``_SUCCESS`` marker: readers never see a partial
    write, and retrying a failed write is safe. After ``max_changes`` change sets, the table is
    compacted into a new snapshot to keep reads cheap. Earlier versions remain readable.
    Concurrent writers are not supported.

    With ``buckets``, every version is hash-partitioned on the first key column, so small lookups
    avoid a full scan. The bucket count of an existing table must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 32,
        buckets: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes
        self.buckets = buckets

    def widen(self, source_schema: StructType | None = None) -> None:
        """Add missing columns from ``source_schema``; rows written without them read as null.

        Defaults to the merged schema of the latest snapshot and its change sets.
        """
        if source_schema is None:
            paths = [commit.path for commit in self._live_commits(None)]
            source_schema = self.spark.read.parquet(
                *paths, mergeSchema=True, **_RECURSIVE_READ_OPTIONS
            ).schema
        known_names = {
            name.lower() for name in (*self.schema.names, "_withdrawn", "_version")
        }
        new_fields = [
            field
            for field in source_schema.toNullable()
            if field.name.lower() not in known_names
        ]
        self.schema = StructType([*self.schema, *new_fields])

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next((commit.version + 1 for commit in self._commits()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._resolve(self._live_commits(before))

    def read_near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but scan only the buckets that the keys in ``keys_df`` hash to."""
        bucket_rows = keys_df.select(self._bucket()).distinct().collect()
        return self._resolve(
            self._live_commits(before), {f"bucket={n}" for (n,) in bucket_rows}
        )

    def written_since(self, version: int) -> DataFrame:
        """Return rows upserted by change sets from ``version`` on, even if since replaced or deleted."""
        change_commits = [
            c for c in self._commits() if c.version >= version and c.kind == "changes"
        ]
        return (
            self._scan(change_commits)
            .filter("_withdrawn is null")
            .select(*self.schema.names)
        )

    def upsert(
        self,
        df: DataFrame,
        withdraw: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys that appear only in ``withdraw``.

        Streaming callers pass the batch ID as ``version``, so a replayed batch overwrites its
        previous attempt.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(f"{self.path} is already past version {version}")
        df = df.select(*self.schema.names)
        active_commits = self._live_commits(version)
        if not active_commits:
            self._write(df, version, "snapshot")
            return
        if withdraw is not None:
            df = union_by_name(
                [df, withdraw.selectExpr(*self.key, "true as _withdrawn")]
            )
        new_commit = self._write(df, version, "changes")
        if len(active_commits) >= self.max_changes:
            self._write(
                self._resolve([new_commit, *active_commits]), version, "snapshot"
            )

    def _resolve(
        self, commits: Sequence[_Commit], buckets: set[str] | None = None
    ) -> DataFrame:
        """Merge a snapshot with its change sets, dropping superseded and deleted rows."""
        df = self._scan(commits, buckets).filter("_withdrawn is null")
        change_commits = commits[:-1]
        if change_commits:
            key_cols = [col(name).alias(f"_key_{name}") for name in self.key]
            latest_df = self._scan(change_commits, buckets).groupBy(*key_cols)
            latest_df = latest_df.agg(F.max("_version").alias("_latest"))
            key_condition = " and ".join(f"{name} <=> _key_{name}" for name in self.key)
            df = df.join(
                latest_df, expr(f"{key_condition} and _version < _latest"), "left_anti"
            )
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame, version: int, kind: str) -> _Commit:
        commit = _Commit(version, kind, join_path(self.path, f"{version:010d}-{kind}"))
        df = df.selectExpr("*", f"{version}L as _version")
        if self.buckets:
            df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        save_table(df, commit.path, ["bucket"] if self.buckets else [])
        return commit

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key[0]), lit(self.buckets))

    def _commits(self) -> Iterator[_Commit]:
        """Yield completed commits, newest first."""
        for name in list_names(self.spark, self.path, "[0-9]*-{changes,snapshot}"):
            if is_file(self.spark, join_path(self.path, f"{name}/_SUCCESS")):
                version, kind = name.split("-")
                yield _Commit(int(version), kind, join_path(self.path, name))

    def _live_commits(self, before: int | None) -> list[_Commit]:
        """Return the commits prior to ``before``, newest first, ending with their base snapshot."""
        active_commits = []
        for commit in self._commits():
            if before is None or commit.version < before:
                active_commits.append(commit)
                if commit.kind == "snapshot":
                    break
        return active_commits

    def _scan(
        self, commits: Sequence[_Commit], buckets: set[str] | None = None
    ) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_withdrawn", "boolean")
            .add("_version", "long")
        )
        paths = [commit.path for commit in commits]
        if buckets is not None:
            entries = [
                (path, name) for path in paths for name in list_names(self.spark, path)
            ]
            paths = [
                join_path(*entry)
                for entry in entries
                if entry[1] in buckets or entry[1].startswith("part-")
            ]
        if not paths:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, **_RECURSIVE_READ_OPTIONS)
