"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from claimloom.sources.files import (
    join_path,
    get_folder_size,
    make_temporary_folder,
    passing_folder,
)

# Maximum on-disk size of a materialized table that can be broadcast.
BROADCASTABLE_BYTES = 10 * 1024**2

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the active scope or the application ends."""
    scratch_dir = _SCOPE.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return join_path(scratch_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread wrote inside the block."""
    with passing_folder(
        spark, _get_application_folder(spark, get_shared_folder(spark)), "scope"
    ) as scope_dir:
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Unlike caching, this survives executor loss and truncates the lineage. The result also has a
    known size, so Spark can choose a broadcast join before it starts shuffling the other side.
    """
    return materialize_with_size(df, prefix)[0]


def materialize_with_size(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the size of the written table in bytes."""
    spark = df.sparkSession
    path = make_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), get_folder_size(spark, path)


def materialize_with_count(
    df: DataFrame, prefix: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows matching ``where`` during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"count_if({where}) as n")), prefix
    )
    return materialized_df, observation.get["n"]


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return make_temporary_folder(spark, parent, "claimloom")
